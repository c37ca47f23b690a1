"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Values that pass their format's own check (octets, Luhn digit, calendar) are
permuted with a key by a Feistel network inside the set of valid values: two
values never get one pseudonym, and one value gets the same in every document,
so records stay linked. Without the key the original cannot be told.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.frames import col

ROUNDS = 10

EMAIL = r"(?<![\w.+-])[A-Za-z0-9_%+-][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b"
IPV4 = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
DATE = r"(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3}(?=[ .-]))[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])"
SSN = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
#: A plus sign and 8 to 15 digits in any grouping; after +1 exactly ten. A card number behind it is not part of it.
WORLD = (
    r"(?<![\w+])\+(?:1(?:[ ./()-]{0,3}\d){10}(?!\d)"
    r"|[1-9](?:(?! \d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}(?!\d))[ ./()-]{0,3}\d){7,14}(?![.-]?\d))"
)
#: Ten digits without a separator that the North American numbering plan allows.
PLAIN = r"(?<![\w+-])(?<!\d\.)[2-9](?!11)[0-8]\d[2-9](?!11)\d{6}(?![\w-]|\.\d)"
ANY = "|".join((EMAIL, IPV4, DATE, SSN, CARD, WORLD, PHONE, PLAIN))

#: Days are permuted within stretches of this many; the first begins in 1900 and ends in 2079.
DAYS = 65536


def _noise(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2^60."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of pairs of numbers below the two sizes: a struct of ``left`` and ``right``."""

    def turn(pair: Column, no: Column) -> Column:
        a, b = pair.getField("left"), pair.getField("right")
        told = F.lit(kind), no.cast("string"), left_size.cast("string"), right_size.cast("string")
        even = no % 2 == 0
        noise = _noise(key, *told, F.when(even, b).otherwise(a).cast("string"))
        return F.struct(
            F.when(even, (a + noise) % left_size).otherwise(a).alias("left"),
            F.when(even, b).otherwise((b + noise) % right_size).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _with_fields(pair: Column, use) -> Column:
    """Apply ``use`` to a computed value so that it is computed once."""
    return F.element_at(F.transform(F.array(pair), use), 1)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of digit strings of the same length (2 to 36 digits)."""
    half = F.floor(F.char_length(digits) / 2).cast("int")
    rest = F.char_length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permute(F.left(digits, half), F.right(digits, rest), power(half), power(rest), key, kind)
    return _with_fields(
        pair, lambda p: F.concat(F.lpad(p.getField("left").cast("string"), half, "0"), F.lpad(p.getField("right").cast("string"), rest, "0"))
    )


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a number without its check digit."""
    digit = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    weigh = lambda i: F.when(i % 2 == 1, doubled(digit(i))).otherwise(digit(i))
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.char_length(digits)), weigh), F.lit(0), lambda s, d: s + d)


def _luhn_digit(digits: Column) -> Column:
    return (F.pmod(-_luhn_sum(digits), F.lit(10))).cast("string")


def _refill(shape: Column, digits: Column) -> Column:
    """Put new digits in the place of the old ones; everything between them stays."""
    place = lambda i: F.char_length(F.regexp_replace(F.substring(shape, F.lit(1), i), r"\D", ""))
    letter = lambda i: F.substring(shape, i, F.lit(1))
    new = lambda i: F.when(letter(i).rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(letter(i))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(shape)), new), "")


def _email(value: Column, key: str) -> Column:
    """A keyed permutation of the names at a domain that have their letters and digits in the same places.

    Each turn shifts the characters of one half by amounts that depend on the other,
    so two names never become one. Letter case is ignored, and the domain stays.
    """
    name, domain = F.lower(F.substring_index(value, "@", 1)), F.substring_index(value, "@", -1)

    def shifted(half: Column, other: Column, no: Column) -> Column:
        def new(letter: Column, place: Column) -> Column:
            amount = lambda: _noise(key, F.lit("email"), F.lower(domain), no.cast("string"), place.cast("string"), other)
            moved = lambda start, size: F.char(ord(start) + (F.ascii(letter) - ord(start) + amount()) % size)
            return F.when(letter.rlike("[a-z]"), moved("a", 26)).when(letter.rlike("[0-9]"), moved("0", 10)).otherwise(letter)

        return F.array_join(F.transform(F.split(half, ""), new), "")

    def turn(pair: Column, no: Column) -> Column:
        a, b, even = pair.getField("left"), pair.getField("right"), no % 2 == 0
        return F.struct(F.when(even, shifted(a, b, no)).otherwise(a).alias("left"), F.when(even, b).otherwise(shifted(b, a, no)).alias("right"))

    half = F.floor(F.char_length(name) / 2).cast("int")
    start = F.struct(F.left(name, half).alias("left"), F.substring(name, half + 1, F.char_length(name)).alias("right"))
    mixed = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda p: F.concat(p.getField("left"), p.getField("right")))
    return F.concat(mixed, F.lit("@"), domain)


def _ipv4(value: Column, key: str) -> Column:
    octet = lambda i: F.element_at(F.split(value, r"\."), i).cast("int")
    size = F.lit(65536)
    moved = permute(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), size, size, key, "ipv4")
    text = lambda p: F.concat_ws(
        ".", *(f(p.getField(side)).cast("string") for side in ("left", "right") for f in (lambda x: F.shiftright(x, 8), lambda x: x % 256))
    )
    valid = F.forall(F.split(value, r"\."), lambda o: o.cast("int") < 256)
    return F.when(valid, _with_fields(moved, text)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date"))
    within = F.pmod(day, F.lit(DAYS))
    moved = permute(F.shiftright(within, 8), within % 256, F.lit(256), F.lit(256), key, "date")
    new = _with_fields(moved, lambda p: F.date_add(F.lit("1900-01-01").cast("date"), (day - within + p.getField("left") * 256 + p.getField("right")).cast("int")))
    return F.coalesce(F.date_format(new, "yyyy-MM-dd"), value)


def _card(value: Column, key: str) -> Column:
    """Permute all but the check digit and compute that anew. Numbers that fail the check are no cards and stay."""
    digits = F.regexp_replace(value, r"\D", "")
    body = F.left(digits, F.char_length(digits) - 1)
    valid = _luhn_digit(body) == F.right(digits, F.lit(1))
    card = _with_fields(permute_digits(body, key, "card"), lambda b: F.concat(b, _luhn_digit(b)))
    return F.when(valid, _refill(value, card)).otherwise(value)


def _plain_phone(value: Column, key: str) -> Column:
    """Permute area code and the rest within what the numbering plan allows: no code ends in 11, no area code has a 9 in the middle."""

    def index(code: Column, size: int) -> Column:
        rest = code % 100
        return (F.floor(code / 100) - 2) * size + rest - F.when(rest > 11, 1).otherwise(0)

    def code(index: Column, size: int) -> Column:
        rest = index % size
        return ((F.floor(index / size) + 2) * 100 + rest + F.when(rest >= 11, 1).otherwise(0)).cast("string")

    part = lambda start, length: F.substring(value, start, length).cast("long")
    right = index(part(4, 3), 99) * 10000 + part(7, 4)
    moved = permute(index(part(1, 3), 89), right, F.lit(8 * 89), F.lit(8 * 99 * 10000), key, "plain phone")
    text = lambda p: F.concat(
        code(p.getField("left"), 89), code(F.floor(p.getField("right") / 10000), 99), F.lpad((p.getField("right") % 10000).cast("string"), 4, "0")
    )
    return _with_fields(moved, text)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` matched."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    number = lambda kind: _refill(value, permute_digits(F.regexp_replace(value, r"\D", ""), key, kind))
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(whole(IPV4), _ipv4(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(SSN), number("ssn"))
        .when(whole(CARD), _card(value, key))
        .when(whole(PLAIN), _plain_phone(value, key))
        .otherwise(number("phone"))
    )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace e-mail and IPv4 addresses, ISO dates, phone, card and social security numbers in every text.

    Keep ``key`` secret and the same for all tables that should stay linked.
    It stands in the query's plan, so keep Spark's event logs and plans as secret.
    Strings that only look like a value (an octet over 255, a 13th month, a card
    number with a wrong check digit) stay, as do NULL and empty texts, repeated rows
    and all other columns.
    """
    hits = F.regexp_extract_all(col(text), F.lit(ANY), F.lit(0))
    between = F.split(col(text), ANY, -1)
    filled = F.zip_with(between, hits, lambda a, b: F.concat(a, F.when(b.isNull(), F.lit("")).otherwise(pseudonym(b, key))))
    changed = F.when(col(text).rlike(ANY), F.array_join(filled, "")).otherwise(col(text))
    return docs.select(*(changed.alias(text) if c == text else col(c) for c in docs.columns))


def pseudonymised_texts(spark: SparkSession, folder: str, key: str = "change-this-key") -> DataFrame:
    """All ``documents`` with personal data replaced."""
    return replace_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), key)
