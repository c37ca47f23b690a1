"""Remove lines that repeat, or nearly repeat, an earlier line of the corpus.

Two lines are near when few words inserted, deleted or replaced turn one into
the other: one word for every ``WORDS_PER_EDIT`` of the longer line, and one in
shorter lines.

Near lines have a variant in common: both give the same words once some are left
out. Equal variants are joined by hash, and the edit distance decides.

* A short line has a variant for each word left out. Only lines that share their
  first or last half with another line emit them.
* Words of a long line are dealt by hash into classes, of which each edit can touch
  two. A variant keeps one class and leaves out the others. There are more classes
  than the edits can touch, so near lines share several. The largest of those is
  enough to find them, so a line does without its smallest classes, which many lines share.

A line goes only if it is near to an earlier one that stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.frames import col, fresh
from presswork.session import new_run_dir

#: A set of hashes (8 bytes each) is broadcast up to this many rows and joined by shuffling beyond.
BROADCAST_ROWS = 1_000_000

#: Near lines differ by at most one word in so many.
WORDS_PER_EDIT = 20

#: Lines from this length on can be near to one that allows two edits; those below ``2 * WORDS_PER_EDIT`` also to shorter ones.
LONG = 2 * (WORDS_PER_EDIT - 1)

#: Classes of a long line that it does without, for each edit.
SPARE = 0.5

#: Open lines under a common key are compared with each other up to this many; beyond, only those with a telling word in common.
CROWD = 16

#: Word hashes are below this number.
HASHES = 1 << 60


def _plain(line: Column) -> Column:
    """The line with single spaces between its words. Most lines have that form already."""
    return F.trim(F.when(line.rlike(r"[\x09-\x0D]|  "), F.regexp_replace(line, r"[\x09-\x0D ]+", " ")).otherwise(line))


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """Every line that is not blank: where it stands (``doc`` and ``no``), its digest, its plain form and its number of words."""
    plain = F.col("plain")
    return (
        docs.select(
            F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(col(text)).alias("tie")).alias("doc"),
            F.posexplode(F.transform(F.split(col(text), "\n"), _plain)).alias("no", "plain"),
        )
        .withColumn("words", F.char_length(plain) - F.char_length(F.replace(plain, F.lit(" "), F.lit(""))) + 1)
        .filter(plain != "")
        .select("doc", "no", F.unhex(F.md5(plain)).alias("line"), "plain", "words")
    )


def _edit_sizes(words: Column) -> Column:
    """For how many edits a long line's words are dealt into classes: for its own length, and for that of the longest near line.

    Numbers of edits are rounded up to 2, 3, 4, 6, 8, 12 and so on, so that a line needs two of them at most.
    """

    def rounded(edits: Column) -> Column:
        power = F.pow(F.lit(2), F.char_length(F.bin(edits)) - 1).cast("int")
        return F.when(edits == power, power).when(2 * edits <= 3 * power, (1.5 * power).cast("int")).otherwise(2 * power)

    own, longest = (rounded(F.floor(words / n)) for n in (WORDS_PER_EDIT, WORDS_PER_EDIT - 1))
    return F.when((own == longest) | (own < 2), F.array(longest)).otherwise(F.array(own, longest))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _half_keys(plain: Column, words: Column) -> Column:
    """Hashes of a short line's beginning and end; a single edit leaves one of them as it is.

    Each takes about half of the words, rounded so that four lengths agree. The
    shortest of these also has the keys of the lengths below.
    """

    def keys(step: Column) -> Column:
        half = F.greatest(2 * step, F.lit(1)).cast("int")
        side = lambda name, n: F.xxhash64(F.lit(name), step, F.call_function("substring_index", plain, F.lit(" "), n))
        return F.array(side("first", half), side("last", -half))

    step = F.floor(words / 4)
    return F.when(words % 4 == 0, F.concat(keys(step), keys(step - 1))).otherwise(keys(step))


def _hashes(plain: Column) -> Column:
    """The hash of each word."""
    return F.transform(F.split(plain, " "), lambda word: F.xxhash64(word).bitwiseAND(HASHES - 1))


def _occurrences(hashes: Column) -> Column:
    """Hashes that tell a line's first "the" from its second, so that frequent words don't all fall into one class.

    The third to the sixteenth are told apart by powers of two, later ones each,
    as a line of a few words over and over would else leave most classes empty.
    An edit still adds or removes a single occurrence, whichever "the" it concerns.
    """

    def numbered(v: Column) -> Column:
        def number(h: Column, i: Column) -> Column:
            same = lambda n: F.coalesce(F.get(v, i - n), F.lit(-1)) == h
            before = F.aggregate(F.array(*(F.lit(1 << k) for k in reversed(range(21)))), F.lit(0), lambda n, k: F.when(same(n + k), n + k).otherwise(n))
            level = F.when(~same(2), 1).when(~same(4), 2).when(~same(8), 3).when(~same(16), 4).otherwise(before)
            return F.when(~same(1), h).otherwise(F.xxhash64(h, level).bitwiseAND(HASHES - 1))

        return F.transform(v, number)

    return _let(F.sort_array(hashes), numbered)


def _spare(edits: Column) -> Column:
    """How many classes there are beyond those that the edits can leave in common, and how many of the smallest are left out."""
    return F.ceil(edits * SPARE).cast("int")


def _classes(hashes: Column, edits: Column) -> Column:
    """The hashes dealt by value into ``2 * edits + 1`` classes and the spare ones, each sorted and with its lower bound in front."""
    last = 2 * edits + _spare(edits)
    step = (F.lit(float(HASHES)) / (last + 1)).cast("long")
    bounds = F.transform(F.sequence(F.lit(0), last), lambda no: no * step)
    starts = lambda dealt: F.filter(F.transform(dealt, lambda h, i: F.when(h % step == 0, i)), lambda i: i.isNotNull())
    cut = lambda dealt, at: F.transform(
        at, lambda start, no: F.slice(dealt, start + 1, F.coalesce(F.get(at, no + 1), F.size(dealt)) - start)
    )
    return _let(F.sort_array(F.concat(bounds, hashes)), lambda dealt: _let(starts(dealt), lambda at: cut(dealt, at)))


def _class_variants(plain: Column, words: Column) -> Column:
    """Hashes of a long line's variants, each with the words of one class.

    Near lines have one class more in common than are left out. Both order their
    classes by size, then hash, so neither leaves out the last one in common.
    """

    def variants(hashes: Column, edits: Column) -> Column:
        ordered = F.sort_array(F.transform(_classes(hashes, edits), lambda x: F.struct(F.size(x).alias("n"), F.xxhash64(edits, x).alias("key"))))
        return F.slice(ordered, _spare(edits) + 1, 2 * edits + 1).getField("key")

    return _let(_occurrences(_hashes(plain)), lambda hashes: F.flatten(F.transform(_edit_sizes(words), lambda edits: variants(hashes, edits))))


def _word_variants(plain: Column) -> Column:
    """Hashes of a short line and of its variants with one word left out."""
    without = lambda h, i: F.xxhash64(F.concat(F.slice(h, 1, i), F.slice(h, i + 2, F.size(h))))
    return _let(_hashes(plain), lambda h: F.array_distinct(F.concat(F.array(F.xxhash64(h)), F.transform(h, lambda _, i: without(h, i)))))


def _shared(keys: DataFrame, out: str) -> DataFrame:
    """The rows (of ``line`` and ``key``) whose key several lines have. The keys are written to ``out``, a new folder."""
    keys.groupBy("key").agg(F.min("line").alias("x"), F.max("line").alias("y")).filter("x < y").select("key").write.parquet(out)
    shared = keys.sparkSession.read.parquet(out)
    return keys.join(F.broadcast(shared) if shared.count() <= BROADCAST_ROWS else shared, "key")


def _letters(plain: Column, seed: int) -> Column:
    """The line with one character (of 2^20) for each word, so that distances between characters are those between words."""
    code = lambda word: F.lpad(F.hex(F.xxhash64(F.lit(seed), word).bitwiseAND(0xFFFFF) + 0x10000), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(F.split(plain, " "), code), "")), "UTF-32")


def _near(pairs: DataFrame, letters: DataFrame) -> DataFrame:
    """The pairs (``line`` and an ``earlier`` one) that are near."""
    a, b = letters.alias("a"), letters.alias("b")
    edits = F.greatest(F.lit(1), F.floor(F.greatest("a.words", "b.words") / WORDS_PER_EDIT)).cast("int")
    close = lambda k: F.call_function("levenshtein", F.col(f"a.letters{k}"), F.col(f"b.letters{k}"), edits) >= 0
    both = pairs.alias("p").join(a, F.col("p.line") == F.col("a.line")).join(b, F.col("p.earlier") == F.col("b.line"))
    return both.filter((F.abs(F.col("a.words") - F.col("b.words")) <= edits) & close(0) & close(1)).select("p.line", "p.earlier")


def _settle(members: DataFrame, near: Callable[[DataFrame], DataFrame], out: str, least: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """Let lines stay or go in their order; return those that go and the members still open.

    ``members`` has ``key``, ``line`` and its place ``first``; only lines with a
    common key can be near. In each round lines that come first under all of
    their keys stay, and the lines near to them go. Rounds end when nothing is
    open, or when one settles less than the share ``least`` of the open rows.
    ``out`` is a new folder.
    """
    spark = members.sparkSession
    several = lambda rows: rows.join(rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "key", "left_semi")
    several(members).write.parquet(f"{out}/open/0")
    step, left = 0, spark.read.parquet(f"{out}/open/0")
    spark.createDataFrame([], "line long").write.parquet(f"{out}/gone/step=-1")
    before, n = None, left.count()
    while n and (before is None or n <= (1 - least) * before):
        start = left.groupBy("key").agg(F.min(F.struct("first", "line")).alias("o"))
        met = left.join(start, "key").select("line", F.col("o.line").alias("earlier"))
        met.groupBy("line").agg(F.max(F.col("line") != F.col("earlier")).alias("waits")).filter("NOT waits").select("line").write.parquet(
            f"{out}/stay/{step}"
        )
        stay = spark.read.parquet(f"{out}/stay/{step}")
        pairs = met.filter("line <> earlier").join(stay.withColumnRenamed("line", "earlier"), "earlier", "left_semi").distinct()
        near(pairs).select("line").distinct().write.parquet(f"{out}/gone/step={step}")
        gone = spark.read.parquet(f"{out}/gone/step={step}")
        step += 1
        several(left.join(stay.union(gone), "line", "left_anti")).write.parquet(f"{out}/open/{step}")
        left = spark.read.parquet(f"{out}/open/{step}")
        before, n = n, left.count()
    return spark.read.parquet(f"{out}/gone").select("line"), left


def _unusual_words(met: DataFrame) -> DataFrame:
    """The words (``line``, ``word``) of each line that one of its crowds' first lines lacks. ``met`` has ``all`` of its words and the ``usual`` ones."""
    unusual = F.array_distinct(F.flatten(F.collect_list(F.array_except("all", "usual"))))
    return met.groupBy("line").agg(unusual.alias("words")).select("line", F.explode("words").alias("word"))


def _telling_words(members: DataFrame) -> DataFrame:
    """For each line of a crowd a few words (``telling``) of which near lines have one in common.

    In any order of words, one more than edits can replace are enough: those
    before the first common word are all due to edits, and there are not that
    many. Each crowd has an order of its own: words that its first line lacks
    come before the others, the rarest first. So what most copies share is
    hardly ever compared, nor moved to be counted.
    """
    usual = members.select(F.col("line").alias("centre"), F.col("all").alias("usual"))
    met = members.select("line", "edits", "all", F.explode("centres").alias("centre")).join(usual, "centre")
    words = _unusual_words(met)
    counted = words.join(words.groupBy("word").agg(F.count("*").alias("n")), "word")
    ranked = counted.groupBy("line").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).getField("word").alias("ranked"))
    first = F.array_except(F.coalesce("ranked", F.array().cast("array<long>")), "usual")
    telling = F.slice(F.concat(first, F.array_intersect("all", "usual")), 1, F.col("edits") + 1)
    return met.join(ranked, "line", "left").groupBy("line").agg(F.array_distinct(F.flatten(F.collect_list(telling))).alias("telling"))


def _crowd_members(left: DataFrame, crowded: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines under ``crowded`` keys (``key`` and the ``centre``, its first line), with all their words in one order."""
    edits = F.greatest(F.lit(1), F.floor(F.col("words") / (WORDS_PER_EDIT - 1))).cast("int")
    crowds = left.join(crowded, "key").groupBy("line").agg(F.collect_set("key").alias("keys"), F.collect_set("centre").alias("centres"))
    words = F.sort_array(F.array_distinct(_occurrences(_hashes(F.col("plain")))))
    return lines.join(crowds, "line").select("line", "first", "keys", "centres", edits.alias("edits"), words.alias("all"))


def _open_pairs(left: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Pairs (``line`` and an ``earlier`` one) of open lines that can be near. ``out`` is a new folder.

    Many copies of one line, each with more changes than near lines may have,
    share keys but hardly ever a changed word. So in large groups words decide who meets.
    """
    spark = left.sparkSession
    groups = left.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("first", "line")).alias("start"))
    crowded = groups.filter(F.col("n") > CROWD).select("key", F.col("start.line").alias("centre"))
    _crowd_members(left, crowded, lines).write.parquet(f"{out}/members")
    members = spark.read.parquet(f"{out}/members")
    _telling_words(members).join(members.select("line", "first", "keys"), "line").write.parquet(f"{out}/telling")
    words = spark.read.parquet(f"{out}/telling").withColumn("key", F.explode("telling"))

    def earlier(members: DataFrame) -> DataFrame:
        return members.select("key", *(F.col(c).alias(f"o_{c}") for c in members.columns if c != "key"))

    few = left.join(crowded, "key", "left_anti")
    by_key = few.join(earlier(few), "key").filter("o_first < first")
    # A pair meets once, under the first telling word it has in common.
    once = (F.col("o_first") < F.col("first")) & (F.array_intersect("telling", "o_telling")[0] == F.col("key"))
    by_word = words.join(earlier(words), "key").filter(once & F.arrays_overlap("keys", "o_keys"))
    return by_key.select("line", F.col("o_line").alias("earlier")).union(by_word.select("line", F.col("o_line").alias("earlier"))).distinct()


def near_lines(lines: DataFrame, classes: DataFrame, out: str) -> DataFrame:
    """The lines (of ``line``, ``first`` place, ``plain``, ``words``) that are near to an earlier one that stays.

    ``classes`` has the variants (``line``, ``key``) of the long ones. Groups of
    near copies are settled by comparing each line with the first of its group.
    Once that settles few lines, those still open are compared with each other.
    ``out`` is a new folder for tables in between.
    """
    spark = lines.sparkSession
    short = lines.filter(F.col("words") < 2 * WORDS_PER_EDIT).select("line", F.explode(_word_variants(F.col("plain"))).alias("key"))
    letters = (_letters(F.col("plain"), k).alias(f"letters{k}") for k in (0, 1))
    lines.select("line", "words", *letters).write.parquet(f"{out}/letters")
    letters = spark.read.parquet(f"{out}/letters")
    members = short.union(classes.select("line", "key")).distinct().join(lines.select("line", "first"), "line")
    near = lambda pairs: _near(pairs, letters)
    gone, left = _settle(members, near, f"{out}/groups", least=0.1)
    near(_open_pairs(left, lines, f"{out}/words")).write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links").select(F.explode(F.array("line", "earlier")).alias("line"), F.xxhash64("line", "earlier").alias("key"))
    linked = links.join(lines.select("line", "first"), "line")
    return gone.union(_settle(linked, lambda pairs: pairs, f"{out}/linked")[0])


def find_repeats(docs: DataFrame, text: str = "text", min_words: int = 8) -> DataFrame:
    """Lines to remove: ``doc`` (id and text hash) and ``repeats``, the sorted numbers (from 0) of its lines.

    The earliest line by id, then text hash, then place in the text stays;
    documents without an id come last. A line goes if it equals an earlier one
    up to white space, or if it is near to an earlier one that stays and both
    have at least ``min_words`` words (2 or more).
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "line-dedup")
    plain, words, line = F.col("plain"), F.col("words"), F.xxhash64("line").alias("line")
    halves = F.when(words.between(min_words, 2 * WORDS_PER_EDIT - 1), _half_keys(plain, words))
    classes = F.when(words >= max(min_words, LONG), _class_variants(plain, words))
    _lines(docs, text).select("doc", "no", "line", halves.alias("halves"), classes.alias("classes")).write.parquet(f"{run}/places")
    places = spark.read.parquet(f"{run}/places")
    keys = lambda name: places.select(line, F.explode(name).alias("key"))
    _shared(keys("halves"), f"{run}/shared-halves").select("line").distinct().write.parquet(f"{run}/halves")
    _shared(keys("classes"), f"{run}/shared-classes").distinct().write.parquet(f"{run}/classes")
    classes = spark.read.parquet(f"{run}/classes")
    candidates = spark.read.parquet(f"{run}/halves").union(classes.select("line")).distinct()
    if candidates.count() <= BROADCAST_ROWS:
        candidates = F.broadcast(candidates)
    (
        _lines(docs, text)
        .filter(words >= min_words)
        .select(line, F.struct("doc", "no").alias("first"), "plain", "words")
        .join(candidates, "line", "left_semi")
        .groupBy("line")
        .agg(F.min("first").alias("first"), F.any_value("plain").alias("plain"), F.any_value("words").alias("words"))
        .write.parquet(f"{run}/compared")
    )
    near = near_lines(spark.read.parquet(f"{run}/compared"), classes, f"{run}/near").select(F.col("line").alias("tag"), F.lit(True).alias("near"))
    first = places.groupBy("line").agg(F.min(F.struct("doc", "no")).alias("first"), F.count("*").alias("n"))
    gone = first.join(near, F.xxhash64("line") == F.col("tag"), "left").filter("n > 1 OR near").select("line", "first", "near")
    return (
        places.select("doc", "no", "line")
        .join(gone, "line")
        .filter(F.col("near").isNotNull() | (F.struct("doc", "no") != F.col("first")))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("no")).alias("repeats"))
    )


def remove_repeats(docs: DataFrame, text: str = "text", min_words: int = 8) -> tuple[DataFrame, str]:
    """Take repeated lines out of every text; return the frame and the name of a column with how many went.

    Lines with fewer than ``min_words`` words go only if they equal an earlier
    one; blank lines stay. NULL and empty texts stay as they are, and other
    columns are passed through. Rows that agree in id and text are treated as
    one document and get the same result.
    """
    out, doc, at = fresh("n_repeats", docs), fresh("_doc", docs), fresh("_repeats", docs)
    repeats = find_repeats(docs, text, min_words).select(
        F.xxhash64("doc.no_id", "doc.doc_id", "doc.tie").alias(doc), F.col("repeats").alias(at)
    )
    key = F.xxhash64(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64(col(text)))
    lines = F.filter(F.split(col(text), "\n"), lambda line, no: ~F.array_contains(col(at), no))
    cleaned = F.when(col(at).isNull(), col(text)).otherwise(F.array_join(lines, "\n"))
    return (
        docs.withColumn(doc, key)
        .join(repeats, doc, "left")
        .select(*(cleaned.alias(text) if c == text else col(c) for c in docs.columns), F.coalesce(F.size(col(at)), F.lit(0)).alias(out))
    ), out


def drop_repeats(docs: DataFrame, **options) -> DataFrame:
    """Documents without their repeated lines; those of which nothing is left are dropped."""
    cleaned, removed = remove_repeats(docs, **options)
    return cleaned.filter((col(removed) == 0) | (F.trim("text") != "")).drop(removed)


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` without the lines that repeat an earlier one, and how many of those it had."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs)[0]
