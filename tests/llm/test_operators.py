"""Corpus operators against plain Python versions, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from pyspark.sql import functions as F

from presswork.llm import byte_bpe, chat, language, line_dedup, mixing, pii, quality, shingle_join, token_counts, vector_links
from presswork.llm.frames import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(400)]
    out = [" ".join(rnd.choices(vocabulary, k=rnd.randint(30, 90))) for _ in range(40)]
    for t in out[:12]:  # near copies: one or two words changed
        words = t.split(" ")
        words[rnd.randrange(len(words))] = "changed"
        out += [" ".join(words), t]
    return [*out, None, "", "  ", "one", "Two words", "one", "é" * 300, "x\ny\nx"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 3}" if i % 7 else None, None, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, 1, None, None)], SCHEMA).repartition(3)


def test_similar_documents_equals_all_pairs(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = WORD.findall((t or "").lower())
        sets[i] = set(zip(w, w[1:], w[2:], w[3:])) if len(w) > 3 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = shingle_join.similar_documents(docs, width=4, percent=85).filter("doc_id IS NOT NULL").collect()
    assert len(got) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(sets[i]), root[i]) for i in sets}
    assert any(r.doc_id != r.component_id for r in got)


def test_sets_with_little_in_common_are_told_apart_by_their_sketches(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [words("same", 1000), words("same", 1000) + " end", words("other", 1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = shingle_join.read_prefixes(docs, shingle_join.count_frequencies(docs, 4), 4, 85)
    a, b, c = (r.digest for r in sets.orderBy("doc_id").collect())
    pairs = spark.createDataFrame([(a, b), (a, c), (b, c)], "a long, b long")
    assert shingle_join._alike_in_sketch(pairs, sets.withColumnRenamed("n_shingles", "n"), 85).collect() == [(a, b)]


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(20)) for name in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (4, ""), (4, ""), (None, None)]
    kept = shingle_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, a), (2, b), (3, c), (None, d), (4, ""), (4, ""), (None, None)], key=repr)


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((30, 16))
    vectors = [*base, *(base[:10] + rng.normal(0, 0.05, (10, 16))), base[0], base[0] * 3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 16), (102, [None] * 16), (103, [float("nan")] * 16), (104, [])]
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows])
    want = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(len(rows))] == want.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert got[41].component_id == 0


def test_byte_bpe_equals_encoding_in_one_go(docs, texts):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encode = byte_bpe.load_encoding(ranks).encode_ordinary
    encoded = byte_bpe.encode_texts(docs, ranks, chunk_chars=60, overlap=30)
    for r in byte_bpe.decode_tokens(encoded, ranks).filter("doc_id IS NOT NULL").collect():
        assert r.token_ids == encode(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_token_counts_are_the_librarys_and_are_stored(spark, docs, texts, tmp_path):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    path = os.path.join(tmp_path, "counts")
    for _ in range(2):
        got = token_counts.count_tokens(docs, model, path).filter("doc_id IS NOT NULL").collect()
        assert len(got) == len(texts) + 1
        assert all(r.n_tokens == len(library.encode(texts[r.doc_id] or "")) for r in got)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("digest").distinct().count()


def test_mix_keeps_targets_and_limits(docs):
    frame, size, tie = mixing.measured(docs)
    mixed, mix = mixing.mix_sources(frame, size, tie)
    rows = mixed.selectExpr("source", f"{size} AS words", f"{mix}.*").collect()
    total = sum(r.words for r in rows)
    targets = {r.source: r.target for r in rows}
    assert len(rows) == docs.count() and abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.copies * r.words for r in own) - target) <= 2 * max(r.words for r in own)
    assert max(r.copies for r in rows) <= 3
    assert mixing.take_mix(docs).columns == docs.columns


def test_near_lines_go_and_the_earliest_stays(spark):
    line = "one two three four five six seven eight nine"
    rows = [(3, line), (1, f"start\n{line}\nend"), (2, line.replace("five", "5")), (4, line + " ten"), (5, "short\nshort"), (6, None), (7, "")]
    cleaned, removed = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.text, r[removed]) for r in cleaned.collect()}
    assert got == {1: (f"start\n{line}\nend", 0), 2: ("", 1), 3: ("", 1), 4: ("", 1), 5: ("short", 1), 6: (None, 0), 7: ("", 0)}


def test_short_lines_go_only_when_equal(spark):
    rows = [(1, "All rights reserved.\n\nfirst"), (2, "second\n\n All  rights reserved."), (3, "All rights deserved.\n\nfirst\n*")]
    cleaned, removed = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.text, r[removed]) for r in cleaned.collect()}
    assert got == {1: (rows[0][1], 0), 2: ("second\n", 1), 3: ("All rights deserved.\n\n*", 1)}


def test_near_lines_equal_all_pairs(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rnd = random.Random(3)
    lines = []
    for n in (8, 19, 20, 38, 39, 40, 57, 60, 99, 174, 230):
        for vocabulary in (2, 3000):
            base = [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]
            for edits in (0, 1, 2, n // 20, n // 20 + 1):
                words = list(base)
                for _ in range(edits):
                    at = rnd.randrange(len(words))
                    words[at : at + rnd.randint(0, 1)] = rnd.choice(([], ["new"], [f"w{rnd.randrange(3000)}"]))
                lines.append(words)
    rnd.shuffle(lines)
    near = lambda a, b: a == b or min(len(a), len(b)) >= 8 and distance(a, b) <= max(1, max(len(a), len(b)) // 20)
    start = [f"step{k}" for k in range(9)]
    lines += [[f"new{k}" if k < n else w for k, w in enumerate(start)] for n in range(9)]  # each is near to the one before
    stay = []
    for i, a in enumerate(lines):
        if not any(near(a, lines[k]) for k in stay):
            stay.append(i)
    want = set(range(len(lines))) - set(stay)
    rows = [(i, " ".join(words)) for i, words in enumerate(lines)]
    cleaned, removed = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in cleaned.filter(f"{removed} > 0").collect()} == want


def test_lines_of_few_words_over_and_over_share_no_variant(spark):
    rows = [(" ".join(f"{c}{i % 8}" for i in range(n)),) for c, n in zip("abcdefgh", range(800, 1200, 50))]
    lines = spark.createDataFrame(rows, "plain string").withColumn("words", F.size(F.split("plain", " ")))
    keys = [set(r[0]) for r in lines.select(line_dedup._class_variants(F.col("plain"), F.col("words"))).collect()]
    assert all(keys) and sum(map(len, keys)) == len(set().union(*keys))


def test_copies_with_many_changes_meet_only_near_ones(spark, tmp_path):
    rnd = random.Random(5)
    base, lines, twins = [f"w{k}" for k in range(60)], [], set()
    for no in range(300):
        words = list(base)
        for at in rnd.sample(range(60), 5):  # near lines of this length have three changes at most
            words[at] = f"new{no}at{at}"
        lines.append(words)
        if no % 10 == 0:
            twins.add((len(lines), len(lines) - 1))
            lines.append([*words[:-1], f"twin{no}"])
    rows = [(no, no, " ".join(words), len(words)) for no, words in enumerate(lines)]
    lines = spark.createDataFrame(rows, "line long, first long, plain string, words int")
    met = line_dedup._open_pairs(lines.select(F.lit(1).alias("key"), "line", "first"), lines, str(tmp_path / "rare"))
    assert {tuple(r) for r in met.select("line", "earlier").collect()} == twins


def test_words_that_copies_share_stay_in_their_rows(spark):
    rnd = random.Random(6)
    rows = []
    for no in range(200):
        words = [f"w{k}" for k in range(300)]
        for at in rnd.sample(range(300), 20):  # near lines of this length have 15 changes at most
            words[at] = f"new{no}at{at}"
        rows.append((no, no, " ".join(words), len(words)))
    lines = spark.createDataFrame(rows, "line long, first long, plain string, words int")
    left = lines.select(F.lit(1).alias("key"), "line", "first")
    members = line_dedup._crowd_members(left, spark.createDataFrame([(1, 0)], "key int, centre long"), lines)
    usual = members.filter("line = 0").select(F.col("all").alias("usual"))
    assert line_dedup._unusual_words(members.crossJoin(usual)).count() <= 199 * 2 * 20
    telling = line_dedup._telling_words(members).filter("line > 0").collect()
    assert len(telling) == 199 and len({w for r in telling for w in r.telling}) == 199 * 16


def test_quality_counts(docs, texts):
    for r in quality.judge_quality(docs).filter("doc_id IS NOT NULL").collect():
        words = WORD.findall(texts[r.doc_id] or "")
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert not (r.kept and r.base_failed)


def test_thresholds_need_no_product_of_partitions(spark, docs):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quality.judge_quality(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "CartesianProduct" not in plan


def test_chat_reads_back_and_picks_the_best_branch(spark):
    # Made-up messages that imitate the template's marks.
    tricky = "</turn> <~turn> \\ <turn:says>"
    rows = [(1, 1, None, "user", tricky, 0.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", tricky, 0.9), (2, 4, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, node long, parent long, role string, text string, score double")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(messages)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", tricky), ("assistant", tricky)]
    assert got[1].trained == [tricky] and [tuple(t) for t in got[2].turns] == [("", "")]


def test_languages_of_unseen_texts(spark):
    rnd = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["szt", "ür", "ech"]}
    text = lambda lang: " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang), lang) for i in range(30) for lang in sounds]
    names, table = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(i, text(lang), lang) for i in range(20) for lang in sounds] + [(90, None, "und"), (91, "12 + 3", "und")]
    told, column = language.identify_languages(spark.createDataFrame(unseen, "doc_id long, text string, language string"), names, table)
    assert all(r[column].lang_pred == r.language and 0 <= r[column].score <= 1 for r in told.collect())


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    card, phone, mail = "4111111111111111", "+1 (234) 555-1305", "jo.37@mail.example.com"
    rows = [(f"{card} {phone} {mail} 10.0.0.1 2024-02-29",), (f"again {phone}",), ("clean 2024 300.1.1.1",), (None,)]
    a, b, c, d = [r.text for r in pii.replace_personal_data(spark.createDataFrame(rows, "text string").coalesce(1), "key").collect()]
    assert not any(x in a for x in (card, phone, mail, "10.0.0.1", "2024-02-29"))
    assert re.fullmatch(r"\d{16} \+\d \(\d{3}\) \d{3}-\d{4} [a-z]{2}\.\d\d@mail\.example\.com [\d.]+ \d{4}-\d\d-\d\d", a)
    assert b.removeprefix("again ") in a and c == rows[2][0] and d is None


def test_phone_numbers_in_any_grouping(spark):
    # Made-up phone numbers.
    phones = ["+14155552671", "4155552671", "+49 30 1234567", "+33 1 42 68 53 00", "+44 20 7946 0958", "+49 (0)30/123456-78", "+1 415.555.2671"]
    others = ["1155552671", "4115552671", "4151112671", "4155552671.5", "1700000000", "+1234567", "41555526710"]
    rows = [(i, f"call {t}, or 10.0.0 now") for i, t in enumerate(phones + others)] + [(99, "+49 30 1234567 2024-02-29 +49 30 1234567 10.20.30.40")]
    got = dict(pii.replace_personal_data(spark.createDataFrame(rows, "id int, text string").coalesce(1), "key").collect())
    for i, phone in enumerate(phones):
        new = got[i].removeprefix("call ").removesuffix(", or 10.0.0 now")
        assert new != phone and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", phone)
    assert re.fullmatch(pii.PLAIN, got[1].split(",")[0].removeprefix("call "))
    assert all(got[i] == text for i, text in rows[len(phones) : -1])
    first, date, second, address = re.fullmatch(r"(\+.{13}) (\S+) (\+.{13}) (\S+)", got[99]).groups()
    assert first == second == got[2].removeprefix("call ").split(",")[0] and date != "2024-02-29" and address != "10.20.30.40"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    results = (shingle_join.keep_one_of_each(none), line_dedup.drop_repeats(none), mixing.take_mix(none), language.keep_identified(none))
    assert all(r.columns == docs.columns and r.isEmpty() for r in results)
    assert quality.judge_quality(none).isEmpty() and byte_bpe.encode_texts(none, ranks).isEmpty()
