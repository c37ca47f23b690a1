"""Phrases against a plain count of all of them, on made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from presswork.llm import collocations

SCHEMA = "text string, lang string, phrase string, count string"


def _plain(rows, least, top, longest, absorbed):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        counts = {p: a for p, a in counts.items() if a >= least}
        inside = {
            p[i:j] for p, a in counts.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
            if j - i < len(p) and 100 * a >= absorbed * counts[p[i:j]]
        }
        scored = []
        for p, a in counts.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, no, p.decode(), -a, l, r, total[lang], -s) for no, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]
    fixed = ["the cat sat on the mat", "New York City", "é  x \x00 y", "\x00 z", "a a a a a a a"]
    texts = ["".join(rnd.choice([*fixed, "the", "The", "cat", "on", "mat", "a", "York"]) + rnd.choice(marks) for _ in range(60)) for _ in range(40)]
    return [*((t, rnd.choice(["en", "de", None, "und"])) for t in texts), (texts[0], "en"), (texts[0], "en"), (None, "en"), ("", None), (" . ", "xx")]


@pytest.mark.parametrize("least, top, longest, absorbed", [(10, 2000, 5, 100), (3, 7, 5, 60), (1, 50, 3, 100)])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, least, top, longest, absorbed):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 500)
    monkeypatch.setattr(collocations, "HELD_PHRASES", 50)
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(3)
    got = collocations.find_collocations(docs, longest, least, top, absorbed, filter_bits=1 << 12)
    assert sorted(map(tuple, got.collect())) == _plain(rows, least, top, longest, absorbed)


def test_a_text_without_pieces_is_counted_whole(spark):
    docs = spark.createDataFrame([("x y " * 300_000, "en", None, None)], SCHEMA)
    got = collocations.find_collocations(docs, longest=2).collect()
    assert [(r.phrase, r.a) for r in got] == [("x y", 300_000), ("y x", 299_999)]


def test_no_texts_have_no_phrases(spark):
    got = collocations.find_collocations(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and got.collect() == []


def test_reading_words_takes_little_memory():
    texts = pa.RecordBatch.from_pydict({"text": ["some words of a made-up text. " * 1000] * 200, "lang": ["en"] * 200})
    tracemalloc.start()
    try:
        assert sum(len(block.word) for block in collocations.read_blocks([texts])) == 200 * 1000 * 6
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()
