"""Corpus operators on input that is mixed, circular or only looks like something: rows made up for these tests."""

from __future__ import annotations

import random
import re

from presswork.llm import chat, language, pii


def test_every_language_of_a_mixed_text_is_found(spark):
    rnd = random.Random(2)
    sounds = dict(zip(["aa", "bb", "cc", "dd", "ee"], (["ka", "lo", "mi"], ["szt", "ür", "ech"], ["qui", "xo", "vje"], ["nng", "pff", "tha"], ["ubu", "zw", "gry"])))
    text = lambda langs, words: " ".join("".join(rnd.choices(sounds[langs[i % len(langs)]], k=3)) for i in range(words))
    rows = [(i, text([lang], 40), lang) for i in range(30) for lang in sounds]
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixes = [list(sounds)[:n] for n in range(1, 6)] * 3
    mixed = spark.createDataFrame([(1000 + i, text(m, 300), ",".join(m)) for i, m in enumerate(mixes)], "doc_id long, text string, wanted string")
    told, column = language.identify_languages(mixed, *language.fit_languages(learned))
    for r in told.collect():
        assert sorted(r[column].languages) == r.wanted.split(",") and r[column].explained > 0.9
    everything = learned.unionByName(mixed.drop("wanted"), allowMissingColumns=True)
    assert language.keep_identified(everything).count() == everything.count()


def test_messages_in_a_circle_are_paths_of_their_own(spark):
    rows = [
        (1, 1, 3, "a", 0.1), (1, 2, 1, "b", 0.9), (1, 3, 2, "c", 0.2), (1, 4, 3, "d", 0.3),
        (2, 5, 5, "itself", 0.0), (3, 6, None, "first", 0.5), (3, 7, 6, "second", 0.5), (3, 8, 6, "second", 0.5),
    ]
    messages = spark.createDataFrame([(*r, "user") for r in rows], "conv_id long, node long, parent long, text string, score double, role string")
    got = {r.conv_id: [t.text for t in r.turns] for r in chat.read_back(chat.format_conversations(messages)).collect()}
    assert got == {1: ["b"], 2: ["itself"], 3: ["first", "second"]}
    assert chat.format_conversations(messages.limit(0)).isEmpty()


def test_numbers_that_fail_their_check_stay(spark):
    rows = [("at 1700000000000 and 9807915762804490",), ("card 4111 1111 1111 1111",), (None,), ("",)]
    got = [r.text for r in pii.replace_personal_data(spark.createDataFrame(rows, "text string").coalesce(1), "key").collect()]
    assert got[0] == rows[0][0] and got[2:] == [None, ""]
    assert re.fullmatch(r"card \d{4} \d{4} \d{4} \d{4}", got[1]) and got[1] != rows[1][0]


def test_no_two_addresses_become_one(spark):
    names = [f"{a}{b}" for a in "abcdefghij" for b in range(10)] + list("abcdefghijklmnopqrstuvwxyz") + ["x.y-1", "X.Y-2"]
    docs = spark.createDataFrame([(n, f"{n}@mail.example.com") for n in names], "name string, text string")
    got = {r.name: r.text for r in pii.replace_personal_data(docs, "key").collect()}
    assert len(set(got.values())) == len(names)
    shape = lambda s: re.sub(r"\d", "0", re.sub("[a-z]", "a", s.lower().split("@")[0]))
    assert all(shape(new) == shape(name) and new.endswith("@mail.example.com") for name, new in got.items())
    assert sum(new.split("@")[0] == name for name, new in got.items()) < 10
