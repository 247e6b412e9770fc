"""License scan against a plain reading of the rules."""

import random
import re

import pytest

from lakestrata.llm.licenses import ANCHORS, LEAST_COVERAGE, PHRASES, TEMPLATES, scan_licenses, word_rarity

# Notices made up for the test, with changed case, punctuation and line breaks.
TEXTS = ["", None, "Released under the MIT License.", "mit-license MIT\nlicense, the APACHE  License; mit License",
         "This work is licensed under the GNU General Public License, version 3.", "mit licenses and public license",
         "Licensed under CC BY-NC 4.0. Ünïcode wörds", "Licensed under the Apache License, Version 2.0!",
         "Redistribution and use in source and binary forms, with or without modification, are permitted",
         "license " * 3000 + "mit", "MIT LICENSE " * 500, "the cat sat under the mat in the sun"]


def plain_scan(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for parts in [phrase.split()]
              for i in range(len(words)) if words[i:i + len(parts)] == parts]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_scan(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)] + [(None, "mit license", 5)] * 2,
                                 "doc_id long, text string, score int")
    found = scan_licenses(docs)
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(TEXTS):
        row = rows[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain_scan(text)
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert rows[6].labels == "cc-by-nc" and rows[8].labels == "bsd" and rows[11].labels == "" and rows[11].score == 0
    assert rows[2].score > 0.99 and found.count() == len(TEXTS) + 2
    assert scan_licenses(docs.where("false")).count() == 0


def slow_notices(words, rarity):
    """Label and score of every template at every place, if enough of its rarest words stand there."""
    found = []
    for template in TEMPLATES:
        wording, key = template.text.split(), template.key.split()
        key_at = next(i for i in range(len(wording)) if wording[i:i + len(key)] == key)
        rarest = sorted(range(len(wording)), key=lambda i: (-rarity[wording[i]], i))[:ANCHORS]
        for start in range(-len(wording), len(words)):
            there = {i for i, word in enumerate(wording) if 0 <= start + i < len(words) and words[start + i] == word}
            if len(there & set(rarest)) >= 2 and set(range(key_at, key_at + len(key))) <= there:
                found.append((template.label, sum(rarity[wording[i]] for i in there) / sum(rarity[w] for w in wording)))
    return found


def test_notices_equal_a_search_at_every_place(spark):
    chooser, texts = random.Random(1), []
    for template in TEMPLATES * 3:
        words = template.text.split()
        for _ in range(chooser.choice([0, 0, 1, 3, 8])):
            words[chooser.randrange(len(words))] = chooser.choice(["the", "other", "license"])
        words = words[chooser.choice([0, 0, 2]):]
        texts.append(" ".join(["some", "words"] * chooser.randint(0, 3) + words + ["and", "more"] + chooser.choice(TEMPLATES).text.split()))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rarity = word_rarity(docs, sorted({w for t in TEMPLATES for w in t.text.split()}))
    for row in scan_licenses(docs).collect():
        notices = slow_notices(row.text.split(), rarity)
        assert row.score == pytest.approx(min(1, max([score for _, score in notices], default=0)))
        sure = {label for label, score in notices if score >= LEAST_COVERAGE}
        assert set(filter(None, row.labels.split(","))) == sure | set(filter(None, row.base_labels.split(",")))


def test_plan_stays_native_and_small(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plans = [scan_licenses(docs, templates)._jdf.queryExecution() for templates in (TEMPLATES[:3], TEMPLATES)]
    few, many = (plan.executedPlan().toString() for plan in plans)
    assert not any(word in many for word in ("Python", "Pandas", "Exchange", "from_json"))
    assert many.count("lambda") == few.count("lambda")
