"""Personal data: patterns against plain regular expressions, the tagger on held-out windows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestrata.llm.disguises import disguised_text, plainly
from lakestrata.llm.private_data import (labelled_windows, mask_spans, masked, passes_luhn, pattern_spans, plausible,
                                         private_spans, spelled_signs, tagged_texts, train_tagger)
from lakestrata.llm.tagger import WINDOW, Tagger, char_classes

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", match[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                spans.append((*match.span(), kind))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def made_up_text(random):
    """Text made up for the test: pieces of addresses and numbers, joined at random."""
    pieces = ["a@b.c", "x.y+z@mail.example.com", "@", "..", "1.2.3.4", "256.1.1.1", "010.0.0.1", "4111 1111 1111 1111", "4111111111111112",
              "+1 (212) 555-0100", "+4930123456", "+", "-", " ", " ", "word", "é", "12", ".5", "_u@v.w-", "@d.e"]
    return "".join(random.choice(pieces) for _ in range(random.integers(1, 14)))


def test_patterns_equal_plain_regular_expressions():
    random = np.random.default_rng(1)
    for text in [made_up_text(random) for _ in range(5000)]:
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000):
        pattern_spans(text)


def test_gradient_equals_finite_differences():
    random, tagger = np.random.default_rng(2), Tagger(kinds=1)
    classes, tags = random.integers(0, 10, (2, 7)), random.integers(0, 3, (2, 7))

    def loss():
        scores, moves, total = tagger.emissions(classes), tagger.params["moves"], 0.0
        for s, t in zip(scores, tags):
            ways = s[0]
            for at in range(1, len(s)):
                ways = np.log(np.exp(ways[:, None] + moves).sum(axis=0)) + s[at]
            total += np.log(np.exp(ways).sum()) - s[range(len(s)), t].sum() - moves[t[:-1], t[1:]].sum()
        return total / len(scores)

    gradient = tagger.gradient(classes, tags)
    for name, values in tagger.params.items():
        place = tuple(random.integers(0, n) for n in values.shape)
        if name.endswith("_in"):
            place = (classes[0, 3], place[1])
        values[place] += 1e-5
        high = loss()
        values[place] -= 2e-5
        slope = (high - loss()) / 2e-5
        values[place] += 1e-5
        assert slope == pytest.approx(gradient[name][place], abs=1e-4), name


def windows(texts):
    found = [w for text in texts for w in labelled_windows(text)]
    return [np.frombuffer(b"".join(part), np.uint8).reshape(-1, WINDOW) for part in zip(*found)]


def test_tagger_on_held_out_texts():
    random = np.random.default_rng(3)

    def text():
        """Made up for the test: words around one address or number."""
        n = lambda low, high: random.integers(low, high)
        value = [f"user{n(1, 99)}@mail{n(1, 9)}.example.com", f"{n(10, 250)}.{n(10, 250)}.{n(10, 250)}.{n(10, 250)}",
                 f"+1 ({n(200, 999)}) 555-{n(1000, 9999)}", f"id{n(1000, 99999)}", f"{n(1900, 2030)}"][n(0, 5)]
        words = [["the", "and", "river", "of", "stone"][n(0, 5)] for _ in range(30)]
        return " ".join(words[:15] + [value] + words[15:])

    tagger = Tagger(kinds=4)
    classes, tags = windows([text() for _ in range(600)])
    tagger.train(classes, tags.astype(np.int64), steps=250)
    tests = [text() for _ in range(200)]
    found = tagger.spans([char_classes(t) for t in tests], at_once=64)
    assert np.mean([set(f) == set(pattern_spans(t)) for f, t in zip(found, tests)]) > 0.9


def test_spans_and_masks_in_odd_documents(spark):
    card = "4111 1111 1111 1111"
    texts = ["", None, "mail a.b@example.org now", f"é {card}, " * 3, "no data " * 20_000 + "10.0.0.1", "nothing"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "a@b.c")] * 2, "doc_id long, text string")
    found = docs.withColumn("spans", private_spans(F.col("text"), train_tagger(docs, steps=20), spark))
    rows = {r.doc_id: r for r in found.withColumn("text", mask_spans(F.col("text"), F.col("spans"))).collect()}
    patterns = {i: [(s["start"], s["end"]) for s in r.spans if s["pattern"]] for i, r in rows.items()}
    assert patterns == {0: [], 1: [], 2: [(5, 20)], 3: [(2 + 23 * i, 21 + 23 * i) for i in range(3)], 4: [(160_000, 160_008)],
                        5: [], None: [(0, 5)]}
    assert rows[2].text == "mail [EMAIL] now" and rows[1].text is None and rows[4].text.endswith(" [IP]")
    assert found.count() == 8 and train_tagger(docs.where("false")) is None


def test_overlapping_spans_become_one_mask():
    spans = [{"kind": "ip", "start": 2, "end": 9}, {"kind": "card", "start": 5, "end": 12}, {"kind": "ip", "start": 14, "end": 15}]
    assert masked("a 1234567890 b c", spans) == "a [IP] b[IP]c"


def test_tagged_values_need_what_their_kind_has():
    """Numbers and addresses made up for the test."""
    good = [("a.b@example", 0), ("10 0 0 1", 1), ("4111.1111.1111.1111", 2), ("0049 30 123456", 3)]
    assert all(plausible(*span) for span in good)
    assert not any(plausible(*span) for span in [("@example.org", 0), ("999.1.1.1", 1), ("4111111111111112", 2), ("12 34", 3)])


def test_disguised_values_are_found_in_held_out_texts():
    """Texts made up for the test. The tagger learns from some and searches others."""
    random = np.random.default_rng(6)
    words = "the and river of stone at dot com data total Oder und été".split()

    def texts(count):
        return [" ".join(random.choice(words, 60)) for _ in range(count)]

    examples = [labelled_windows(*disguised_text(text, [])) for text in texts(2500)]
    classes, tags = (np.frombuffer(b"".join(part), np.uint8).reshape(-1, WINDOW) for part in zip(*sum(examples, [])))
    tagger = Tagger(kinds=4)
    tagger.train(classes, tags.astype(np.int64), steps=600)

    hidden = [disguised_text(text, []) for text in texts(500)]
    found = tagged_texts(tagger, [text for text, _ in hidden])
    wanted = [[s for s in spans if plausible(text[s[0]:s[1]], s[2])] for text, spans in hidden]
    for kind in (0, 1, 3):
        hits = [span in f for spans, f in zip(wanted, found) for span in spans if span[2] == kind]
        assert len(hits) > 150 and np.mean(hits) >= 0.9, kind
    wrong = [s for (_, spans), f in zip(hidden, found) for s in f if not any(s[0] < end and s[1] > start for start, end, _ in spans)]
    assert len(wrong) <= 5
    assert not any(tagged_texts(tagger, texts(500)))


def test_disguised_texts_keep_given_spans_in_place():
    text = "write to a.b@example.org or 10.0.0.1 now"
    for extra in range(50):
        new, spans = disguised_text(text + " and" * extra, pattern_spans(text))
        assert new == disguised_text(text + " and" * extra, pattern_spans(text))[0]
        assert len(spans) >= 2 and all(start < end <= len(new) and not new[start].isspace() for start, end, _ in spans)
    assert disguised_text("", []) == ("", [])


def test_spelled_signs():
    assert plainly("jane (at) example [dot] org") == plainly("jane AT example . org") == "jane@example.org"
    assert spelled_signs("a dot, anecdotes [at] DOT") == [2, 22, 17] and spelled_signs("at the data") == []
