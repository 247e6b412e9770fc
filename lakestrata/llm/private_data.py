"""Personal data in texts: fixed patterns, and a learned tagger for what they miss."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.llm.disguises import disguised_text, plainly
from lakestrata.llm.tagger import AT, STRIDE, WINDOW, Tagger, char_classes
from lakestrata.sources.folder import read_table

KINDS = ("email", "ip", "card", "phone")
TRAIN_DOCUMENTS = 20_000
TRAIN_STEPS = 600
TRAIN_WINDOWS = 20_000

MARK = re.compile(r"[0-9@]")
# An address without an at sign or without dots has one of these.
DOT_WORD = re.compile(r"(?<![a-z])dot(?![a-z])", re.IGNORECASE)
AT_WORD = re.compile(r"[(\[{]\s?at\s?[)\]}]", re.IGNORECASE)
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses, found from their at signs in one pass."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, free := domain.end()))
        at = text.find("@", free if domain else at + 1)
    return found


def passes_luhn(digits: str) -> bool:
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * n, 10)) for n in numbers[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """E-mail and IP addresses, card and phone numbers as (start, end, kind), by start and kind.

    IP parts are at most 255, cards have 12 to 19 digits and a valid check digit, phone
    numbers start with + and have 9 to 15 digits.
    """
    spans = [(start, end, 0) for start, end in emails(text)]
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append((*match.span(), 1))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((*match.span(), 2))
    if "+" in text:
        spans += [(*match.span(), 3) for match in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, match[0])) <= 15]
    return sorted(spans, key=lambda span: (span[0], span[2]))


def spelled_signs(text: str) -> list[int]:
    """Where a text has the word "dot", or "at" in brackets."""
    dots = DOT_WORD.finditer(text) if "dot" in text.lower() else ()
    return [match.start() for match in (*dots, *AT_WORD.finditer(text))]


def likely_places(text: str, classes: np.ndarray) -> np.ndarray:
    """Positions of digits, at signs and spelled signs, in order. All personal data holds one."""
    marks, spelled = np.flatnonzero(classes <= AT), spelled_signs(text)
    return np.union1d(marks, spelled).astype(np.int64) if spelled else marks


def labelled_windows(text: str, spans: list[tuple[int, int, int]] | None = None) -> list[tuple[bytes, bytes]]:
    """Character classes and tags of the windows of a text that may hold personal data.

    The tags mark `spans`, or those of the fixed patterns.
    """
    classes = char_classes(text)
    tags = np.zeros(len(classes), np.uint8)
    for start, end, kind in pattern_spans(text) if spans is None else spans:
        tags[start], tags[start + 1:end] = 2 * kind + 1, 2 * kind + 2
    marks = likely_places(text, classes) // STRIDE
    starts = [w * STRIDE for w in np.unique(np.r_[marks, marks - 1]) if w >= 0 and (w + 2) * STRIDE <= len(classes)]
    return [(classes[s:s + WINDOW].tobytes(), tags[s:s + WINDOW].tobytes()) for s in starts]


def train_tagger(docs: DataFrame, documents: int = TRAIN_DOCUMENTS, steps: int = TRAIN_STEPS,
                 windows: int = TRAIN_WINDOWS) -> Tagger | None:
    """Learn to find personal data that is written so that the fixed patterns miss it.

    Texts of about `documents` documents serve as surroundings: the spans that the patterns label
    there, and some blanks, get made-up values in disguise, such as "jane (at) example dot org".
    At most `windows` windows of these texts, an even sample, are gathered on the driver to learn
    from. None if there are no texts of two words or more.
    """
    share = min(1.0, documents / max(1, docs.count()))
    chosen = docs.where((F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < int(share * (1 << 20))) & F.col("text").contains(" "))

    @F.pandas_udf("array<struct<classes: binary, tags: binary>>")
    def disguised(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"classes": c, "tags": t} for c, t in labelled_windows(*disguised_text(text, pattern_spans(text)))])

    found = chosen.select(F.explode(disguised("text")).alias("w")).select("w.*")
    rows = found.orderBy(F.xxhash64("classes"), "tags").limit(windows).toPandas()
    if not any(map(any, rows["tags"])):
        return None
    classes, tags = (np.frombuffer(b"".join(rows[c]), np.uint8).reshape(-1, WINDOW) for c in ("classes", "tags"))
    tagger = Tagger(len(KINDS))
    tagger.train(classes, tags.astype(np.int64), steps)
    return tagger


def private_spans(text: Column, tagger: Tagger | None, spark: SparkSession) -> Column:
    """Spans of personal data in whole texts: array of kind, start, end and pattern.

    Positions count code points, the end is exclusive. `pattern` tells the spans of the fixed
    patterns; the tagger's, such as addresses with "at" and "dot", are added where they overlap
    none of those. Ordered by start, then
    in the order of KINDS. A NULL or empty text has none.
    """
    shared = spark.sparkContext.broadcast(tagger)

    @F.pandas_udf("array<struct<kind: string, start: long, end: long, pattern: boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        marked = [i for i, text in enumerate(texts) if text and (MARK.search(text) or spelled_signs(text))]
        known = {i: pattern_spans(texts.iloc[i]) for i in marked}
        learned = dict(zip(marked, tagged_texts(shared.value, [texts.iloc[i] for i in marked]))) if shared.value else {}
        return pd.Series([merged_spans(known.get(i, []), learned.get(i, [])) for i in range(len(texts))])

    return find(text)


def tagged_texts(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """The tagger's spans in each text, widened to whole words, as far as their values are plausible."""
    classes = [char_classes(text) for text in texts]
    found = tagger.spans(classes, places=[likely_places(*pair) for pair in zip(texts, classes)])
    return [[span for span in (whole_words(text, *s) for s in spans) if plausible(text[span[0]:span[1]], span[2])]
            for text, spans in zip(texts, found)]


def whole_words(text: str, start: int, end: int, kind: int) -> tuple[int, int, int]:
    """The span without blanks around it, widened to the ends of words; by a window's length at most."""
    while start < end and text[start].isspace():
        start += 1
    while end > start and text[end - 1].isspace():
        end -= 1
    least, most = max(0, start - WINDOW), min(len(text), end + WINDOW)
    while least < start < end and text[start].isalnum() and text[start - 1].isalnum():
        start -= 1
    while start < end < most and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return start, end, kind


def merged_spans(known: list[tuple[int, int, int]], learned: list[tuple[int, int, int]]) -> list[dict]:
    taken = np.array([(start, end) for start, end, _ in known]).reshape(-1, 2)
    spans = [(*span, True) for span in known]
    for start, end, kind in learned:
        if not ((taken[:, 0] < end) & (taken[:, 1] > start)).any():
            spans.append((start, end, kind, False))
    return [{"kind": KINDS[kind], "start": start, "end": end, "pattern": pattern}
            for start, end, kind, pattern in sorted(spans, key=lambda span: (span[0], span[2]))]


def plausible(value: str, kind: int) -> bool:
    """Whether a tagged span has what its kind can't do without, such as a card's check digit."""
    numbers = re.findall(r"[0-9]+", value)
    digits = "".join(numbers)
    if KINDS[kind] == "email":
        address = plainly(value)
        return "@" in address[1:-1] and "." in address and not re.search(r"\s", address)
    if KINDS[kind] == "ip":
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 12 <= len(digits) <= 19 and passes_luhn(digits) if KINDS[kind] == "card" else 9 <= len(digits) <= 15


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([masked(t, s) for t, s in zip(texts, found)], dtype=object)

    return F.when(F.size(spans) > 0, mask(text, spans)).otherwise(text)


def masked(text: str | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and checksum of the fixed patterns, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = docs.select("doc_id", private_spans(F.col("text"), train_tagger(docs), spark).alias("spans"))
    base = F.filter("spans", lambda s: s["pattern"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
