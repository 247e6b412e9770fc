"""License statements in documents, found through their rarest words and word positions."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.sources.folder import read_table

# ASCII characters that separate words, once A-Z are in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Template:
    """Usual wording of a license notice, with the phrase that no copy of it may lack."""

    label: str
    key: str
    text: str


# Notices by which authors usually refer to a license, in lower case and without punctuation.
TEMPLATES = (
    Template("mit", "mit license", "released under the mit license"),
    Template("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files the software to deal in the software without restriction"),
    Template("mit", "permission is hereby granted",
             "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache", "apache license", "licensed under the apache license version 2 0"),
    Template("apache", "apache license", "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license you may obtain a copy of the license at"),
    Template("gpl", "general public license", "licensed under the gnu general public license version 3"),
    Template("gpl", "gnu general public license", "this program is free software you can redistribute it and or modify it under the terms of "
             "the gnu general public license as published by the free software foundation"),
    Template("gpl", "general public license",
             "under the terms of the gnu general public license as published by the free software foundation"),
    Template("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    Template("lgpl", "gnu lesser general public license", "this library is free software you can redistribute it and or modify it under the "
             "terms of the gnu lesser general public license as published by the free software foundation"),
    Template("agpl", "gnu affero general public license", "this program is free software you can redistribute it and or modify it under the "
             "terms of the gnu affero general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
    Template("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("isc", "permission to use copy modify and or distribute", "permission to use copy modify and or distribute this software for any "
             "purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("zlib", "this software is provided as is", "this software is provided as is without any express or implied warranty in no event "
             "will the authors be held liable for any damages arising from the use of this software"),
    Template("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template("epl", "eclipse public license", "this program and the accompanying materials are made available under the terms of the eclipse "
             "public license 2 0"),
    Template("cddl", "common development and distribution license", "the contents of this file are subject to the terms of the common "
             "development and distribution license the license you may not use this file except in compliance with the license"),
    Template("boost", "boost software license", "distributed under the boost software license version 1 0"),
    Template("artistic", "artistic license", "you can redistribute it and or modify it under the terms of the artistic license 2 0"),
    Template("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
    Template("wtfpl", "do what the fuck you want to", "do what the fuck you want to public license"),
    Template("eupl", "european union public licence", "licensed under the european union public licence version 1 2 or later the eupl"),
    Template("ofl", "sil open font license", "this font software is licensed under the sil open font license version 1 1"),
    Template("postgresql", "permission to use copy modify and distribute", "permission to use copy modify and distribute this software and its "
             "documentation for any purpose without fee and without a written agreement is hereby granted"),
    Template("ms-pl", "microsoft public license", "this source is subject to the microsoft public license"),
    Template("python", "python software foundation license", "licensed under the python software foundation license version 2"),
    Template("cc0", "cc0 1 0 universal", "to the extent possible under law the author has waived all copyright under cc0 1 0 universal"),
    Template("cc-by", "creative commons attribution 4 0", "licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-sa", "attribution sharealike 4 0", "licensed under a creative commons attribution sharealike 4 0 international license"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("cc-by-nc", "attribution noncommercial 4 0", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-nd", "attribution noderivatives 4 0", "licensed under a creative commons attribution noderivatives 4 0 international license"),
)
# Rarest words of a template under which it is indexed, and how many must agree on its place.
ANCHORS = 4
LEAST_AGREEING = 2
# Share of a template's word weight that must stand in place.
LEAST_COVERAGE = 0.6


def word_list(text: Column) -> Column:
    """The words of a text in lower case; none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_rarity(docs: DataFrame, vocabulary: Sequence[str], text_column: str = "text") -> dict[str, float]:
    """Inverse document frequency over all documents of each word of a fixed vocabulary."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    # Each document also counts under the empty word, which gives their number in the same pass.
    found = F.array_append(F.array_intersect(word_list(F.col(text_column)), known), "")
    counts = dict(docs.select(F.explode(found).alias("word")).groupBy("word").count().collect())
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) + 1e-3 for w in vocabulary}


def constant(value, kind: str) -> Column:
    """A table-free constant of any type, which the optimizer keeps as one literal however large it is."""
    return F.from_json(F.lit(json.dumps({"value": value})), f"struct<value: {kind}>")["value"]


def _start_of(part: Sequence[str], whole: Sequence[str]) -> int:
    return next(i for i in range(len(whole)) if whole[i:i + len(part)] == part)


def template_index(templates: Sequence[Template], rarity: dict[str, float]) -> tuple[dict[str, list[dict]], list[dict]]:
    """Postings of each template's rarest words (template number, position), and what to verify of each template."""
    postings, wordings = defaultdict(list), []
    for number, template in enumerate(templates):
        wording, key = template.text.split(), template.key.split()
        for at in sorted(range(len(wording)), key=lambda i: (-rarity[wording[i]], i))[:ANCHORS]:
            postings[wording[at]].append({"template": number, "at": at})
        total = sum(rarity[word] for word in wording)
        wordings.append({"label": template.label, "key_at": _start_of(key, wording), "key": key,
                         "words": [{"word": word, "weight": rarity[word] / total} for word in wording]})
    return dict(postings), wordings


def _agreeing(starts: Column) -> Column:
    """The places (template, start) that at least LEAST_AGREEING postings name, each once."""
    ordered = F.array_sort(starts)
    back = LEAST_AGREEING - 1
    return F.filter(ordered, lambda place, i: F.coalesce(F.get(ordered, i - back) == place, F.lit(False))
                    & ~F.coalesce(F.get(ordered, i - back - 1) == place, F.lit(False)))


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  text_column: str = "text") -> DataFrame:
    """`docs` with the license phrases and notices that each whole text holds.

    Adds n_words, n_base (places of the given phrases), first_word and last_word (their
    smallest and largest start, NULL without one), base_labels, labels (also those of
    templates) and score: 1 for a complete notice, less for a partial one, 0 for none. Label
    lists are sorted and joined by commas. A NULL text counts as empty. Every document is
    handled on its own, so repeated rows and hot sources need no shuffle.

    Each template is indexed under its rarest words. Those that a document holds are looked up,
    and each posting says where its template would start. Places on which several postings agree
    are verified: the key phrase must be complete, and the other words must stand in place for
    the most part. The index is one constant, so the plan doesn't grow with the templates.
    """
    rarity = word_rarity(docs, sorted({w for t in templates for w in t.text.split()}), text_column)
    postings, wordings = template_index(templates, rarity)
    looked_up = sorted({*postings, *[phrase.split()[0] for phrase in phrases]})
    index = constant(postings, "map<string, array<struct<template: int, at: int>>>")
    checks = constant(wordings, "array<struct<label: string, key_at: int, key: array<string>, words: array<struct<word: string, weight: double>>>>")
    words, hits = F.col("__words"), F.col("__hits")
    found = docs.withColumn("__words", word_list(F.col(text_column))).withColumn("__hits", F.filter(
        F.transform(words, lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
        lambda hit: hit["word"].isin(*looked_up)))

    def stands(phrase: Sequence[str]) -> Column:
        starts = F.filter(hits, lambda hit: (hit["word"] == phrase[0]) & reduce(and_, [
            F.coalesce(F.get(words, hit["at"] + i) == word, F.lit(False)) for i, word in enumerate(phrase)]))
        return F.transform(starts, lambda hit: hit["at"])

    def named(hit: Column) -> Column:
        return F.transform(F.try_element_at(index, hit["word"]), lambda posting: F.struct(
            posting["template"].alias("template"), (hit["at"] - posting["at"]).alias("start")))

    def verified(place: Column) -> Column:
        check = F.get(checks, place["template"])
        in_place = F.aggregate(F.transform(check["words"], lambda word, i: F.when(
            F.get(words, place["start"] + i) == word["word"], word["weight"]).otherwise(0.0)), F.lit(0.0), lambda total, x: total + x)
        whole_key = F.forall(F.transform(check["key"], lambda word, i: F.coalesce(
            F.get(words, place["start"] + check["key_at"] + i) == word, F.lit(False))), lambda same: same)
        return F.struct(check["label"].alias("label"), F.when(whole_key, in_place).otherwise(0.0).alias("score"))

    notices = F.transform(_agreeing(F.flatten(F.filter(F.transform(hits, named), lambda found: found.isNotNull()))), verified)
    found = found.withColumns({f"__phrase{i}": stands(phrase.split()) for i, phrase in enumerate(phrases)}
                              | {"__notices": F.when(F.size(hits) >= LEAST_AGREEING, notices)})
    starts = F.concat(*[F.col(f"__phrase{i}") for i in range(len(phrases))])
    base = F.array_compact(F.array(*[F.when(F.size(f"__phrase{i}") > 0, label) for i, label in enumerate(phrases.values())]))
    sure = F.filter("__notices", lambda notice: notice["score"] >= LEAST_COVERAGE)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.withColumns({
        "n_words": F.size(words).cast("long"), "n_base": F.size(starts).cast("long"),
        "first_word": F.array_min(starts).cast("long"), "last_word": F.array_max(starts).cast("long"),
        "base_labels": joined(base), "labels": joined(F.concat(base, F.coalesce(sure["label"], F.array().cast("array<string>")))),
        "score": F.least(F.lit(1.0), F.coalesce(F.array_max(F.col("__notices")["score"]), F.lit(0.0))),
    }).drop("__words", "__hits", "__notices", *[f"__phrase{i}" for i in range(len(phrases))])


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases, labels and score of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
