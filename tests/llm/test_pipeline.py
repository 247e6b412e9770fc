"""The corpus pipeline stage by stage, over given documents and odd rows."""

import os

import pytest

from corpus_pipeline import STAGES, drop_near_duplicates
from lakestrata.llm.graph import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_the_columns_and_act(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    good = "The river runs past the mill, and the miller counts his sacks before the evening bell."
    odd = [(900_001, None, None, None, None), (900_002, "", "en", "x", 0), (None, f"{good} a@b.example", "en", "x", 5),
           (900_003, f"{good} Write to jo@mail.example.org.", "en", "x", None)]
    docs = spark.read.parquet(f"{folder}/documents.parquet").union(spark.createDataFrame(odd, SCHEMA))
    counts = [docs.count()]
    for name, stage in STAGES[:-1]:
        kept = materialize(stage(spark, docs, folder), name)
        assert kept.schema.names == docs.schema.names
        docs = kept
        counts.append(docs.count())
        if name == "private_data":
            assert docs.where("text LIKE '%@mail%'").isEmpty() and not docs.where("text LIKE '%[EMAIL]%'").isEmpty()
    assert counts[0] > counts[1] > counts[2] == counts[3] >= counts[4] > 0
    packed = STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


@pytest.mark.parametrize("empty", [False, True])
def test_one_document_of_each_group_stays(spark, empty):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(2, text, "en", "a", 1), (1, text, "en", "b", 1), (1, text, "en", "b", 1), (3, "quite another text", None, "c", 1),
            (None, "no id here", "en", "c", 1), (None, "no id here", "en", "c", 1), (None, "nor here", "en", "c", 1)]
    docs = spark.createDataFrame([] if empty else rows, SCHEMA)
    kept = sorted((r.doc_id or 0, r.text[:8]) for r in drop_near_duplicates(spark, docs, "").collect())
    assert kept == ([] if empty else [(0, "no id he"), (0, "nor here"), (1, "word0 wo"), (3, "quite an")])


def test_rows_are_compared_by_text_not_by_id(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(1, text, "en", "a", 1), (2, text, "en", "a", 1), (2, "a text of its own", "en", "a", 1),
            (2, "yet another one here", "en", "a", 1), (42, "the answer to everything", "en", "a", 1),
            (None, None, "en", "a", 1), (None, text, "en", "a", 1)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:8]) for r in kept) == [
        (0, ""), (1, "word0 wo"), (2, "a text o"), (2, "yet anot"), (42, "the answ")]
