"""From crawled documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept, and the folder of the
input tables. All but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakestrata.llm.graph import connected_components, materialize
from lakestrata.llm.mixing import mix_documents
from lakestrata.llm.packing import default_tokenizer, pack_pieces, tokenized_pieces
from lakestrata.llm.private_data import mask_spans, private_spans, train_tagger
from lakestrata.llm.quality import ACCEPTED, quality_scores
from lakestrata.llm.simhash import close_fingerprints, fingerprint_column
from lakestrata.sources.folder import read_table


def _set_aside(docs: DataFrame, added: list[str]) -> DataFrame:
    """The documents with their own columns of these names renamed, as a stage adds columns so named."""
    return docs.withColumnsRenamed({name: f"__given_{name}" for name in added if name in docs.columns})


def _as_given(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f"__given_{c}" if f"__given_{c}" in rows.columns else c).alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. One without text gets the usual score of
    all documents, so it stays if most of them are good."""
    scored = quality_scores(_set_aside(docs, ["quality_score"]), read_table(spark, folder, "labels"))
    return _as_given(scored.where(F.col("quality_score") >= ACCEPTED), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicate texts: the one with the smallest id.

    The text alone decides which rows form a group, so rows that share an id or have none are
    compared like all others. A row without an id stays if no row of its group has one.
    """
    prints = materialize(docs.withColumn("__print", fingerprint_column(F.col("text"), shingle_words=3)), "prints")
    nodes = materialize(prints.select(F.col("__print").alias("node"), F.col("__print").alias("fingerprint")).distinct(),
                        "nodes")
    groups = connected_components(close_fingerprints(nodes, max_bits=3)).select(
        F.col("node").alias("__print"), F.col("component").alias("__group"))
    # Equal fingerprints first, so that a text repeated very often never gathers in one task.
    grouped = _first_row(prints, "__print", docs.columns).join(groups, "__print", "left").withColumn(
        "__group", F.coalesce("__group", "__print"))
    return _first_row(grouped, "__group", docs.columns).select(*docs.columns)


def _first_row(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.col("doc_id").asc_nulls_last(), *columns)
    return rows.withColumn("__row", F.row_number().over(order)).where("__row = 1").drop("__row")


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind, as in [EMAIL]."""
    found = docs.withColumn("__spans", private_spans(F.col("text"), train_tagger(docs), spark))
    masked = found.withColumn("text", mask_spans(F.col("text"), F.col("__spans")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def sample_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics reach their target shares."""
    added = ["topic", "sampling_rate", "sampled"]
    return _as_given(mix_documents(_set_aside(docs, added)).where("sampled"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, in pieces, each with its place in a training sequence."""
    return pack_pieces(materialize(tokenized_pieces(docs, default_tokenizer()), "pieces"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", mask_private_data),
    ("mixing", sample_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; every result is written before the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
