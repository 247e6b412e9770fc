"""The Raw zone: partitioned Parquet under source=/dataset=/ingestion_date=/batch= folders.

The last level keeps named batches apart, so that landing one again replaces only itself. Batches
without a name share one folder of each partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakestrata.contract import (ENVELOPE, ENVELOPE_COLUMNS, PARTITION_COLUMNS, REQUIRED_COLUMNS,
                                 ContractError, conform, missing_required)
from lakestrata.session import fresh_workspace, remove_workspace
from lakestrata.sources.catalogue import file_schemas, lacking_columns
from lakestrata.sources.folder import PACKED
from lakestrata.sources.text import load_text_records

BATCH = "batch"
UNNAMED = "0"
# Size of the files that compaction aims at.
FILE_BYTES = 256 << 20
LANDED_FILES = T.StructType([*ENVELOPE.fields, T.StructField(BATCH, T.StringType())])
PARTITION_FOLDER = rf"^(.*)/{BATCH}=[^/]*/[^/]+$"


def scan_raw(spark: SparkSession, root: str, every_file: bool = False) -> DataFrame:
    """Read every Raw file under `root` into the envelope.

    The schema is given, so partition folder text is never re-typed ('007' stays text); the
    three folder levels become columns. File columns are matched by name, and one that a file
    lacks reads as NULL there. A required column that no file holds raises ContractError. With
    `every_file`, so does one that any file lacks; this reads the footers of all files first.
    """
    root = root.rstrip("/")
    # Spark shows the columns of a few files only. Where these hold all, so does the folder.
    lacking = missing_required(spark.read.parquet(root).columns)
    if lacking or every_file:
        files = lacking_columns(file_schemas(spark, root), REQUIRED_COLUMNS)
        if every_file:
            first = files.where(F.size("lacking") > 0).agg(F.min(F.struct("path", "lacking")).alias("first")).first()["first"]
            if first:
                raise ContractError(f"{first['path']} lacks required columns: {', '.join(first['lacking'])}")
        held = files.agg(*[F.min(F.array_contains("lacking", c)).alias(c) for c in REQUIRED_COLUMNS]).first()
        lacking = [c for c in REQUIRED_COLUMNS if held[c] is not False]
    if lacking:
        raise ContractError(f"files under {root} lack required columns: {', '.join(lacking)}")
    return spark.read.schema(ENVELOPE).parquet(root).select(*ENVELOPE_COLUMNS)


def scan_raw_scoped(raw: DataFrame, source: str | None = None, dataset: str | None = None,
                    first_day: dt.date | str | None = None, last_day: dt.date | str | None = None) -> DataFrame:
    """Restrict Raw to one source, dataset and landing-day range (inclusive), exactly as given.

    Apply it before deduplication: on a partitioned Raw folder the predicates prune whole
    directories, and a version landed outside the scope can never win.
    """
    cond = F.lit(True)
    if source is not None:
        cond = cond & (F.col("source") == F.lit(source))
    if dataset is not None:
        cond = cond & (F.col("dataset") == F.lit(dataset))
    if first_day is not None:
        cond = cond & (F.col("ingestion_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        cond = cond & (F.col("ingestion_date") <= F.lit(last_day).cast("date"))
    return raw.where(cond)


def scan_raw_drifted(frames: Sequence[DataFrame], required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Union Raw roots whose files drifted apart, aligned by column name.

    Each root is read with its own schema, checked for the required columns, conformed
    (cast by name, extras dropped, absent optional columns NULL), and the results unioned with
    every row kept. Reading roots separately avoids `mergeSchema`, which fails on int versus
    double columns.
    """
    if not frames:
        raise ValueError("at least one root is needed")
    out = None
    for i, frame in enumerate(frames):
        lacking = missing_required(frame.columns, required)
        if lacking:
            raise ContractError(f"root {i} lacks required columns: {', '.join(lacking)}")
        typed = conform(frame, required=required)
        out = typed if out is None else out.unionByName(typed)
    return out


def reject_bad_partitions(df: DataFrame) -> None:
    """Fail when any row has a NULL or empty partition value (it would land in no folder)."""
    cond = None
    for c in PARTITION_COLUMNS:
        bad = F.col(c).isNull() | (F.col(c).cast("string") == F.lit(""))
        cond = bad if cond is None else cond | bad
    if not df.where(cond).isEmpty():
        raise ContractError("batch holds rows with a NULL or empty source, dataset or ingestion_date")


def cluster_for_write(df: DataFrame) -> DataFrame:
    """Group rows by Raw partition before a partitioned write, so each folder gets few files.

    The `rebalance` hint lets adaptive execution size the writer tasks: rows of one partition
    stay together, small partitions share a task, and a partition larger than the advisory
    size (`spark.sql.adaptive.advisoryPartitionSizeInBytes`) is split over several tasks, so
    one hot partition never lands on a single writer.
    """
    return df.hint("rebalance", *PARTITION_COLUMNS)


def land_raw(df: DataFrame, root: str, mode: str = "append", batch: str | None = None) -> None:
    """Write records to the Raw zone partitioned by source, dataset and ingestion date.

    Rows are conformed first, and a batch with a NULL or empty partition value is rejected.
    `append` never touches rows of other batches. A batch with a name replaces what was landed
    under that name, so it lands exactly once however often it comes; without a name, a rerun
    adds exact copies, which the latest-version rule collapses. `replace` rewrites only the
    partitions present in the batch, for corrections.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    typed = conform(df)
    reject_bad_partitions(typed)
    writer = cluster_for_write(typed.withColumn(BATCH, F.lit(batch or UNNAMED))).write.options(**PACKED).partitionBy(*PARTITION_COLUMNS, BATCH)
    if mode == "append" and batch is None:
        writer.mode("append").parquet(root)
        return
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
    if mode == "replace":
        landed = _landed_files(df.sparkSession, root)
        covered = landed.join(typed.select(*PARTITION_COLUMNS).distinct(), list(PARTITION_COLUMNS), "left_semi")
        _empty(df.sparkSession, covered.where(F.col(BATCH) != (batch or UNNAMED)))


def _landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Partition values and file of every row, of which only the folders are read."""
    rows = spark.read.schema(LANDED_FILES).parquet(root)
    return rows.select(*PARTITION_COLUMNS, BATCH, F.col("_metadata.file_path").alias("file"))


def _empty(spark: SparkSession, files: DataFrame) -> None:
    """Empty the folders that hold some files: the batches of a few partitions, so a short list."""
    nothing = spark.createDataFrame([], ENVELOPE).drop(*PARTITION_COLUMNS)
    for (folder,) in files.select(F.regexp_extract("file", r"^(.*)/[^/]+$", 1)).distinct().collect():
        nothing.write.mode("overwrite").parquet(_plain_path(spark, folder))


def _plain_path(spark: SparkSession, address: str) -> str:
    """The path that a percent-encoded file address names."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(address)).toString()


def replace_raw_day(spark: SparkSession, root: str, day: dt.date | str, corrected: DataFrame) -> None:
    """Make `corrected` all that Raw holds of one landing day; its datasets that lack are emptied."""
    typed = conform(corrected)
    if not typed.where(~F.col("ingestion_date").eqNullSafe(F.lit(day).cast("date"))).isEmpty():
        raise ContractError(f"the correction holds rows of other landing days than {day}")
    land_raw(typed, root, mode="replace")
    landed = _landed_files(spark, root).where(F.col("ingestion_date") == F.lit(day).cast("date"))
    pairs = ["source", "dataset"]
    _empty(spark, landed.join(typed.select(*pairs).distinct(), pairs, "left_anti"))


def compact_raw(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> None:
    """Merge the small files of each Raw partition, in place, into files of about `file_bytes`.

    Only partitions that can do with fewer files are read and written. Their rows are stored
    apart first, then take the place of the old files. While a partition also holds named
    batches, readers may for a moment see rows twice, which the latest-version rule collapses.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(root)
    folders = files.groupBy(F.regexp_extract("_metadata.file_path", PARTITION_FOLDER, 1).alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.greatest(F.lit(1), F.ceil(F.sum("length") / file_bytes)).alias("wanted"))
    # One row per partition with too many files.
    plan = folders.where("wanted < files").select("folder", "wanted").collect()
    if not plan:
        return
    crowded = spark.read.schema(LANDED_FILES).option("basePath", root).parquet(*[_plain_path(spark, row.folder) for row in plan])
    sizes = spark.createDataFrame(plan, "folder string, wanted long")
    named = crowded.withColumn("folder", F.regexp_extract("_metadata.file_path", PARTITION_FOLDER, 1))
    work = fresh_workspace(spark, "compacting")
    named.join(F.broadcast(sizes), "folder").withColumn("part", F.floor(F.rand(seed=3) * F.col("wanted"))).write.options(**PACKED).parquet(work)
    stored = spark.read.parquet(work)
    merged = stored.drop("folder", "wanted", BATCH).withColumn(BATCH, F.lit(UNNAMED))
    merged.repartition(*PARTITION_COLUMNS, "part").drop("part").write.options(**PACKED).partitionBy(*PARTITION_COLUMNS, BATCH).mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
    moved = stored.select(*PARTITION_COLUMNS).distinct()
    _empty(spark, _landed_files(spark, root).where(F.col(BATCH) != UNNAMED).join(moved, list(PARTITION_COLUMNS), "left_semi"))
    remove_workspace(spark, work)


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed records of a headed CSV export with quoted JSON payloads (doubled quotes).

    Columns are matched by header name, and a header without a required column raises
    ContractError. Fields are read and lines rejected as in the text feed.
    """
    lines = spark.read.csv(path, header=True, escape='"', multiLine=True)
    lacking = missing_required(lines.columns)
    if lacking:
        raise ContractError(f"{path} lacks required columns: {', '.join(lacking)}")
    present = set(lines.columns)
    return load_text_records(lines.select(*[
        F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in ENVELOPE_COLUMNS]))
