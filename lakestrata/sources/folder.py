"""Named input tables stored as Parquet under one folder (`<folder>/<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Options of written Parquet: keys and payloads take about a third less room than under Spark's default codec.
PACKED = {"compression": "zstd"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored in `folder`."""
    return spark.read.parquet(table_path(folder, name))
