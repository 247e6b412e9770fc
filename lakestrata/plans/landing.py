"""Raw-zone jobs: landing batches, reading drifted or scoped roots, conforming, compacting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.contract import ENVELOPE_COLUMNS, conform
from lakestrata.plans import models as M
from lakestrata.session import fresh_workspace
from lakestrata.sources.folder import read_table
from lakestrata.sources.raw import compact_raw, land_raw, scan_raw, scan_raw_drifted, scan_raw_scoped

# The scope of the scoped-contract job: one source, one dataset, one month of landing days.
SCOPE = {"source": "meteo_api", "dataset": "weather_sample", "first_day": "2025-06-01", "last_day": "2025-06-30"}


def land_raw_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every raw record into a fresh Raw folder and read the landed rows back."""
    root = fresh_workspace(spark, "raw")
    land_raw(M.raw_records(spark, folder), root, mode="append")
    return scan_raw(spark, root)


def scan_raw_drifted_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current and the legacy Raw roots as one envelope, aligned by column name."""
    current = read_table(spark, folder, "raw_records")
    legacy = read_table(spark, folder, "raw_records_legacy")
    return scan_raw_drifted([current, legacy])


def conform_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy root conformed strictly to the envelope."""
    return conform(read_table(spark, folder, "raw_records_legacy"))


def scan_raw_scoped_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw contract over one source, dataset and month of landing days (scope first)."""
    return M.raw_contract(scan_raw_scoped(M.raw_records(spark, folder), **SCOPE))


def compact_raw_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land Raw as the landing job does, compact every partition, and read the result back."""
    landed = fresh_workspace(spark, "raw")
    land_raw(M.raw_records(spark, folder), landed, mode="append")
    compact_raw(spark, landed)
    return scan_raw(spark, landed).select(*ENVELOPE_COLUMNS)
