"""The record envelope shared by every source, and the strict conform step."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

# The ten envelope columns in their fixed order, with their Spark types.
ENVELOPE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("record_hash", T.StringType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("location_name", T.StringType()),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE.fields)

# Columns every landed file must carry; the other four are optional and read as NULL.
REQUIRED_COLUMNS = ("source", "dataset", "ingestion_date", "loaded_at", "record_hash", "raw_payload")

# The folder levels of the Raw zone, outermost first.
PARTITION_COLUMNS = ("source", "dataset", "ingestion_date")


class ContractError(ValueError):
    """Raised when an input cannot be brought into the record envelope."""


def missing_required(columns, required=REQUIRED_COLUMNS) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def conform(df: DataFrame, schema: T.StructType = ENVELOPE, required=REQUIRED_COLUMNS) -> DataFrame:
    """Select the envelope columns by name and cast them strictly.

    A required column that is absent raises ContractError; an absent optional column becomes a
    typed NULL; extra columns are dropped. Casts use `cast`, which fails the job on a value that
    cannot be converted while ANSI mode is on (the Spark default), instead of producing NULL.
    """
    lacking = missing_required(df.columns, required)
    if lacking:
        raise ContractError(f"input lacks required envelope columns: {', '.join(lacking)}")
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
