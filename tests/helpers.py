"""Shared test helpers: envelope rows, DuckDB comparisons, multiset equality."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from lakestrata.contract import ENVELOPE

TABLES = ("raw_records", "raw_records_legacy", "raw_text_records", "quality_rules", "task_runs")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def record(source="feed", dataset="weather_sample", ingestion_date="2025-01-01", loaded_at="2025-01-01 01:00:00",
           record_hash="h1", raw_payload="{}", observed_at="2025-01-01 00:00:00", metric_name="temperature_celsius",
           metric_value=1.0, location_name="town"):
    """One envelope row; text times are parsed, None stays NULL."""
    return (
        source, dataset, day(ingestion_date) if isinstance(ingestion_date, str) else ingestion_date,
        ts(loaded_at) if isinstance(loaded_at, str) else loaded_at, record_hash, raw_payload,
        ts(observed_at) if isinstance(observed_at, str) else observed_at, metric_name, metric_value, location_name,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


def canonical(value):
    if isinstance(value, float) and math.isnan(value):
        return ("NaN",)
    if isinstance(value, list):
        return tuple(value)
    return value


def multiset(rows):
    return sorted((tuple(canonical(v) for v in r) for r in rows), key=repr)


def assert_same_rows(got, want):
    """Equal as multisets; doubles may differ in their last digits, as sums depend on their order."""
    def rounded(rows):
        return sorted((tuple(canonical(v) for v in r) for r in rows),
                      key=lambda r: repr([f"{v:.6g}" if isinstance(v, float) else v for v in r]))

    got, want = rounded(got), rounded(want)
    assert len(got) == len(want)
    for mine, other in zip(got, want):
        for a, b in zip(mine, other, strict=True):
            assert a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9), (mine, other)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_matches_sql(df, con, sql):
    expected = con.execute(sql)
    names = [c[0] for c in expected.description]
    expected_rows = expected.fetchall()
    assert df.columns == names
    got = multiset(df.collect())
    want = multiset(expected_rows)
    assert_same_rows(got, want)


def codecs(folder: str) -> set[str]:
    """The codecs of all columns in the Parquet files under a folder that have rows."""
    found = set()
    for path in Path(folder).rglob("*.parquet"):
        meta = pq.ParquetFile(path).metadata
        found |= {meta.row_group(g).column(c).compression for g in range(meta.num_row_groups) for c in range(meta.num_columns)}
    return found


def plan_text(df) -> str:
    """The formatted physical plan, as `explain('formatted')` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
