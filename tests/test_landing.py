"""Landing, scanning, drift, conforming, compaction and CSV loading of the Raw zone."""

import glob
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakestrata.contract import ContractError, conform
from lakestrata.plans import models as M
from lakestrata.sources.raw import compact_raw, land_raw, load_csv, scan_raw, scan_raw_drifted, scan_raw_scoped
from tests.helpers import codecs, frame, multiset, plan_text, record


def test_round_trip_keeps_partition_text(spark, scratch):
    rows = [record(source="007", dataset="weather_sample "), record(source="A", dataset="Weather_Sample"),
            record(record_hash="x"), record(record_hash="x")]
    land_raw(frame(spark, rows), f"{scratch}/raw")
    back = scan_raw(spark, f"{scratch}/raw")
    assert multiset(back.collect()) == multiset(rows)
    assert back.schema == frame(spark, rows).schema


@pytest.mark.parametrize("bad", [dict(source=None), dict(dataset=""), dict(ingestion_date=None)])
def test_rejects_rows_without_partition_values(spark, scratch, bad):
    with pytest.raises(ContractError):
        land_raw(frame(spark, [record(**bad)]), f"{scratch}/raw")


def test_landing_twice_leaves_contract_unchanged(spark, scratch):
    rows = [record(record_hash=f"h{i}", metric_value=float(i)) for i in range(5)]
    land_raw(frame(spark, rows), f"{scratch}/raw")
    once = multiset(M.raw_contract(scan_raw(spark, f"{scratch}/raw")).collect())
    land_raw(frame(spark, rows), f"{scratch}/raw")
    assert scan_raw(spark, f"{scratch}/raw").count() == 10
    assert multiset(M.raw_contract(scan_raw(spark, f"{scratch}/raw")).collect()) == once


def test_replace_mode_rewrites_only_batch_partitions(spark, scratch):
    land_raw(frame(spark, [record(ingestion_date="2025-01-01"), record(ingestion_date="2025-01-02")]), f"{scratch}/raw")
    land_raw(frame(spark, [record(ingestion_date="2025-01-02", metric_value=5.0)]), f"{scratch}/raw", mode="replace")
    got = sorted((r.ingestion_date.day, r.metric_value) for r in scan_raw(spark, f"{scratch}/raw").collect())
    assert got == [(1, 1.0), (2, 5.0)]


def test_compaction_merges_small_files_only(spark, scratch):
    rows = [record(record_hash=f"h{i}", ingestion_date=f"2025-01-0{i % 2 + 1}", dataset="weather_sample ") for i in range(6)]
    for r in rows:
        land_raw(frame(spark, [r]), f"{scratch}/raw")
    land_raw(frame(spark, [rows[0]]), f"{scratch}/raw", batch="named")
    # A day whose files are large already, and one that holds a single file.
    large = [record(record_hash=f"big{i}", ingestion_date="2025-01-03", raw_payload=str(random.Random(i).randbytes(30_000))) for i in range(2)]
    for r in [*large, record(ingestion_date="2025-01-04")]:
        land_raw(frame(spark, [r]), f"{scratch}/raw")
    before = set(glob.glob(f"{scratch}/raw/*/*/*/*/*.parquet"))
    everything = [*rows, rows[0], *large, record(ingestion_date="2025-01-04")]
    compact_raw(spark, f"{scratch}/raw", file_bytes=40_000)
    assert multiset(scan_raw(spark, f"{scratch}/raw").collect()) == multiset(everything)
    kept = {path for path in before if "=2025-01-03/" in path or "=2025-01-04/" in path}
    assert kept <= set(glob.glob(f"{scratch}/raw/*/*/*/*/*.parquet"))
    filled = [path for path in glob.glob(f"{scratch}/raw/*/*/*/batch=0/*.parquet") if "-01/" in path or "-02/" in path]
    assert len(filled) == 2


def test_replacing_partitions_takes_named_batches_with_them(spark, scratch):
    land_raw(frame(spark, [record(), record(dataset="other")]), f"{scratch}/raw", batch="stream-1")
    land_raw(frame(spark, [record(metric_value=7.0)]), f"{scratch}/raw", mode="replace")
    assert {(r.dataset, r.metric_value) for r in scan_raw(spark, f"{scratch}/raw").collect()} == {("weather_sample", 7.0), ("other", 1.0)}


def test_scoped_scan_prunes_partitions_before_dedup(spark, scratch):
    rows = [record(ingestion_date="2025-06-10", metric_value=1.0),
            record(ingestion_date="2025-07-02", loaded_at="2025-07-02 00:00:00", metric_value=2.0)]
    land_raw(frame(spark, rows), f"{scratch}/raw")
    scoped = scan_raw_scoped(scan_raw(spark, f"{scratch}/raw"), "feed", "weather_sample", "2025-06-01", "2025-06-30")
    plan = plan_text(scoped)
    assert "(ingestion_date" in plan.split("PartitionFilters:")[1].split("\n")[0]
    assert [r.metric_value for r in M.raw_contract(scoped).collect()] == [1.0]


def test_drifted_roots_align_by_name(spark):
    current = frame(spark, [record()])
    # Made up for the test: a legacy-style root with reordered, extra and differently typed columns.
    legacy = spark.createDataFrame(
        [("extra", 7, "h2", "{}", "007", "weather_sample", "2025-01-03", None, None, "x")],
        "station string, metric_value long, record_hash string, raw_payload string, source string, dataset string,"
        " ingestion_date string, loaded_at timestamp_ntz, observed_at timestamp_ntz, metric_name string")
    out = scan_raw_drifted([current, legacy]).collect()
    assert len(out) == 2
    row = [r for r in out if r.source == "007"][0]
    assert row.metric_value == 7.0 and row.location_name is None and str(row.ingestion_date) == "2025-01-03"


def test_missing_required_column_fails(spark):
    df = frame(spark, [record()]).drop("record_hash")
    with pytest.raises(ContractError):
        scan_raw_drifted([df])


def test_uncastable_value_fails_the_run(spark):
    df = frame(spark, [record()]).withColumn("metric_value", F.lit("x"))
    with pytest.raises(Exception):
        conform(df).collect()


def test_no_file_has_optional_column(spark):
    df = frame(spark, [record()]).drop("location_name")
    assert conform(df).first().location_name is None


def test_csv_with_quoted_json(spark, scratch):
    path = f"{scratch}/records.csv"
    with open(path, "w") as f:
        f.write("source,dataset,ingestion_date,loaded_at,record_hash,raw_payload,observed_at,metric_name,"
                "metric_value,location_name\n")
        f.write('export,weather_sample,2025-03-04,2025-03-04T05:06:07Z,k1,'
                '"{""city"": ""Old Quay"", ""note"": ""a, b""}",2025-03-04T05:00:00Z,wind_speed,3.75,Old Quay\n')
    row = load_csv(spark, path).first()
    assert row.raw_payload == '{"city": "Old Quay", "note": "a, b"}'
    assert row.metric_value == 3.75 and str(row.loaded_at) == "2025-03-04 05:06:07"


def test_glob_without_files_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        scan_raw(spark, f"{scratch}/nothing-here").collect()


def test_columns_missing_from_some_files(spark, scratch):
    rows = [record(ingestion_date="2025-01-01", metric_value=1.0), record(ingestion_date="2025-01-02", metric_value=2.0)]
    for lean, name in ((0, "older"), (1, "newer")):
        for number, row in enumerate(rows):
            df = frame(spark, [row]).drop(*["raw_payload"] if number == lean else [])
            df.write.partitionBy("source", "dataset", "ingestion_date").mode("append").parquet(f"{scratch}/{name}")
        got = {r.metric_value: r.raw_payload for r in scan_raw(spark, f"{scratch}/{name}").collect()}
        assert got == {number + 1.0: None if number == lean else row[5] for number, row in enumerate(rows)}
        with pytest.raises(ContractError, match=rf"ingestion_date=2025-01-0{lean + 1}/.* lacks required columns: raw_payload"):
            scan_raw(spark, f"{scratch}/{name}", every_file=True)
    frame(spark, rows).drop("raw_payload").write.partitionBy("source", "dataset", "ingestion_date").parquet(f"{scratch}/none")
    with pytest.raises(ContractError, match="files under .* lack required columns: raw_payload"):
        scan_raw(spark, f"{scratch}/none")
    land_raw(frame(spark, rows), f"{scratch}/whole")
    assert scan_raw(spark, f"{scratch}/whole", every_file=True).count() == 2


def test_landed_files_are_packed(spark, scratch):
    for _ in range(2):
        land_raw(frame(spark, [record()]), f"{scratch}/raw")
    assert codecs(f"{scratch}/raw") == {"ZSTD"}
    compact_raw(spark, f"{scratch}/raw")
    assert codecs(f"{scratch}/raw") == {"ZSTD"}
