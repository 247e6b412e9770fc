"""Audits without reference SQL, checked against exact brute-force results."""

import duckdb

from lakestrata.plans import audits
from lakestrata.plans import models as M
from tests.helpers import frame, record


def test_approx_unique_records_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = audits.approx_unique_records_job(spark, folder).collect()
    exact = dict(duckdb.sql(f"SELECT source || '/' || dataset, count(DISTINCT record_hash) "
                            f"FROM read_parquet('{folder}/raw_records.parquet') GROUP BY ALL").fetchall())
    assert len(got) == len(exact)
    for r in got:
        want = exact[f"{r.source}/{r.dataset}"]
        assert abs(r.approx_unique_records - want) <= 0.05 * want


def test_load_delay_percentiles_are_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    latest = M.raw_contract(M.raw_records(spark, folder))
    got = {(r.source, r.dataset): r for r in audits.load_delay_percentiles(latest).collect()}
    timed = latest.where("observed_at IS NOT NULL AND loaded_at IS NOT NULL")
    delays = {}
    for r in timed.select("source", "dataset", "observed_at", "loaded_at").collect():
        delays.setdefault((r.source, r.dataset), []).append((r.loaded_at - r.observed_at).total_seconds())
    for key, values in delays.items():
        values.sort()
        row = got[key]
        assert row.records_count == len(values) and row.max_delay_seconds == values[-1]
        for q, est in ((0.5, row.p50_delay_seconds), (0.95, row.p95_delay_seconds), (0.99, row.p99_delay_seconds)):
            rank = sum(1 for v in values if v <= est)
            assert abs(rank / len(values) - q) <= 0.01 + 1 / len(values)


def test_landing_day_novelty_counts_first_and_returning_records(spark):
    rows = [record(record_hash="a", ingestion_date="2025-01-01"), record(record_hash="a", ingestion_date="2025-01-02"),
            record(record_hash="a", ingestion_date="2025-01-02"), record(record_hash="b", ingestion_date="2025-01-02"),
            record(record_hash=None, ingestion_date="2025-01-02")]
    got = {r.ingestion_date.day: (r.rows_count, r.records_count, r.new_records_count, r.returning_records_count)
           for r in audits.landing_day_novelty(frame(spark, rows)).collect()}
    assert got == {1: (1, 1, 1, 0), 2: (4, 2, 1, 1)}
