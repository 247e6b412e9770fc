"""Incremental maintenance ends equal to a full rebuild and repeats as a no-op."""

import random

import pytest

from lakestrata.plans import incremental as inc
from lakestrata.plans import models as M
from lakestrata.plans.refresh import table_inventory, test_published as check_published
from lakestrata.sources.raw import land_raw, scan_raw
from lakestrata.sources.tables import Lakehouse
from tests.helpers import assert_same_rows, codecs, frame, multiset, record


def older_rows():
    return [
        record(record_hash="a", ingestion_date="2025-01-01", loaded_at="2025-01-01 01:00:00", metric_value=10.0),
        record(record_hash="b", ingestion_date="2025-01-01", loaded_at="2025-01-01 02:00:00", metric_value=20.0,
               observed_at="2025-01-01 01:00:00"),
        record(record_hash="c", ingestion_date="2025-01-02", loaded_at="2025-01-02 01:00:00", metric_value=5.0,
               observed_at="2025-01-02 00:00:00", location_name="village"),
        record(record_hash=None, ingestion_date="2025-01-02", loaded_at="2025-01-02 03:00:00", metric_value=1.0),
        record(record_hash="q", dataset="earthquake_sample", metric_name="magnitude", metric_value=4.5, location_name="coast"),
        record(record_hash="m", dataset="macro_indicator_sample", metric_name="rate", metric_value=1e-10, location_name=None),
        record(record_hash="n", dataset="macro_indicator_sample", metric_name="rate", metric_value=3e-10, location_name=None),
    ]


def batch_rows():
    return [
        # a newer version of a, moved to another day and place
        record(record_hash="a", ingestion_date="2025-01-03", loaded_at="2025-01-03 01:00:00", metric_value=11.0,
               observed_at="2025-01-02 05:00:00", location_name="village"),
        # a late, older version of b that must not win
        record(record_hash="b", ingestion_date="2025-01-03", loaded_at="2025-01-01 00:30:00", metric_value=99.0),
        # c's newest version is incomplete, so c leaves the marts
        record(record_hash="c", ingestion_date="2025-01-03", loaded_at="2025-01-03 02:00:00", metric_value=None,
               observed_at="2025-01-02 00:00:00", location_name="village"),
        record(record_hash="d", ingestion_date="2025-01-03", loaded_at="2025-01-03 03:00:00", metric_value=7.0,
               observed_at="2025-01-03 00:00:00"),
        # the earthquake moves to another place, and one macro value is corrected
        record(record_hash="q", dataset="earthquake_sample", ingestion_date="2025-01-03", loaded_at="2025-01-03 03:00:00",
               metric_name="magnitude", metric_value=4.7, location_name="island"),
        record(record_hash="n", dataset="macro_indicator_sample", ingestion_date="2025-01-03",
               loaded_at="2025-01-03 03:00:00", metric_name="rate", metric_value=5e-10, location_name=None),
        # a record without an event time changes the health of its dataset only
        record(record_hash="u", dataset="river_sample", ingestion_date="2025-01-03", observed_at=None),
    ]


def layers(lake):
    return [("silver", inc.EVENTS), ("silver", inc.OBSERVATIONS), ("silver", inc.FRESHNESS), ("gold", inc.HEALTH),
            *[("gold", mart) for mart in inc.MARTS]]


def assert_equals_rebuild(lake, rows, tables=None):
    """Every published table, as any reader sees it, equals a full build from these Raw rows."""
    full = M.all_models(frame(lake.spark, rows))
    for layer, table in tables or layers(lake):
        got = lake.scan_table(layer, table)
        assert sorted(got.columns) == sorted(full[table].columns)
        assert_same_rows(got.select(*full[table].columns).collect(), full[table].collect())


def published(spark, root, rows):
    lake = Lakehouse(spark, root)
    inc.build_incremental_silver(lake, frame(spark, rows))
    inc.build_incremental_gold(lake)
    return lake


def test_merge_without_gold_equals_rebuild_and_repeats_as_noop(spark, scratch):
    lake = Lakehouse(spark, scratch)
    inc.build_incremental_silver(lake, frame(spark, older_rows()))
    assert inc.merge_batch(lake, frame(spark, batch_rows()))
    assert_equals_rebuild(lake, older_rows() + batch_rows(), layers(lake)[:3])
    assert not inc.merge_batch(lake, frame(spark, batch_rows()))


def test_every_reader_sees_the_merged_tables(spark, scratch):
    lake = published(spark, scratch, older_rows())
    assert_equals_rebuild(lake, older_rows())
    assert inc.merge_batch(lake, frame(spark, batch_rows()))
    rows = older_rows() + batch_rows()
    assert_equals_rebuild(Lakehouse(spark, scratch), rows)
    full = M.all_models(frame(spark, rows))
    counts = {r.table_name: r.row_count for r in table_inventory(lake).collect()}
    assert counts == {table: full[table].count() for _, table in layers(lake)}
    lake.publish_view("gold", "gold_environment_city_daily", "merged_mart")
    assert spark.table("merged_mart").count() == counts["gold_environment_city_daily"]
    rules = spark.createDataFrame(
        [(1, "gold", "gold_environment_city_daily", "environment_city_daily_id", "unique"),
         (2, "gold", "gold_environment_city_daily", "latest_loaded_at", "not_null")],
        "rule_id long, layer string, table_name string, column_name string, rule string")
    assert all(r.passed for r in check_published(lake, rules).collect())


def test_random_merges_equal_rebuilds(spark, scratch):
    """Versions that leave the least, greatest or latest value of a group, or empty it, in any order."""
    chooser = random.Random(4)
    rows = [record(record_hash=f"h{chooser.randrange(25)}", ingestion_date=f"2025-01-{chooser.randint(1, 9):02}",
                   loaded_at=f"2025-01-{chooser.randint(1, 9):02} 0{chooser.randrange(9)}:00:00",
                   observed_at=f"2025-01-{chooser.randint(1, 4):02} 00:00:00", metric_value=chooser.choice([None, 1.0, 2.5, -7.0, float("nan")]),
                   location_name=chooser.choice(["a", "b", None])) for _ in range(120)]
    lake = published(spark, scratch, rows[:50])
    for end in (80, 81, 120):
        inc.merge_batch(lake, frame(spark, rows[:end][-40:]))
        assert_equals_rebuild(lake, rows[:end])


def test_replacing_a_landing_day_restores_older_versions(spark, scratch):
    rows = older_rows() + batch_rows()
    land_raw(frame(spark, rows), f"{scratch}/raw")
    lake = published(spark, f"{scratch}/lake", rows)
    corrected = [r for r in batch_rows() if r[4] == "d"]
    inc.replace_landing_day(lake, f"{scratch}/raw", "2025-01-03", frame(spark, corrected))
    assert_equals_rebuild(lake, older_rows() + corrected)


@pytest.mark.parametrize("step", [0, 4, 8])
def test_a_merge_that_stops_is_finished_by_the_next(spark, scratch, monkeypatch, step):
    lake = published(spark, scratch, older_rows())
    writes = iter(range(100))
    for name in ("replace_periods", "publish_table"):
        def stopping(*arguments, write=getattr(lake, name), **named):
            if next(writes) == step:
                raise RuntimeError("stopped")
            write(*arguments, **named)
        monkeypatch.setattr(lake, name, stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        inc.merge_batch(lake, frame(spark, batch_rows()))
    later = Lakehouse(spark, scratch)
    assert not inc.merge_batch(later, frame(spark, batch_rows()))
    assert_equals_rebuild(later, older_rows() + batch_rows())


def test_a_correction_withdraws_whole_datasets_and_can_be_repeated(spark, scratch):
    rows = older_rows() + batch_rows()
    land_raw(frame(spark, rows), f"{scratch}/raw")
    lake = published(spark, f"{scratch}/lake", rows)
    corrected = [r for r in batch_rows() if r[1] == "weather_sample"]
    left = older_rows() + corrected
    for _ in range(2):
        inc.replace_landing_day(lake, f"{scratch}/raw", "2025-01-03", frame(spark, corrected))
        assert multiset(scan_raw(spark, f"{scratch}/raw").collect()) == multiset(left)
        assert_equals_rebuild(lake, left)


def test_merges_store_their_rows_packed(spark, scratch):
    lake = Lakehouse(spark, scratch)
    inc.build_incremental_silver(lake, frame(spark, older_rows()))
    assert inc.merge_batch(lake, frame(spark, batch_rows()))
    assert codecs(f"{scratch}/work/incoming") == codecs(f"{scratch}/silver") == {"ZSTD"}


def test_a_merge_moves_only_the_landing_days_it_changes(spark, scratch, monkeypatch):
    lake = Lakehouse(spark, scratch)
    inc.build_incremental_silver(lake, frame(spark, older_rows()))
    moved, store = [], lake.store

    def storing(name, rows, period=None):
        stored = store(name, rows, period)
        if period is not None:
            moved.extend(str(r.ingestion_date) for r in stored.collect())
        return stored

    monkeypatch.setattr(lake, "store", storing)
    late = record(record_hash="b", ingestion_date="2025-01-03", loaded_at="2025-01-01 00:30:00", metric_value=99.0)
    fresh = record(record_hash="z", ingestion_date="2025-01-04", loaded_at="2025-01-04 00:30:00")
    assert inc.merge_batch(lake, frame(spark, [late, fresh]))
    assert moved == ["2025-01-04"]


def test_keys_of_any_form_keep_their_text_and_latest_version(spark):
    keys = ["0a", "0A", "0", "", "00", "0a\n", "key", None]
    rows = [record(record_hash=key, loaded_at=f"2025-01-0{day} 00:00:00") for key in keys for day in (1, 2)]
    latest = inc.latest_versions(frame(spark, rows))
    assert multiset(latest.collect()) == multiset(M.raw_contract(frame(spark, rows)).collect())
    assert latest.count() == len(keys)
