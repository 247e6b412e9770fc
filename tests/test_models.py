"""Silver and Gold models on hand-built inputs with values derived by hand."""

import datetime as dt
import hashlib

from lakestrata.plans import models as M
from lakestrata.plans.quality import evaluate_rules
from tests.helpers import frame, record


def fixture_rows():
    """Made-up readings of one day, one per dataset."""
    return [
        record(source="s1", dataset="weather_sample", ingestion_date="2025-03-04", loaded_at="2025-03-04 07:15:00",
               observed_at="2025-03-04 06:30:00", record_hash="w1", metric_name="temperature_celsius", metric_value=-3.5,
               location_name="Old Quay"),
        record(source="s2", dataset="earthquake_sample", ingestion_date="2025-03-04", loaded_at="2025-03-04 09:00:00",
               observed_at="2025-03-04 08:59:59.250000", record_hash="e1", metric_name="magnitude", metric_value=6.125,
               location_name="off the reef"),
        record(source="s3", dataset="macro_indicator_sample", ingestion_date="2025-03-04", loaded_at="2025-03-04 12:00:00",
               observed_at="2025-03-04 00:00:00", record_hash="m1", metric_name="jobless_rate", metric_value=4.75, location_name=None),
    ]


def key(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_fixture_keys_and_values(spark):
    models = M.all_models(frame(spark, fixture_rows()))
    obs = {r.record_hash: r.observation_id for r in models["silver_metric_observations"].collect()}
    assert obs == {"w1": key("s1||weather_sample||temperature_celsius||2025-03-04 06:30:00||Old Quay"),
                   "e1": key("s2||earthquake_sample||magnitude||2025-03-04 08:59:59.25||off the reef"),
                   "m1": key("s3||macro_indicator_sample||jobless_rate||2025-03-04 00:00:00||")}
    marts = {name: models[name].collect() for name in M.GOLD_TABLES}
    assert [r.environment_city_daily_id for r in marts["gold_environment_city_daily"]] == [key("s1||weather_sample||Old Quay||2025-03-04")]
    assert [r.earthquake_summary_daily_id for r in marts["gold_earthquake_summary_daily"]] == [
        key("s2||earthquake_sample||off the reef||2025-03-04")]
    assert [r.macro_indicators_daily_id for r in marts["gold_macro_indicators_daily"]] == [
        key("s3||macro_indicator_sample||jobless_rate||2025-03-04")]
    day = dt.date(2025, 3, 4)
    assert {(r.pipeline_health_daily_id, r.duplicate_records_count, r.health_date) for r in marts["gold_pipeline_health_daily"]} == {
        (key(f"{r[0]}||{r[1]}||2025-03-04"), 0, day) for r in fixture_rows()}
    env = marts["gold_environment_city_daily"][0]
    assert (env.observations_count, env.avg_temperature_celsius, env.min_temperature_celsius, env.max_temperature_celsius) == (
        1, -3.5, -3.5, -3.5)


def test_fixture_passes_all_rules(spark):
    rules = spark.createDataFrame(
        [(i, "silver", t, c, rule) for i, (t, c, rule) in enumerate([
            ("silver_source_events", "metric_value", "not_null"), ("silver_source_events", "record_hash", "unique"),
            ("gold_macro_indicators_daily", "macro_indicators_daily_id", "unique"),
            ("gold_pipeline_health_daily", "records_count", "not_null")])],
        "rule_id long, layer string, table_name string, column_name string, rule string")
    results = evaluate_rules(rules, M.all_models(frame(spark, fixture_rows()))).collect()
    assert all(r.passed for r in results) and len(results) == 4


def test_observation_key_text_trims_fraction_zeros(spark):
    rows = [record(observed_at="2025-03-01 10:00:00.120000", location_name=None, source="s", dataset="d",
                   metric_name="m")]
    obs = M.silver_metric_observations(M.raw_contract(frame(spark, rows))).first()
    assert obs.observation_id == hashlib.md5(b"s||d||m||2025-03-01 10:00:00.12||").hexdigest()


def test_newest_incomplete_version_hides_older_complete_one(spark):
    rows = [record(metric_value=1.0), record(metric_value=None, loaded_at="2025-01-09 00:00:00")]
    events = M.raw_contract(frame(spark, rows))
    assert events.count() == 1
    assert M.silver_metric_observations(events).count() == 0


def test_nan_is_kept_and_drives_mean_and_max(spark):
    rows = [record(record_hash="a", metric_value=float("nan")), record(record_hash="b", metric_value=3.0),
            record(record_hash="c", metric_value=1.0)]
    obs = M.silver_metric_observations(M.raw_contract(frame(spark, rows)))
    assert obs.count() == 3
    env = M.environment_city_daily(obs).first()
    assert env.avg_temperature_celsius != env.avg_temperature_celsius
    assert env.max_temperature_celsius != env.max_temperature_celsius
    assert env.min_temperature_celsius == 1.0


def test_late_row_counts_on_event_day(spark):
    rows = [record(observed_at="2025-01-01 23:59:59", loaded_at="2025-01-02 03:00:00", ingestion_date="2025-01-02")]
    env = M.environment_city_daily(M.silver_metric_observations(M.raw_contract(frame(spark, rows)))).first()
    assert env.metric_date == dt.date(2025, 1, 1)


def test_null_and_empty_locations_are_two_rows_with_one_key(spark):
    rows = [record(record_hash="a", location_name=None), record(record_hash="b", location_name="")]
    gold = M.all_models(frame(spark, rows))["gold_environment_city_daily"].collect()
    assert len(gold) == 2 and len({r.environment_city_daily_id for r in gold}) == 1


def test_macro_key_ignores_location(spark):
    rows = [record(record_hash=h, dataset="macro_indicator_sample", metric_name="rate", location_name=loc)
            for h, loc in (("a", "x"), ("b", "y"))]
    gold = M.all_models(frame(spark, rows))["gold_macro_indicators_daily"].collect()
    assert len(gold) == 2 and len({r.macro_indicators_daily_id for r in gold}) == 1


def test_two_hashes_same_natural_key_give_two_observations(spark):
    rows = [record(record_hash="a"), record(record_hash="b")]
    obs = M.all_models(frame(spark, rows))["silver_metric_observations"].collect()
    assert len(obs) == 2 and obs[0].observation_id == obs[1].observation_id


def test_health_is_a_snapshot_dated_at_latest_landing(spark):
    rows = [record(record_hash="a", ingestion_date="2025-01-01"), record(record_hash="b", ingestion_date="2025-01-03")]
    health = M.all_models(frame(spark, rows))["gold_pipeline_health_daily"].collect()
    assert len(health) == 1 and health[0].health_date == dt.date(2025, 1, 3)
    assert health[0].first_ingestion_date == dt.date(2025, 1, 1)


def test_freshness_counts_null_hash_row_as_duplicate(spark):
    rows = [record(record_hash=None), record(record_hash=None, loaded_at="2025-01-02 00:00:00"), record(record_hash="a")]
    health = M.all_models(frame(spark, rows))["gold_pipeline_health_daily"].first()
    assert (health.records_count, health.unique_records_count, health.duplicate_records_count) == (2, 1, 1)


def test_freshness_on_undeduplicated_input(spark):
    rows = [record(record_hash="a"), record(record_hash="a"), record(record_hash="b")]
    fresh = M.silver_dataset_freshness(frame(spark, rows)).first()
    assert (fresh.records_count, fresh.unique_records_count) == (3, 2)


def test_empty_input_gives_empty_models(spark):
    models = M.all_models(frame(spark, []))
    assert all(df.count() == 0 for df in models.values())
