"""Latest version per record: ordering, NULL handling, determinism and idempotence."""

import random

from hypothesis import given, settings, strategies as st

from lakestrata.contract import ENVELOPE_COLUMNS
from lakestrata.operators.dedup import LATEST_VERSION_ORDER
from lakestrata.plans import models as M
from tests.helpers import frame, multiset, record


def latest(spark, rows):
    return M.raw_contract(frame(spark, rows)).collect()


def test_later_load_wins(spark):
    rows = [record(loaded_at="2025-01-01 01:00:00", metric_value=1.0),
            record(loaded_at="2025-01-02 01:00:00", metric_value=2.0)]
    assert [r.metric_value for r in latest(spark, rows)] == [2.0]


def test_equal_loads_later_event_wins(spark):
    rows = [record(observed_at="2025-01-01 00:00:00", metric_value=1.0),
            record(observed_at="2025-01-01 05:00:00", metric_value=2.0)]
    assert [r.metric_value for r in latest(spark, rows)] == [2.0]


def test_one_hash_in_two_datasets_is_one_record(spark):
    rows = [record(dataset="weather_sample"), record(dataset="earthquake_sample", loaded_at="2025-01-03 00:00:00")]
    out = latest(spark, rows)
    assert len(out) == 1 and out[0].dataset == "earthquake_sample"


def test_null_hashes_collapse_to_one_row(spark):
    rows = [record(record_hash=None, metric_value=1.0), record(record_hash=None, metric_value=2.0,
                                                               loaded_at="2025-01-05 00:00:00")]
    out = latest(spark, rows)
    assert len(out) == 1 and out[0].metric_value == 2.0


def test_null_load_time_ranks_below_any_time(spark):
    rows = [record(loaded_at=None, metric_value=1.0), record(loaded_at="2020-01-01 00:00:00", metric_value=2.0)]
    assert [r.metric_value for r in latest(spark, rows)] == [2.0]


def test_full_ties_break_on_remaining_columns(spark):
    rows = [record(raw_payload='{"a":1}', metric_value=1.0), record(raw_payload='{"b":1}', metric_value=9.0),
            record(raw_payload='{"b":1}', metric_value=float("nan"))]
    out = latest(spark, rows)
    assert out[0].raw_payload == '{"b":1}'
    assert out[0].metric_value != out[0].metric_value  # NaN ranks above every number


def test_exact_repeats_collapse_and_rows_are_copied_whole(spark):
    row = record(location_name="  Town ", dataset="Weather_Sample")
    out = latest(spark, [row, row, row])
    assert multiset(out) == multiset([row])


def test_same_winner_under_any_partitioning_and_order(spark):
    rows = [record(record_hash=f"h{i % 5}", raw_payload=f"p{i % 3}", metric_value=float(i % 4)) for i in range(60)]
    expected = multiset(latest(spark, rows))
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = frame(spark, shuffled).repartition(7 - seed)
        assert multiset(M.raw_contract(df).collect()) == expected


def test_second_dedup_changes_nothing(spark):
    rows = [record(record_hash=f"h{i % 4}", loaded_at=f"2025-01-0{1 + i % 3} 00:00:00") for i in range(12)]
    staged = M.staged_events(M.raw_contract(frame(spark, rows)))
    assert multiset(M.silver_source_events(staged).collect()) == multiset(staged.collect())


def brute_force_latest(rows):
    """Brute-force version: sort each key's rows by the version order, NULL lowest."""
    index = {c: i for i, c in enumerate(ENVELOPE_COLUMNS)}

    def rank(value):
        if value is None:
            return (0,)
        if isinstance(value, float) and value != value:
            return (2,)
        return (1, value)

    groups = {}
    for r in rows:
        groups.setdefault(r[index["record_hash"]], []).append(r)
    return [max(g, key=lambda r: tuple(rank(r[index[c]]) for c in LATEST_VERSION_ORDER)) for g in groups.values()]


values = st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.0, float("nan")]))
rows_strategy = st.lists(
    st.builds(
        lambda h, load, obs, payload, value: record(record_hash=h, loaded_at=load, observed_at=obs,
                                                    raw_payload=payload, metric_value=value),
        st.sampled_from(["a", "b", "c", None]),
        st.sampled_from(["2025-01-01 00:00:00", "2025-01-02 00:00:00", None]),
        st.sampled_from(["2025-01-01 00:00:00", "2025-01-01 00:00:00.5", None]),
        st.sampled_from(["x", "y", None]),
        values,
    ),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_matches_brute_force(spark, rows):
    assert multiset(M.raw_contract(frame(spark, rows)).collect()) == multiset(brute_force_latest(rows))
