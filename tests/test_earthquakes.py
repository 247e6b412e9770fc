"""Aftershocks and their main events."""

import datetime as dt

from lakestrata.plans.earthquakes import aftershocks, strongest_before
from tests.helpers import plan_text

SCHEMA = "event_id string, event_time timestamp_ntz, magnitude double, latitude double, longitude double"
EVENTS = [
    ("main", dt.datetime(2025, 3, 1), 6.0, 10.0, 179.9),
    ("twin", dt.datetime(2025, 3, 1), 6.0, 10.0, 179.9),
    ("across", dt.datetime(2025, 3, 2), 4.0, 10.0, -179.9),
    ("same", dt.datetime(2025, 3, 2), 4.0, 10.0, -179.9),
    ("late", dt.datetime(2025, 4, 5), 3.0, 10.0, 179.9),
    ("pole", dt.datetime(2025, 3, 1), 5.0, 89.9, 0.0),
    ("beyond", dt.datetime(2025, 3, 31), 3.0, 89.9, 180.0),
]


def written(spark, scratch):
    spark.createDataFrame(EVENTS, SCHEMA).write.parquet(f"{scratch}/events")
    return spark.read.parquet(f"{scratch}/events")


def test_alike_events_share_a_main_event(spark, scratch):
    found = {r.event_id: (r.main_event_id, r.aftershocks_count) for r in aftershocks(written(spark, scratch)).collect()}
    assert found == {"main": (None, 2), "twin": (None, 0), "across": ("main", 0), "same": ("main", 0), "late": (None, 0),
                     "pole": (None, 1), "beyond": ("pole", 0)}


def test_the_copies_of_events_in_cells_are_not_broadcast(spark, scratch):
    assert "BroadcastExchange" not in plan_text(strongest_before(written(spark, scratch), 100.0, 30))
