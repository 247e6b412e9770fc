"""Native source files, repaired lines and landing-day summaries."""

import json

import pytest
from lakestrata.sources.native import ingest_files, read_csv_files, read_json_files
from lakestrata.sources.raw import scan_raw
from tests.helpers import  ts


def test_one_record_in_two_formats_is_one_record(spark, scratch):
    # Made-up deliveries: the same records, with another field order, number form and empty fields.
    sound = {"station": "015", "city": 'Say "hi", ok', "observed_at": "2025-01-02T03:04:05Z", "temperature_celsius": 1.50, "wind_speed": None}
    lines = [sound, {"city": "no station", "observed_at": "2025-01-02T03:04:05Z", "temperature_celsius": 2}, {"station": "1", "observed_at": "later"}]
    with open(f"{scratch}/in.json", "w") as file:
        file.write("\n".join(json.dumps(line) for line in lines))
    with open(f"{scratch}/in.csv", "w") as file:
        file.write('wind_speed,temperature_celsius,station,observed_at,city\n,1.5,015,2025-01-02T03:04:05Z,"Say ""hi"", ok"\n'
                   ',2,,2025-01-02T03:04:05Z,no station\n')
    for _ in range(2):  # a delivery that comes again changes nothing
        ingest_files(read_json_files(spark, f"{scratch}/in.json"), "weather_sample", f"{scratch}/raw", f"{scratch}/bad", "a")
        ingest_files(read_csv_files(spark, f"{scratch}/in.csv"), "weather_sample", f"{scratch}/raw", f"{scratch}/bad", "b")
    rows = scan_raw(spark, f"{scratch}/raw").collect()
    assert len(rows) == 2 and len({(r.record_hash, r.raw_payload) for r in rows}) == 1
    assert {(r.source, r.metric_name, r.metric_value, r.location_name, r.observed_at) for r in rows} == {
        ("meteo_api", "temperature_celsius", 1.5, sound["city"], ts("2025-01-02 03:04:05"))}
    assert json.loads(rows[0].raw_payload)["station"] == "015" and spark.read.parquet(f"{scratch}/bad").count() == 3
