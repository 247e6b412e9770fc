"""Native source files, in JSON or CSV, as records of the envelope with keys computed from content."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.contract import ENVELOPE_COLUMNS
from lakestrata.functions.payload import PAYLOAD_TIME_PATTERN
from lakestrata.sources.raw import land_raw
from lakestrata.sources.text import NUMBER_PATTERN


@dataclass(frozen=True)
class NativeSource:
    """The fields of a producer's files that the envelope needs."""

    source: str
    identity: str
    measurements: tuple[str, ...]
    location: str | None = None
    other_numbers: tuple[str, ...] = ()
    named_by: str | None = None  # a field that names the measurement, instead of the measured field


NATIVE_SOURCES = {
    "weather_sample": NativeSource("meteo_api", "station", (
        "temperature_celsius", "wind_speed", "precipitation_mm", "relative_humidity"), location="city"),
    "earthquake_sample": NativeSource("quake_feed", "event_id", ("magnitude", "depth_km"), location="place",
                                      other_numbers=("latitude", "longitude")),
    "macro_indicator_sample": NativeSource("central_bank_series", "indicator", ("value",), named_by="indicator"),
}


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """One record per line, every field as text."""
    return spark.read.option("primitivesAsString", True).json(path)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with doubled quotes, every field as text."""
    return spark.read.csv(path, header=True, escape='"', multiLine=True)


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def envelope_records(rows: DataFrame, dataset: str, landed: str | None = None) -> DataFrame:
    """The measurements of native records, one row each, and the rejected records.

    `rows` has one text column per field; absent, NULL and empty fields are the same. A record
    without a readable observed_at or without its identity is rejected: it gives one row with
    all columns but source, dataset and raw_payload NULL, and with `rejected` true.

    raw_payload is the record as JSON, with its fields in alphabetical order and numbers in one
    form, so that every file format gives the same text. record_hash depends on dataset,
    identity, metric and time alone: a corrected value is a new version of its record. `landed`
    is the landing day, today by default.
    """
    spec = NATIVE_SOURCES[dataset]
    fields = {name: F.nullif(F.col(f"`{name}`").cast("string"), F.lit("")) for name in rows.columns}

    def field(name: str | None) -> Column:
        return fields.get(name, F.lit(None).cast("string"))

    numbers = {*spec.measurements, *spec.other_numbers}
    plain = [(F.coalesce(_number(text).cast("string"), text) if name in numbers else text).alias(name)
             for name, text in sorted(fields.items())]
    when = field("observed_at")
    time = F.concat_ws(" ", F.regexp_extract(when, PAYLOAD_TIME_PATTERN, 1), F.regexp_extract(when, PAYLOAD_TIME_PATTERN, 2))
    measured = F.array_compact(F.array(*[
        F.when(_number(field(name)).isNotNull(), F.struct((field(spec.named_by) if spec.named_by else F.lit(name)).alias("metric_name"),
                                                          _number(field(name)).alias("metric_value")))
        for name in spec.measurements]))
    records = rows.select(
        F.to_json(F.struct(*plain)).alias("raw_payload"), field(spec.identity).alias("identity"), field(spec.location).alias("location_name"),
        F.when(when.rlike(PAYLOAD_TIME_PATTERN), time.try_cast("timestamp_ntz")).alias("observed_at"), measured.alias("measured"))
    rejected = F.col("observed_at").isNull() | F.col("identity").isNull()
    nothing = F.array(F.lit(None).cast("struct<metric_name: string, metric_value: double>"))
    each = records.withColumn("rejected", rejected).withColumn("one", F.explode(F.when(rejected, nothing).otherwise(F.col("measured"))))
    key = F.sha2(F.to_json(F.struct(F.lit(dataset).alias("d"), "identity", "one.metric_name", "observed_at")), 256)
    sound = ~F.col("rejected")
    return each.select(
        F.lit(spec.source).alias("source"), F.lit(dataset).alias("dataset"),
        F.when(sound, F.lit(landed).cast("date") if landed else F.current_date()).alias("ingestion_date"),
        F.when(sound, F.localtimestamp()).alias("loaded_at"), F.when(sound, key).alias("record_hash"), "raw_payload",
        F.when(sound, F.col("observed_at")).alias("observed_at"), "one.metric_name", "one.metric_value",
        F.when(sound, F.col("location_name")).alias("location_name"), "rejected")


def ingest_files(rows: DataFrame, dataset: str, raw_root: str, quarantine: str, name: str) -> None:
    """Land the measurements of a delivery in Raw and set its rejected records aside.

    A delivery that comes again under its name replaces itself in both places.
    """
    records = envelope_records(rows, dataset)
    land_raw(records.where("NOT rejected").select(*ENVELOPE_COLUMNS), raw_root, batch=name)
    records.where("rejected").select("source", "dataset", "raw_payload").write.mode("overwrite").parquet(f"{quarantine}/delivery={name}")
