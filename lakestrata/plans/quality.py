"""Declared column rules (not_null, unique) evaluated by aggregation.

A rule set is a small table of (rule_id, layer, table_name, column_name, rule). For each
model, all its not_null rules are fused into one aggregate pass that counts NULLs per column;
each unique rule is one grouped count over the non-NULL values of its column. Only the rule
definitions reach the driver (to plan the aggregates); results stay DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakestrata.functions.keys import short_key
from lakestrata.plans.models import models_of_latest, raw_contract, raw_records
from lakestrata.session import fresh_workspace
from lakestrata.sources.folder import PACKED, read_table

RESULT_COLUMNS = ("rule_id", "layer", "table_name", "column_name", "rule", "failures", "passed")
RULE_KINDS = ("not_null", "unique")

_RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("failures", T.LongType()),
])


class QualityFailure(RuntimeError):
    """Raised by `assert_passed` when a suite has failing rules."""


def rule_targets(rules: DataFrame) -> dict[str, dict[str, list[str]]]:
    """The distinct (table, rule, column) triples of a rule set, by table and rule kind."""
    rows = rules.select("table_name", "column_name", "rule").distinct().collect()
    targets: dict[str, dict[str, list[str]]] = {}
    for r in rows:
        if r["rule"] not in RULE_KINDS:
            raise ValueError(f"unknown rule kind {r['rule']!r}")
        targets.setdefault(r["table_name"], {"not_null": [], "unique": []})[r["rule"]].append(r["column_name"])
    for kinds in targets.values():
        for cols in kinds.values():
            cols.sort()
    return targets


def null_failures(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One scan: rows with NULL per column, unpivoted to (table_name, column_name, rule, failures)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures"))
                             for i, c in enumerate(columns)])).alias("r")
    )
    return stacked.select(F.lit(table_name).alias("table_name"), F.col("r.column_name").alias("column_name"),
                          F.lit("not_null").alias("rule"), F.col("r.failures").alias("failures"))


def unique_failures(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Distinct non-NULL values occurring in more than one row (a value in three rows counts once)."""
    repeated = (
        df.select(column).where(F.col(column).isNotNull())
        .groupBy(*short_key(df, column)).count().where(F.col("count") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("rule"),
        "failures",
    )


def evaluate_rules(rules: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate each rule on the model its table_name names.

    Returns one row per rule with its columns copied and failures and passed added. A rule
    that names a model or column that is not there raises ValueError.
    """
    targets = rule_targets(rules)
    unknown = sorted(set(targets) - set(models))
    if unknown:
        raise ValueError(f"rules name models that were not given: {', '.join(unknown)}")
    missing = [f"{name}.{column}" for name, kinds in targets.items() for columns in kinds.values()
               for column in columns if column not in models[name].columns]
    if missing:
        raise ValueError(f"rules name columns that their models lack: {', '.join(sorted(set(missing)))}")
    parts: list[DataFrame] = []
    for table_name, kinds in sorted(targets.items()):
        model = models[table_name]
        if kinds["not_null"]:
            parts.append(null_failures(model, table_name, kinds["not_null"]))
        for column in kinds["unique"]:
            parts.append(unique_failures(model, table_name, column))
    spark = rules.sparkSession
    results = spark.createDataFrame([], _RESULT_SCHEMA)
    for p in parts:
        results = results.unionByName(p)
    # One result per distinct rule on columns of known models, so few.
    joined = rules.join(F.broadcast(results), ["table_name", "column_name", "rule"], "left")
    counted = F.coalesce("failures", F.raise_error(F.lit("a rule has no result")).cast("bigint"))
    return joined.select("rule_id", "layer", "table_name", "column_name", "rule",
                         counted.alias("failures"), (counted == 0).alias("passed"))


def assert_passed(results_rows) -> None:
    failing = [r for r in results_rows if not r["passed"]]
    if failing:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']} ({r['failures']})" for r in failing)
        raise QualityFailure(f"{len(failing)} rule(s) failed: {names}")


def suite_passed(results: DataFrame) -> bool:
    """True when every rule passed; only one boolean reaches the driver."""
    return results.where(~F.col("passed")).isEmpty()


# Jobs over a folder of input tables -----------------------------------------------------------

def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quality_rules")


def _rules_job(spark: SparkSession, folder: str, rule_filter) -> DataFrame:
    rules = quality_rules(spark, folder)
    return test_from_raw(raw_records(spark, folder), rules if rule_filter is None else rules.where(rule_filter))


def test_from_raw(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate rules on the models computed from Raw.

    The latest versions are written once to shared staging; every rule reads only its columns
    of them, so no rule sorts or shuffles the payloads again.
    """
    spark = raw.sparkSession
    path = fresh_workspace(spark, "latest")
    raw_contract(raw).write.options(**PACKED).parquet(path)
    return evaluate_rules(rules, models_of_latest(spark.read.parquet(path)))


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared not_null rule, evaluated on the model it names, computed from Raw."""
    return _rules_job(spark, folder, F.col("rule") == "not_null")


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared unique rule, evaluated on the model it names, computed from Raw."""
    return _rules_job(spark, folder, F.col("rule") == "unique")


def check_silver_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every Silver rule; `suite_passed` on the result says whether the layer passes."""
    return _rules_job(spark, folder, F.col("layer") == "silver")


def check_gold_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every Gold rule on the four marts computed from Raw."""
    return _rules_job(spark, folder, F.col("layer") == "gold")


def test_all_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """All declared rules across raw, staging, Silver and Gold."""
    return _rules_job(spark, folder, None)
