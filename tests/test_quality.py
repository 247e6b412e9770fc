"""Rule evaluation: counting rules, empty inputs and unknown models."""

import pytest
from pyspark.sql import functions as F

from lakestrata.plans.quality import QualityFailure, assert_passed, evaluate_rules, suite_passed, unique_failures
from tests.helpers import plan_text

RULES = "rule_id long, layer string, table_name string, column_name string, rule string"


def test_counts(spark):
    df = spark.createDataFrame([("x", None), ("x", "a"), ("x", "b"), (None, "b"), ("y", None)], "k string, v string")
    rules = spark.createDataFrame([(1, "l", "t", "k", "unique"), (2, "l", "t", "v", "not_null"),
                                   (3, "l", "t", "v", "unique"), (4, "l", "t", "k", "not_null")], RULES)
    got = {r.rule_id: (r.failures, r.passed) for r in evaluate_rules(rules, {"t": df}).collect()}
    assert got == {1: (1, False), 2: (2, False), 3: (1, False), 4: (1, False)}


def test_empty_model_passes_every_rule(spark):
    df = spark.createDataFrame([], "k string")
    rules = spark.createDataFrame([(1, "l", "t", "k", "unique"), (2, "l", "t", "k", "not_null")], RULES)
    results = evaluate_rules(rules, {"t": df})
    assert suite_passed(results)
    assert_passed(results.collect())


def test_failing_suite_signals(spark):
    df = spark.createDataFrame([(None,)], "k string")
    rules = spark.createDataFrame([(1, "l", "t", "k", "not_null")], RULES)
    results = evaluate_rules(rules, {"t": df})
    assert not suite_passed(results)
    with pytest.raises(QualityFailure):
        assert_passed(results.collect())


def test_unknown_model_is_an_error(spark):
    rules = spark.createDataFrame([(1, "l", "missing", "k", "not_null")], RULES)
    with pytest.raises(ValueError):
        evaluate_rules(rules, {})


def test_nan_is_not_null(spark):
    df = spark.createDataFrame([(float("nan"),)], "v double")
    rules = spark.createDataFrame([(1, "l", "t", "v", "not_null")], RULES)
    assert evaluate_rules(rules, {"t": df}).first().failures == 0


def test_unique_tells_keys_in_digits_from_other_text(spark):
    keys = ["0a", "0a", "0A", "a", "a", "", "", "0a\n", "\n", "00", "0", "x" * 9, None, None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rules = spark.createDataFrame([(1, "l", "t", "k", "unique")], RULES)
    assert evaluate_rules(rules, {"t": df}).first().failures == 3  # 0a, a and the empty text


def test_unique_moves_hex_keys_as_bytes(spark):
    keys = spark.range(1000).select(F.md5(F.col("id").cast("string")).alias("k"))
    assert "unhex" in plan_text(unique_failures(keys, "t", "k"))
