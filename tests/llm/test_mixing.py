"""Raking and sampling to target shares."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestrata.llm.mixing import REST, mix, mix_documents, rake, reached_shares


def test_rake_reaches_the_marginals():
    cells = np.random.default_rng(1).random((4, 3, 2)) * 100
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.25, 0.25]), np.array([0.9, 0.1])]
    fitted = cells * rake(cells, targets)
    for axis, target in enumerate(targets):
        others = tuple(i for i in range(3) if i != axis)
        assert np.allclose(fitted.sum(axis=others) / fitted.sum(), target)


def test_rake_without_rows_for_a_target():
    factors = rake(np.array([[1.0, 3.0], [0.0, 0.0]]), [np.array([0.5, 0.5]), np.array([0.5, 0.5])])
    assert np.allclose(factors[0] * [1, 3], [2, 2]) and (factors[1] == 0).all()
    assert (rake(np.zeros((2, 2)), [np.ones(2), np.ones(2)]) == 0).all()


def test_sample_has_the_target_shares(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 10 < 8, 'hot', 'cold') AS source", "IF(id % 7 < 5, 'en', NULL) AS lang", "id % 5 + 1 AS size")
    targets = {"source": {"hot": 0.5, "cold": 0.5}, "lang": {"en": 0.6, REST: 0.4}}
    mixed = mix(docs, targets, F.col("size"))
    assert mixed.count() == 40_000 and mixed.agg(F.max("sampling_rate")).first()[0] == pytest.approx(1)
    sample = mixed.where("sampled").agg(F.sum("size"), F.sum(F.expr("IF(source = 'hot', size, 0)")),
                                        F.sum(F.expr("IF(lang = 'en', size, 0)"))).first()
    assert sample[1] / sample[0] == pytest.approx(0.5, abs=0.02) and sample[2] / sample[0] == pytest.approx(0.6, abs=0.02)
    assert mixed.where("sampled").exceptAll(mix(docs.repartition(7), targets, F.col("size")).where("sampled")).isEmpty()


def test_a_scarce_value_stays_whole_and_costs_the_others_little(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "CASE WHEN id < 10 THEN 'few' WHEN id % 3 = 0 THEN 'b' ELSE 'a' END AS lang")
    mixed = mix(docs, {"lang": {"a": 0.5, "b": 0.4, "few": 0.1}}, F.lit(1))
    kept = {r.lang: r["count"] for r in mixed.where("sampled").groupBy("lang").count().collect()}
    assert kept["few"] == 10 and kept["a"] / kept["b"] == pytest.approx(1.25, abs=0.05)
    assert sum(kept.values()) > 0.7 * 20_000


def test_a_factor_above_the_limit_goes_to_the_other_values():
    cells = np.array([[10.0, 0.0], [500.0, 490.0]])
    fitted = cells * rake(cells, [np.array([0.5, 0.5]), np.array([0.4, 0.6])], most=2)
    assert np.allclose(fitted.sum(axis=1), [20, 980]) and np.allclose(fitted.sum(axis=0), [400, 600])


def test_languages_without_a_target_keep_their_share(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "'a b c' AS text", "'s' AS source",
        "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN NULL WHEN 2 THEN 'pl' WHEN 3 THEN 'de' WHEN 4 THEN 'fr' WHEN 5 THEN 'es' ELSE 'en' END AS lang")
    sample = mix_documents(docs).where("sampled")
    kept = {r.lang: r["count"] / sample.count() for r in sample.groupBy("lang").count().collect()}
    assert kept[None] == pytest.approx(2 / 9, abs=0.03) and kept["pl"] == pytest.approx(1 / 9, abs=0.03)
    excluded = mix(docs, {"lang": {"en": 1.0, REST: 0.0}}, F.lit(1)).where("sampled")
    assert {r.lang for r in excluded.select("lang").distinct().collect()} == {"en"}


def test_rows_without_an_id_are_sampled_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "en" if i % 2 else "de", 7.0) for i in range(4000)],
                                 "doc_id long, text string, lang string, sampling_rate double")
    targets = {"lang": {"en": 0.2, "de": 0.8}}
    mixed = mix(docs, targets, F.lit(1))
    shares = {r.value: (r.target, r.before, r.reached) for r in reached_shares(mixed, targets, F.lit(1)).collect()}
    assert shares["en"] == pytest.approx((0.2, 0.5, 0.2), abs=0.03) and shares["de"] == pytest.approx((0.8, 0.5, 0.8), abs=0.03)


def test_odd_documents(spark):
    docs = spark.createDataFrame([(1, "a b c", None, "src0", 0.5), (1, "a b c", None, "src0", 0.5), (None, None, "en", None, None),
                                  (2, "", "xx", "s", 0.1), (3, "a license", "en", "s", 0.2)],
                                 "doc_id long, text string, lang string, source string, rate double")
    mixed = mix_documents(docs)
    assert mixed.columns == [*docs.columns, "topic", "sampling_rate", "sampled"] and mixed.count() == 5
    assert {r.topic for r in mixed.collect()} == {REST, "licensing"}
    assert mix_documents(docs.where("false")).count() == 0
