"""Physical plan shapes the jobs rely on at scale."""

import re

from lakestrata.plans import audits
from lakestrata.plans import models as M
from lakestrata.plans.refresh import silver_models_from_events
from tests.helpers import frame, plan_text, record


def exchanges(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\s*$\nInput.*\nArguments: (.*)$", plan, re.M)


def rows(spark):
    return frame(spark, [record(record_hash=f"h{i % 3}") for i in range(6)])


def test_latest_version_is_one_shuffle_with_a_map_side_limit(spark):
    plan = plan_text(M.silver_source_events(M.staged_events(M.raw_contract(rows(spark)))))
    shuffles = exchanges(plan)
    assert len(shuffles) == 1 and shuffles[0].startswith("hashpartitioning(record_hash")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_core_models_stay_in_the_jvm(spark):
    for name, df in M.all_models(rows(spark)).items():
        plan = plan_text(df)
        assert "EvalPython" not in plan, name


def test_daily_rollup_aggregates_before_the_shuffle(spark):
    plan = plan_text(M.environment_city_daily(M.silver_metric_observations(M.raw_contract(rows(spark)))))
    assert "HashAggregate" in plan and "partial_" in plan


def test_freshness_distinct_count_reuses_the_dedup_partitioning(spark):
    plan = plan_text(M.silver_dataset_freshness(M.raw_contract(rows(spark))))
    assert len(exchanges(plan)) == 2


def test_normalisation_udf_runs_after_the_aggregation(spark):
    tree = plan_text(audits.location_name_variants(rows(spark))).split("\n\n")[0]
    assert tree.count("ArrowEvalPython") == 1
    below_udf = tree[tree.index("ArrowEvalPython"):]
    assert "HashAggregate" in below_udf


def test_freshness_of_published_events_shuffles_no_hashes(spark):
    shuffles = exchanges(plan_text(silver_models_from_events(rows(spark))["silver_dataset_freshness"]))
    assert shuffles and not any("record_hash" in shuffle for shuffle in shuffles)
