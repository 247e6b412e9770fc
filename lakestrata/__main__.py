"""Command line: land a batch, run the gated refresh, or run a rule suite.

    python -m lakestrata land    --batch PATH --raw ROOT
    python -m lakestrata refresh --raw ROOT --rules PATH --warehouse ROOT [--layers silver,gold]
    python -m lakestrata test    --warehouse ROOT --rules PATH [--layer silver]   (the published tables)
    python -m lakestrata test    --raw ROOT --rules PATH [--layer silver]   (models computed from Raw)

`refresh` and `test` exit with status 1 when any rule fails, so a scheduler stops the flow.
Set `spark.checkpoint.dir` (for example with spark-submit --conf) to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession, functions as F

from lakestrata.plans.quality import QualityFailure, assert_passed, test_from_raw
from lakestrata.plans.refresh import refresh, test_published
from lakestrata.session import apply_session_settings
from lakestrata.sources.raw import land_raw, scan_raw
from lakestrata.sources.tables import Lakehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakestrata")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="append a Parquet batch of records to the Raw zone")
    land.add_argument("--batch", required=True)
    land.add_argument("--raw", required=True)
    land.add_argument("--replace", action="store_true", help="replace the partitions the batch holds")
    ref = sub.add_parser("refresh", help="publish and test Silver, then Gold if Silver passed")
    ref.add_argument("--raw", required=True)
    ref.add_argument("--rules", required=True)
    ref.add_argument("--warehouse", required=True)
    ref.add_argument("--layers", default="silver,gold")
    test = sub.add_parser("test", help="evaluate declared rules on published tables or on Raw")
    tested = test.add_mutually_exclusive_group(required=True)
    tested.add_argument("--raw")
    tested.add_argument("--warehouse")
    test.add_argument("--rules", required=True)
    test.add_argument("--layer", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakestrata-{args.command}").getOrCreate()
    apply_session_settings(spark)
    if args.command == "land":
        land_raw(spark.read.parquet(args.batch), args.raw, mode="replace" if args.replace else "append")
        return 0
    rules = spark.read.parquet(args.rules)
    if args.command == "refresh":
        lake = Lakehouse(spark, args.warehouse)
        results = refresh(lake, scan_raw(spark, args.raw), rules, layers=tuple(args.layers.split(",")))
    else:
        if args.layer:
            rules = rules.where(F.col("layer") == args.layer)
        results = (test_published(Lakehouse(spark, args.warehouse), rules) if args.warehouse
                   else test_from_raw(scan_raw(spark, args.raw), rules))
    rows = results.orderBy("rule_id").collect()
    for r in rows:
        print(f"{r['layer']:8} {r['table_name']:32} {r['column_name']:28} {r['rule']:8} "
              f"{r['failures']:>8} {'PASS' if r['passed'] else 'FAIL'}")
    try:
        assert_passed(rows)
    except QualityFailure as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
