"""The last earlier value of a series for each row of another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_before(rows: DataFrame, values: DataFrame, key: str, time: str, names: list[str], period: Column) -> DataFrame:
    """Add to `rows` the latest value at or before their time among those of the same key.

    `values` has the key, the time (each pair once) and the columns `names`; each is looked up on
    its own, and its NULLs are no values. The result has a struct (at, value) for every name, NULL
    if there is none. A NULL key matches nothing.

    Both sides are put in one order instead of being joined, so no pairs arise. `period`, a
    month of the time for instance, splits the series of a frequent key over tasks: each period
    starts from the last values of the periods before it.
    """
    found = [F.when(F.col(n).isNotNull(), F.struct(F.col(time).alias("at"), F.col(n).alias("value"))).alias(f"__{n}") for n in names]
    given = values.where(F.col(key).isNotNull()).select(key, time, *found, F.lit(None).cast(rows.schema).alias("__row"))
    asked = rows.select(key, time, *[F.lit(None).cast(given.schema[f"__{n}"].dataType).alias(f"__{n}") for n in names],
                        F.struct(*rows.columns).alias("__row"))
    both = given.union(asked).withColumn("__period", period)

    ends = both.groupBy(key, "__period").agg(*[F.max(f"__{n}").alias(f"__{n}") for n in names])
    earlier = Window.partitionBy(key).orderBy("__period").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(F.col(key).alias("__key"), F.col("__period").alias("__start"),
                         *[F.max(f"__{n}").over(earlier).alias(f"__before_{n}") for n in names])
    until = Window.partitionBy(key, "__period").orderBy(time, F.col("__row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = reduce(lambda df, n: df.withColumn(f"__last_{n}", F.last(f"__{n}", ignorenulls=True).over(until)), names, both)
    joined = within.where("__row IS NOT NULL").join(
        starts, (F.col(key) == F.col("__key")) & (F.col("__period") == F.col("__start")), "left")
    return joined.select("__row.*", *[F.coalesce(f"__last_{n}", f"__before_{n}").alias(n) for n in names])
