"""Deterministic surrogate keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F, types as T

KEY_SEPARATOR = "||"


def surrogate_key(*parts: str, blank_nulls: tuple[str, ...] = ()) -> Column:
    """Lower-case hex MD5 of the parts joined by '||'.

    Dates and timestamps are cast to text first: 'YYYY-MM-DD' and 'YYYY-MM-DD HH:MM:SS' with a
    fraction only when it is not zero, trailing zeros removed. A part named in `blank_nulls`
    contributes the empty string when NULL; any other NULL part is skipped with its separator.
    The separator is not escaped, so the key only identifies rows whose parts do not contain it.
    """
    cols = []
    for name in parts:
        text = F.col(name).cast("string")
        cols.append(F.coalesce(text, F.lit("")) if name in blank_nulls else text)
    return F.md5(F.concat_ws(KEY_SEPARATOR, *cols))


def short_key(df: DataFrame, column: str) -> list[Column]:
    """Columns to group by instead of a column of keys, with the same groups but fewer bytes to shuffle.

    Text of lower-case hex digits, as most keys are, becomes bytes of half its length; other text
    stays as it is, in a column of its own.
    """
    key = F.col(column)
    if df.schema[column].dataType != T.StringType():
        return [key]
    digits = key.rlike(r"\A[0-9a-f]+\z") & (F.length(key) % 2 == 0)
    return [F.when(digits, F.unhex(key)).alias("digits"), F.when(~digits, key).alias("text")]


def with_short_keys(df: DataFrame, column: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `step` makes of the rows of `df`, which it shuffles with short keys in place of a column of text keys.

    `step` is given the columns `digits` and `text` of `short_key`, and has to keep them.
    """
    others = [c for c in df.columns if c != column]
    full = F.coalesce(F.lower(F.hex("digits")), "text").alias(column)
    return step(df.select(*others, *short_key(df, column))).select(*[full if c == column else c for c in df.columns])
