"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T


def name_normal_form(col: str | Column) -> Column:
    """Unicode NFC form, surrounding white space removed, letters lower-cased.

    Spark has no Unicode normalisation built in, so this is an Arrow-batched pandas UDF; apply
    it to distinct values (after an aggregation), not to every row. It is marked
    nondeterministic only so the optimizer never moves it (or a filter on its result) below
    that aggregation. The function is defined here so it ships to executors by value and needs
    no installed package there.
    """

    def normal_form(values):
        import unicodedata

        return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    udf = F.pandas_udf(normal_form, T.StringType()).asNondeterministic()
    return udf(F.col(col) if isinstance(col, str) else col)
