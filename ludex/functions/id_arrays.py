"""Id arrays as sets and as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_ids(arr: Column) -> Column:
    """Distinct non-null elements of an id array (NULL array gives an empty one)."""
    return F.coalesce(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())), F.array().cast("array<int>"))


def unfold(df: DataFrame, array_col: str, out: str, keep: list[str]) -> DataFrame:
    """One row per distinct non-null element of an array column."""
    return df.select(*keep, F.explode(distinct_ids(F.col(array_col))).alias(out))
