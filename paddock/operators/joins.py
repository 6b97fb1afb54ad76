"""Join helpers.

Joins are plain equi-joins and Spark chooses the strategy: it broadcasts a
side whose measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(re-checked at run time by adaptive execution) and shuffles otherwise, so
nothing whose size grows with the data is ever broadcast blindly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_sides(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str) -> DataFrame:
    """``left.join(right, on, how)`` for inner, left, right, full, semi and anti joins."""
    return left.join(right, on, how)


def affected_slice(df: DataFrame, column: str, batch: DataFrame) -> DataFrame:
    """All rows of ``df``, from any delivery, whose ``column`` value occurs in ``batch``.

    A semi join against the batch's distinct values: nothing is collected.
    """
    return df.join(batch.select(column).distinct(), column, "left_semi")


def filter_in_subquery(df: DataFrame, column: str, subquery: DataFrame, sub_column: str | None = None) -> DataFrame:
    """``WHERE column IN (SELECT ...)`` as a semi join."""
    sc = sub_column or column
    return df.join(subquery.select(F.col(sc).alias(column)).distinct(), column, "left_semi")
