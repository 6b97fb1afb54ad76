"""Joins that give each row the state of another table at its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_validity(snapshots: DataFrame, keys: Sequence[str], since: str) -> DataFrame:
    """``snapshots`` with ``valid_from`` and ``valid_to``, the half-open time in which each row is its key's state.

    A row holds from its ``since`` until that of the key's next row. The first holds
    for all time before it too, the last for all time after; those ends are NULL.
    """
    by_key = Window.partitionBy(*keys).orderBy(since)
    start = F.when(F.lag(since).over(by_key).isNotNull(), F.col(since))
    return snapshots.withColumns({"valid_from": start, "valid_to": F.lead(since).over(by_key)})


def as_of_join(rows: DataFrame, snapshots: DataFrame, keys: Sequence[str], at: Column, since: str) -> DataFrame:
    """``rows`` with the columns of the snapshot in force at their time ``at``.

    Keys without a snapshot, and rows without a time, get NULLs. No row is lost or
    repeated if ``since`` is unique for each key. Each key's intervals do not overlap,
    so this is a join by key that Spark can broadcast or split where a key is hot.
    """
    valid = with_validity(snapshots, keys, since).drop(since)
    valid = valid.withColumnsRenamed({k: f"_{k}" for k in keys})
    timed = rows.withColumn("_at", at)
    match = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_at"))) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    for k in keys:
        match = match & (timed[k] == valid[f"_{k}"])
    return timed.join(valid, match & F.col("_at").isNotNull(), "left").drop("_at", "valid_from", "valid_to", *(f"_{k}" for k in keys))
