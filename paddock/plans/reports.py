"""Dominance reports over the scored table.

All read the scored top-ten rows (``calculated_race_results``). The measures
are ``total_races`` (rows), ``total_points`` (sum of the score) and
``avg_points`` (its mean). Ranks are computed only after aggregation and the
threshold, so the one global window sees one row per name, not per result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.keys import rank_rows


def _measures(crr: DataFrame, keys: list[str]) -> DataFrame:
    return crr.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(F.col("calculated_points").cast("bigint")).alias("total_points"),
        F.avg(F.col("calculated_points").cast("double")).alias("avg_points"),
    )


def dominant_drivers(crr: DataFrame, min_races: int = 50) -> DataFrame:
    """Per driver name with at least ``min_races`` scored rows, best mean first."""
    return (
        _measures(crr, ["driver_name"])
        .filter(F.col("total_races") >= min_races)
        .orderBy(F.desc("avg_points"), F.asc_nulls_first("driver_name"))
    )


def dominant_drivers_between(crr: DataFrame, first_year: int = 2011, last_year: int = 2020, min_races: int = 50) -> DataFrame:
    """``dominant_drivers`` within a range of seasons; the threshold counts inside it."""
    return dominant_drivers(crr.filter(F.col("race_year").between(first_year, last_year)), min_races)


def driver_team_counts(crr: DataFrame) -> DataFrame:
    """Scored rows per team and driver name, by driver then count descending."""
    return (
        crr.groupBy("team_name", "driver_name")
        .agg(F.count(F.lit(1)).alias("total_races"))
        .orderBy(F.asc_nulls_first("driver_name"), F.desc("total_races"), F.asc_nulls_first("team_name"))
    )


def _ranked(crr: DataFrame, entity: str, min_races: int, rank_name: str) -> DataFrame:
    m = _measures(crr, [entity]).filter(F.col("total_races") >= min_races)
    return rank_rows(m, rank_name, [], ["avg_points"])


def ranked_drivers(crr: DataFrame, min_races: int = 50) -> DataFrame:
    """Driver names with at least ``min_races`` scored rows ranked by mean score."""
    return _ranked(crr, "driver_name", min_races, "driver_rank").select(
        "driver_name", "total_races", "total_points", "avg_points", "driver_rank"
    )


def ranked_teams(crr: DataFrame, min_races: int = 100) -> DataFrame:
    """Team names with at least ``min_races`` scored rows ranked by mean score."""
    return _ranked(crr, "team_name", min_races, "team_rank").select(
        "team_name", "total_races", "total_points", "avg_points", "team_rank"
    )


def _top_trend(crr: DataFrame, entity: str, k: int, min_races: int) -> DataFrame:
    """Yearly measures of the names ranked ``k`` or better, from one pass over ``crr``.

    The yearly counts and sums are aggregated once; the all-time measures
    and ranks are folded from those yearly rows, so the scored rows are read
    and shuffled a single time. Means are sums over counts, exactly the
    mean of the integer scores. NULL names form a group of their own and
    match null-safely.
    """
    yearly = crr.groupBy("race_year", entity).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(F.col("calculated_points").cast("bigint")).alias("total_points"),
    )
    overall = (
        yearly.groupBy(entity)
        .agg(F.sum("total_races").alias("n"), F.sum("total_points").alias("p"))
        .filter(F.col("n") >= min_races)
        .withColumn("rk", F.rank().over(Window.orderBy(F.desc(F.col("p") / F.col("n")))))
        .filter(F.col("rk") <= k)
        .select(F.col(entity).alias("_top"))
    )
    picked = yearly.join(overall, yearly[entity].eqNullSafe(overall["_top"]), "left_semi")
    return picked.select(
        "race_year",
        entity,
        "total_races",
        "total_points",
        (F.col("total_points") / F.col("total_races")).alias("avg_points"),
    )


def top_driver_trend(crr: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    """Yearly measures of the drivers ranked ``k`` or better (ties included)."""
    return _top_trend(crr, "driver_name", k, min_races).orderBy("race_year", F.desc("avg_points"), "driver_name")


def top_team_trend(crr: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    """Yearly measures of the teams ranked ``k`` or better (ties included)."""
    return _top_trend(crr, "team_name", k, min_races).orderBy("race_year", F.desc("avg_points"), "team_name")


def position_gains(rr: DataFrame) -> DataFrame:
    """Per season and driver name: classified finishes from the grid and places gained.

    A pit-lane start (grid 0) and an unclassified finish (NULL position) do
    not count; places gained is grid minus finishing position.
    """
    counted = rr.filter((F.col("grid") > 0) & F.col("position").isNotNull())
    return counted.groupBy("race_year", "driver_name").agg(
        F.count(F.lit(1)).alias("finishes"),
        F.sum((F.col("grid") - F.col("position")).cast("bigint")).alias("places_gained"),
        F.max((F.col("grid") - F.col("position")).cast("int")).alias("best_gain"),
    )
