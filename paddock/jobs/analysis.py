"""Dominance reports over the scored table, computed from every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.common import landing
from paddock.plans import marts, pace, reports


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """The scored table as after merging every delivery (one pass, nothing stored)."""
    return marts.scored_results_replay(landing(spark, folder))


def dominant_drivers(spark: SparkSession, folder: str, min_races: int = 50) -> DataFrame:
    return reports.dominant_drivers(scored(spark, folder), min_races)


def dominant_drivers_decade(
    spark: SparkSession, folder: str, first_year: int = 2011, last_year: int = 2020, min_races: int = 50
) -> DataFrame:
    return reports.dominant_drivers_between(scored(spark, folder), first_year, last_year, min_races)


def driver_team_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_team_counts(scored(spark, folder))


def ranked_drivers(spark: SparkSession, folder: str, min_races: int = 50) -> DataFrame:
    return reports.ranked_drivers(scored(spark, folder), min_races)


def ranked_teams(spark: SparkSession, folder: str, min_races: int = 100) -> DataFrame:
    return reports.ranked_teams(scored(spark, folder), min_races)


def top_driver_trend(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_driver_trend(scored(spark, folder), k)


def top_team_trend(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return reports.top_team_trend(scored(spark, folder), k)


def lap_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and driver: timed laps, fastest, mean and total lap time (ms)."""
    land = landing(spark, folder)
    return pace.lap_pace(land.rows("lap_times"), land.rows("races"), land.rows("drivers"))


def pit_stop_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and driver: stops, races with a stop, fastest, mean and total stop time (ms)."""
    land = landing(spark, folder)
    return pace.pit_stop_pace(land.rows("pit_stops"), land.rows("races"), land.rows("drivers"))


def position_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and driver name: classified finishes from the grid and places gained."""
    return reports.position_gains(marts.race_results_from_landing(landing(spark, folder)))
