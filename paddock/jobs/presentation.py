"""Presentation jobs: race_results, standings and the scored table.

Each replays the deliveries into stored tables the way the weekly run does,
and returns the table after the last delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.common import DEFAULT_DATE, landing, workspace
from paddock.plans import marts, runs
from paddock.plans.feeds import FEED_SPECS

_RR_FEEDS = runs.STAGE_FEEDS["race_results"]


def _replay(spark: SparkSession, folder: str, label: str, stages: tuple[str, ...]):
    land = landing(spark, folder)
    ws = workspace(spark, label)
    feeds = tuple(sorted({f for s in stages for f in runs.STAGE_FEEDS[s]}))
    runs.backfill(spark, land, ws, tables=(), feeds=feeds, stages=stages)
    return ws


def race_results(spark: SparkSession, folder: str) -> DataFrame:
    """The wide race_results table after every delivery, one row per result."""
    ws = _replay(spark, folder, "race-results", ("race_results",))
    return runs.read_presentation(spark, ws, "race_results").select(*marts.RACE_RESULTS_COLUMNS)


def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Season driver standings, maintained season by season across deliveries."""
    ws = _replay(spark, folder, "driver-standings", ("race_results", "standings"))
    return runs.read_presentation(spark, ws, "driver_standings").select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"
    )


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Season constructor standings, maintained season by season across deliveries."""
    ws = _replay(spark, folder, "constructor-standings", ("race_results", "standings"))
    return runs.read_presentation(spark, ws, "constructor_standings").select(
        "race_year", "team", "total_points", "wins", "rank"
    )


def calculated_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """The scored top-ten table after merging every delivery in order."""
    ws = _replay(spark, folder, "scored", ("scored",))
    return runs.read_presentation(spark, ws, "calculated_race_results").select(*marts.SCORED_COLUMNS)


def season_results_slice(spark: SparkSession, folder: str, file_date: str = DEFAULT_DATE) -> DataFrame:
    """Every race_results row, from any delivery, of the seasons ``file_date`` touches."""
    rr = marts.race_results_from_landing(landing(spark, folder))
    return marts.season_slice(rr, file_date).select(
        "race_id", "driver_id", "race_year", "file_date", "points", "position"
    )


def results_as_raced(spark: SparkSession, folder: str) -> DataFrame:
    """Every result with the driver, team and circuit details on record on race day."""
    land = landing(spark, folder)
    snapshots = {f: FEED_SPECS[f].project(land.rows(f)) for f in ("drivers", "constructors", "circuits")}
    return marts.results_as_raced(marts.processed_results(land.rows("results")), marts.current_rows("races", land.rows("races")), snapshots)
