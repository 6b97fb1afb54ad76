"""Jobs on how races unfold, computed from every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.jobs.common import landing
from paddock.plans import marts, racecraft
from paddock.sources.landing import FEEDS


def lap_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    return racecraft.lap_time_summary(landing(spark, folder).rows("lap_times"))


def race_stints(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.race_stints(land.rows("lap_times"), land.rows("pit_stops"))


def tyre_pace(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.tyre_pace(*(land.rows(f) for f in ("lap_times", "pit_stops", "races")))


def comeback_drives(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.comeback_drives(land.rows("lap_times"), land.rows("results"))


def lap_record_progression(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.lap_record_progression(*(land.rows(f) for f in ("lap_times", "races", "circuits", "drivers")))


def qualifying_vs_finish(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.qualifying_vs_finish(land.rows("results"), land.rows("qualifying"))


def team_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.team_pit_stops(*(land.rows(f) for f in ("pit_stops", "results", "constructors")))


def teammate_duels(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.teammate_duels(*(land.rows(f) for f in ("results", "qualifying", "races")))


def standings_after_round(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.standings_after_round(marts.race_results_from_landing(land), land.rows("races"))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.orphan_references({feed: land.rows(feed) for feed in FEEDS})


def race_trace(spark: SparkSession, folder: str) -> DataFrame:
    return racecraft.race_trace(landing(spark, folder).rows("lap_times"))


def lap_result_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    land = landing(spark, folder)
    return racecraft.lap_result_conflicts(land.rows("results"), land.rows("lap_times"))
