"""Exploration jobs: joins, aggregates, audits and profiles over the deliveries.

These are the everyday questions an analyst asks of the data: how circuits
and races of a season relate, what a season's points look like, whether a
delivery holds duplicate or suspicious rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.common import landing
from paddock.operators.joins import join_sides
from paddock.operators.keys import rank_rows
from paddock.plans import marts


def _rr(spark: SparkSession, folder: str) -> DataFrame:
    return marts.race_results_from_landing(landing(spark, folder))


def _current(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return marts.current_rows(feed, landing(spark, folder).rows(feed))


# ---------------------------------------------------------------- audits


def duplicate_result_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Race and driver pairs of the raw results that carry two or more result ids."""
    raw = landing(spark, folder).rows("results")
    return (
        raw.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
        .agg(
            F.count_distinct("resultId").alias("result_ids"),
            F.count(F.lit(1)).alias("rows"),
            F.min("resultId").alias("lowest_result_id"),
        )
        .filter(F.col("result_ids") >= 2)
    )


def rows_per_race(spark: SparkSession, folder: str) -> DataFrame:
    """Raw result rows and distinct drivers per delivery and race, highest race first."""
    raw = landing(spark, folder).rows("results")
    return (
        raw.groupBy("file_date", F.col("raceId").alias("race_id"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("driverId").alias("distinct_drivers"))
        .orderBy("file_date", F.desc("race_id"))
    )


def feed_race_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, drivers and last lap per delivery and race for the three per-lap feeds."""
    land = landing(spark, folder)
    parts = []
    for feed in ("lap_times", "qualifying", "pit_stops"):
        raw = land.rows(feed)
        max_lap = F.max("lap") if feed != "qualifying" else F.lit(None).cast("int")
        parts.append(
            raw.groupBy("file_date", F.col("raceId").alias("race_id")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("driverId").alias("drivers"),
                max_lap.alias("max_lap"),
            ).select(F.lit(feed).alias("feed"), "file_date", "race_id", "rows", "drivers", "max_lap")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- joins


def _circuit_sides(spark: SparkSession, folder: str, max_circuit_id: int, year: int):
    circuits = (
        _current(spark, folder, "circuits")
        .filter(F.col("circuit_id") < max_circuit_id)
        .withColumnRenamed("name", "circuit_name")
    )
    races = (
        _current(spark, folder, "races")
        .filter(F.col("race_year") == year)
        .withColumnRenamed("name", "race_name")
    )
    return circuits, races


_C_COLS = ["circuit_id", "circuit_ref", "circuit_name", "location", "country", "latitude", "longitude", "altitude"]
_PAIR_COLS = ["circuit_name", "location", "country", "race_name", "round", "race_id"]


def _pair(spark, folder, how, max_circuit_id, year):
    c, r = _circuit_sides(spark, folder, max_circuit_id, year)
    r = r.withColumnRenamed("circuit_id", "race_circuit_id")
    joined = join_sides(c, r, F.col("circuit_id") == F.col("race_circuit_id"), how)
    return joined.select("circuit_id", *_PAIR_COLS)


def circuit_races_inner(spark: SparkSession, folder: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Races of the season with their circuits."""
    return _pair(spark, folder, "inner", max_circuit_id, year)


def circuit_races_left(spark: SparkSession, folder: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Selected circuits with their races of the season, circuits without one kept."""
    return _pair(spark, folder, "left", max_circuit_id, year)


def circuit_races_right(spark: SparkSession, folder: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Races of the season with their circuit, NULL when it is not among the selected."""
    return _pair(spark, folder, "right", max_circuit_id, year)


def circuit_races_semi(spark: SparkSession, folder: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Selected circuits that host a race in the season."""
    c, r = _circuit_sides(spark, folder, max_circuit_id, year)
    return c.join(r.select("circuit_id"), "circuit_id", "left_semi").select(*_C_COLS)


def circuit_races_anti(spark: SparkSession, folder: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Selected circuits that host no race in the season."""
    c, r = _circuit_sides(spark, folder, max_circuit_id, year)
    return c.join(r.select("circuit_id"), "circuit_id", "left_anti").select(*_C_COLS)


def races_without_circuit(spark: SparkSession, folder: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Races of the season whose circuit is not among the selected circuits."""
    c, r = _circuit_sides(spark, folder, max_circuit_id, year)
    return r.join(c.select("circuit_id"), "circuit_id", "left_anti").select(
        "race_id", "race_year", "round", "circuit_id", "race_name", "date"
    )


def circuit_races_cross(spark: SparkSession, folder: str, max_circuit_id: int = 70, year: int = 2019) -> DataFrame:
    """Every (race of the season, selected circuit) pair.

    Both sides are filtered to one season and one id range first; the
    product is what the question asks for.
    """
    c, r = _circuit_sides(spark, folder, max_circuit_id, year)
    return r.select("race_id", "race_name").crossJoin(c.select("circuit_id", "circuit_name"))


# ---------------------------------------------------------------- aggregates


def circuit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, stddev, min and max of the current circuits' numeric columns."""
    cur = _current(spark, folder, "circuits")
    cols = ["circuit_id", "latitude", "longitude", "altitude"]
    d = cur.describe(cols)
    return d.select("summary", *[F.col(c).cast("double").alias(c) for c in cols])


def race_results_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct race names and total points of race_results."""
    return _rr(spark, folder).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("race_name").alias("distinct_race_names"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
    )


def driver_season_totals(spark: SparkSession, folder: str, driver_id: int = 1, race_year: int = 2020) -> DataFrame:
    """One driver's points and distinct races in one season."""
    rr = _rr(spark, folder).filter((F.col("driver_id") == driver_id) & (F.col("race_year") == race_year))
    return rr.agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )


def points_by_driver(spark: SparkSession, folder: str, race_year: int = 2020) -> DataFrame:
    """Points per driver name in one season."""
    return (
        _rr(spark, folder)
        .filter(F.col("race_year") == race_year)
        .groupBy("driver_name")
        .agg(F.sum(F.col("points").cast("double")).alias("total_points"))
    )


def points_races_by_year_driver(spark: SparkSession, folder: str, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Points and distinct races per season and driver name."""
    return (
        _rr(spark, folder)
        .filter(F.col("race_year").isin(list(years)))
        .groupBy("race_year", "driver_name")
        .agg(
            F.sum(F.col("points").cast("double")).alias("total_points"),
            F.count_distinct("race_name").alias("number_of_races"),
        )
    )


def season_driver_points_rank(spark: SparkSession, folder: str, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Driver names ranked by points within each season; ties share a rank."""
    agg = points_races_by_year_driver(spark, folder, years)
    return rank_rows(agg, "rank", ["race_year"], ["total_points"])


def first_circuits(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` current circuits with the smallest ids, in id order (a top-n report)."""
    return (
        _current(spark, folder, "circuits")
        .orderBy("circuit_id")
        .limit(n)
        .select("circuit_id", "circuit_ref", "name", "country")
    )


def races_for_year(spark: SparkSession, folder: str, race_year: int = 2020) -> DataFrame:
    """Races of one season; the year is bound as a parameter, not spliced into text."""
    races = _current(spark, folder, "races")
    return spark.sql(
        "SELECT race_id, round, circuit_id, name, date FROM {races} WHERE race_year = :race_year",
        args={"race_year": race_year},
        races=races,
    )
