"""Presentation tables: race results, season standings, scored results.

Every function here is a pure ``DataFrame -> DataFrame`` query. The stored,
delivery-by-delivery versions in ``paddock.plans.runs`` call them on the
slices a delivery touches; the whole-history versions below answer the same
question from every delivery at once, in one pass, and must agree with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import position_score, win_flag
from paddock.operators.as_of import as_of_join
from paddock.operators.joins import affected_slice
from paddock.operators.keys import latest_per_key, rank_rows
from paddock.plans.feeds import FEED_SPECS, _one_result_per_car

RACE_RESULTS_COLUMNS = [
    "race_id",
    "driver_id",
    "race_year",
    "race_name",
    "race_date",
    "circuit_location",
    "driver_name",
    "driver_number",
    "driver_nationality",
    "team",
    "grid",
    "fastest_lap",
    "race_time",
    "points",
    "position",
    "file_date",
    "created_date",
]

SCORED_COLUMNS = [
    "race_year",
    "team_name",
    "driver_id",
    "driver_name",
    "race_id",
    "position",
    "points",
    "calculated_points",
    "created_date",
    "updated_date",
]

SCORED_DDL = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP"
)


# ---------------------------------------------------------------- inputs


def processed_results(raw_results: DataFrame) -> DataFrame:
    """The processed results table as after loading every delivery in order.

    Within each delivery one row per race and driver (the lowest result id);
    then per result id the row of the latest delivery. Two shuffles, no
    per-delivery loop.
    """
    spec = FEED_SPECS["results"]
    per_delivery = _one_result_per_car(spec.project(raw_results))
    return latest_per_key(per_delivery, ["result_id"])


def current_rows(feed: str, raw: DataFrame) -> DataFrame:
    """Per id the row of its latest delivery, in processed column names."""
    spec = FEED_SPECS[feed]
    return latest_per_key(spec.project(raw), list(spec.key))


# ---------------------------------------------------------------- race_results


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    clock: Column | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One wide row per processed result with season, race, circuit, driver and team.

    Inner joins: rows without a race, circuit, driver or constructor drop
    out. The dimension sides are small and Spark broadcasts them when their
    measured size is under the broadcast threshold; otherwise it shuffles.
    ``extra`` columns of the results are kept.
    """
    r = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", "time", "points", "position", "file_date", *extra
    )
    ra = races.select(
        "race_id",
        F.col("race_year"),
        F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
        "circuit_id",
    )
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    dr = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    co = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (
        r.join(ra, "race_id")
        .join(ci, "circuit_id")
        .join(dr, "driver_id")
        .join(co, "constructor_id")
    )
    return joined.select(
        "race_id",
        "driver_id",
        "race_year",
        "race_name",
        "race_date",
        "circuit_location",
        "driver_name",
        "driver_number",
        "driver_nationality",
        "team",
        "grid",
        "fastest_lap",
        F.col("time").alias("race_time"),
        "points",
        "position",
        "file_date",
        (clock if clock is not None else F.current_timestamp()).alias("created_date"),
        *extra,
    )


def race_results_from_landing(landing, upto: str | None = None, clock: Column | None = None) -> DataFrame:
    """race_results over every delivery (or those up to ``upto``)."""

    def rows(feed):
        return landing.rows(feed) if upto is None else landing.upto(feed, upto)

    return race_results(
        processed_results(rows("results")),
        current_rows("races", rows("races")),
        current_rows("circuits", rows("circuits")),
        current_rows("drivers", rows("drivers")),
        current_rows("constructors", rows("constructors")),
        clock,
    )


def season_slice(race_results_df: DataFrame, file_date: str) -> DataFrame:
    """Every row, from any delivery, of the seasons a delivery touches (semi join)."""
    batch = race_results_df.filter(F.col("file_date") == F.lit(file_date))
    return affected_slice(race_results_df, "race_year", batch)


def results_as_raced(results: DataFrame, races: DataFrame, snapshots: dict[str, DataFrame]) -> DataFrame:
    """Every result of a known race with its driver, team and circuit as on record on race day.

    ``snapshots`` has all delivered rows of drivers, constructors and circuits, in
    processed column names. Later renames change nothing; an id that was first
    delivered after the race has its first row, an unknown one NULLs.
    """
    details = {
        "drivers": {"name": "driver_name", "number": "driver_number", "code": "driver_code", "nationality": "driver_nationality"},
        "constructors": {"name": "team"},
        "circuits": {"name": "circuit_name"},
    }
    raced = results.select("result_id", "race_id", "driver_id", "constructor_id").join(
        races.select("race_id", F.col("date").alias("race_date"), "circuit_id"), "race_id"
    )
    for feed, names in details.items():
        key = FEED_SPECS[feed].key[0]
        rows = snapshots[feed].dropDuplicates([key, "file_date"]).select(key, "file_date", *(F.col(c).alias(n) for c, n in names.items()))
        raced = as_of_join(raced, rows, [key], F.date_format("race_date", "yyyy-MM-dd"), "file_date")
    return raced.select("result_id", "race_id", "driver_id", "race_date", *(n for names in details.values() for n in names.values()))


# ---------------------------------------------------------------- standings


DRIVER = ["driver_name", "driver_nationality"]
TEAM = ["team"]


def season_totals(rr: DataFrame, entity: list[str], weight: Column | None = None) -> DataFrame:
    """Per season and ``entity``: points, wins and number of results.

    ``weight`` is 1 for results that count and -1 for those that count no more.
    """
    w = F.lit(1) if weight is None else weight
    return rr.groupBy("race_year", *entity).agg(
        F.sum(F.col("points").cast("double") * w).alias("total_points"),
        F.sum(F.when(win_flag(F.col("position")), w).otherwise(0)).cast("bigint").alias("wins"),
        F.sum(w).cast("bigint").alias("results"),
    )


def rank_season(totals: DataFrame) -> DataFrame:
    """Ranks within seasons by points, then wins."""
    return rank_rows(totals, "rank", ["race_year"], ["total_points", "wins"])


def driver_standings(rr: DataFrame) -> DataFrame:
    """Per season, driver name and nationality: points, wins and rank (points, then wins)."""
    return rank_season(season_totals(rr, DRIVER)).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"
    )


def constructor_standings(rr: DataFrame) -> DataFrame:
    """Per season and team: points, wins and rank; each car counts."""
    return rank_season(season_totals(rr, TEAM)).select("race_year", "team", "total_points", "wins", "rank")


# ---------------------------------------------------------------- scored results


def scored_rows(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """A delivery's top-ten finishes scored ``11 - position``, with season, team and name."""
    top = results.filter(F.col("position").between(1, 10))
    return (
        top.select("race_id", "driver_id", "constructor_id", "position", "points")
        .join(races.select("race_id", "race_year"), "race_id")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .select(
            "race_year",
            "team_name",
            "driver_id",
            "driver_name",
            "race_id",
            "position",
            F.col("points").cast("int").alias("points"),
            position_score(F.col("position")).cast("int").alias("calculated_points"),
        )
    )


def scored_results_replay(landing, clock: Column | None = None) -> DataFrame:
    """The scored table as after merging every delivery of ``landing`` in order."""
    return scored_from_rows(
        landing.rows("results"),
        landing.rows("races"),
        landing.rows("drivers"),
        landing.rows("constructors"),
        clock,
    )


def scored_from_rows(
    results_raw: DataFrame,
    races_raw: DataFrame,
    drivers_raw: DataFrame,
    constructors_raw: DataFrame,
    clock: Column | None = None,
) -> DataFrame:
    """The scored table as after merging every delivery in order, in one pass.

    Per (race, driver) the deliveries that carry it are events: the key
    qualifies (top ten, and its race, driver and team are in that delivery's
    snapshots) or it does not, which removes it. The key survives when its
    last event qualifies; season, team and name come from the first
    qualifying event after its last removal, position and points from the
    last event. One aggregation per key instead of one merge per delivery.
    A delivery without a dimension snapshot sees the latest earlier one.
    """
    now = clock if clock is not None else F.current_timestamp()
    per_delivery = _one_result_per_car(FEED_SPECS["results"].project(results_raw))
    ev = per_delivery.select("file_date", "race_id", "driver_id", "constructor_id", "position", "points")
    raw = {"races": races_raw, "drivers": drivers_raw, "constructors": constructors_raw}

    def snap(feed, cols):
        spec = FEED_SPECS[feed]
        df = spec.dedupe(spec.project(raw[feed]))
        return df.select(F.col("file_date").alias(f"{feed}_date"), *cols)

    ev_dates = ev.select("file_date").distinct()
    for feed, rows in raw.items():
        dd = rows.select(F.col("file_date").alias("dim_date")).distinct()
        # The snapshot a delivery sees: the latest one delivered on or before
        # it. Both sides hold one row per delivery date.
        m = (
            ev_dates.join(dd, F.col("dim_date") <= F.col("file_date"))
            .groupBy("file_date")
            .agg(F.max("dim_date").alias(f"{feed}_date"))
        )
        ev = ev.join(m, "file_date", "left")
    races = snap("races", ["race_id", "race_year"])
    drivers = snap("drivers", ["driver_id", F.col("name").alias("driver_name")])
    teams = snap("constructors", ["constructor_id", F.col("name").alias("team_name")])
    ev = (
        ev.join(races, ["races_date", "race_id"], "left")
        .join(drivers.withColumn("_d", F.lit(True)), ["drivers_date", "driver_id"], "left")
        .join(teams.withColumn("_c", F.lit(True)), ["constructors_date", "constructor_id"], "left")
    )
    qualifies = (
        F.col("position").between(1, 10)
        & F.col("race_year").isNotNull()
        & F.col("_d").isNotNull()
        & F.col("_c").isNotNull()
    )
    ev = ev.withColumn("q", F.coalesce(qualifies, F.lit(False)))
    key = ["race_id", "driver_id"]
    w = Window.partitionBy(*key)
    ev = ev.withColumn("last_drop", F.max(F.when(~F.col("q"), F.col("file_date"))).over(w))
    opens = F.col("q") & (F.col("file_date") > F.coalesce(F.col("last_drop"), F.lit("")))
    agg = ev.groupBy(*key).agg(
        F.max("file_date").alias("last_date"),
        F.max(F.when(F.col("q"), F.col("file_date"))).alias("last_q"),
        F.min(F.when(opens, F.col("file_date"))).alias("insert_date"),
        F.max_by(F.struct("position", "points"), "file_date").alias("last"),
        F.min_by(
            F.struct("race_year", "team_name", "driver_name"), F.when(opens, F.col("file_date"))
        ).alias("first"),
    )
    kept = agg.filter(F.col("last_q") == F.col("last_date"))
    return kept.select(
        F.col("first.race_year").alias("race_year"),
        F.col("first.team_name").alias("team_name"),
        "driver_id",
        F.col("first.driver_name").alias("driver_name"),
        "race_id",
        F.col("last.position").alias("position"),
        F.col("last.points").cast("int").alias("points"),
        position_score(F.col("last.position")).cast("int").alias("calculated_points"),
        now.alias("created_date"),
        F.when(F.col("insert_date") != F.col("last_date"), now).cast("timestamp").alias("updated_date"),
    )
