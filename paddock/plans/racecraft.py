"""How races unfold: stints, records, qualifying, teammates and the title race.

All reports start from the processed rows of their feeds (the latest delivery
of each key) and group by race and driver, so even a driver who enters every
race is spread over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import win_flag
from paddock.operators.keys import first_per_key, latest_per_key
from paddock.plans.feeds import FEED_SPECS
from paddock.plans.marts import current_rows, processed_results
from paddock.plans.pace import current_laps, current_stops

#: Columns of each feed that refer to another one: feed, column, dimension.
REFERENCES = (
    *((feed, column, dimension) for feed in ("results", "qualifying", "pit_stops", "lap_times") for column, dimension in (("raceId", "races"), ("driverId", "drivers"))),
    ("results", "constructorId", "constructors"),
    ("qualifying", "constructorId", "constructors"),
    ("races", "circuitId", "circuits"),
)


def one_result_per_car(results_raw: DataFrame) -> DataFrame:
    """Processed results, of a race and driver the one with the lowest id."""
    return first_per_key(processed_results(results_raw), ["race_id", "driver_id"], [F.asc("result_id")])


def qualifying_positions(qualifying_raw: DataFrame) -> DataFrame:
    """Per race and driver the position in the processed qualifying row with the lowest id."""
    rows = latest_per_key(FEED_SPECS["qualifying"].project(qualifying_raw), ["qualify_id"])
    return first_per_key(rows, ["race_id", "driver_id"], [F.asc("qualify_id")]).select("race_id", "driver_id", F.col("position").alias("qualifying_position"))


def lap_time_summary(lap_times_raw: DataFrame) -> DataFrame:
    """Per race and driver: timed laps, fastest, mean and median lap and their spread (ms)."""
    laps = current_laps(lap_times_raw).filter("milliseconds IS NOT NULL")
    return laps.groupBy("race_id", "driver_id").agg(
        F.count("*").alias("timed_laps"),
        F.min("milliseconds").alias("fastest_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.median("milliseconds").alias("median_ms"),
        F.when(F.count("*") > 1, F.stddev_samp("milliseconds")).alias("spread_ms"),
    )


def laps_in_stints(lap_times_raw: DataFrame, pit_stops_raw: DataFrame) -> DataFrame:
    """Every current lap with its ``stint`` (from 1) and ``laps_since_stop``, counted from the start in the first stint.

    A stop on a lap ends the stint with that lap.
    """
    laps = current_laps(lap_times_raw).select("race_id", "driver_id", "lap", "milliseconds", F.lit(0).alias("stop"))
    stops = current_stops(pit_stops_raw).select("race_id", "driver_id", "lap").distinct()
    events = laps.unionByName(stops.withColumn("stop", F.lit(1)), allowMissingColumns=True)
    earlier = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    last_stop = F.max(F.when(F.col("stop") == 1, F.col("lap"))).over(earlier)
    return events.select(
        "*",
        (F.coalesce(F.sum("stop").over(earlier), F.lit(0)) + 1).cast("int").alias("stint"),
        (F.col("lap") - F.coalesce(last_stop, F.lit(0))).alias("laps_since_stop"),
    ).filter("stop = 0")


def race_stints(lap_times_raw: DataFrame, pit_stops_raw: DataFrame) -> DataFrame:
    """Per race, driver and stint between pit stops: its laps and their fastest and median time."""
    return laps_in_stints(lap_times_raw, pit_stops_raw).groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.min("milliseconds").alias("fastest_ms"),
        F.median("milliseconds").alias("median_ms"),
    )


def tyre_pace(lap_times_raw: DataFrame, pit_stops_raw: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Per circuit and laps since the last pit stop: timed laps, their fastest and mean time (ms), a curve of tyre wear."""
    races = latest_per_key(races_raw, ["raceId"]).select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"))
    laps = laps_in_stints(lap_times_raw, pit_stops_raw).filter("milliseconds IS NOT NULL").join(races, "race_id")
    return laps.groupBy("circuit_id", "laps_since_stop").agg(
        F.count("*").alias("laps"), F.min("milliseconds").alias("fastest_ms"), F.avg("milliseconds").alias("mean_ms")
    )


def comeback_drives(lap_times_raw: DataFrame, results_raw: DataFrame) -> DataFrame:
    """Per race the classified cars that gained most places between the end of the first lap and the finish.

    Cars with equal gains all count. A race in which nobody gained a place has no row.
    """
    first_laps = current_laps(lap_times_raw.filter("lap = 1")).select("race_id", "driver_id", F.col("position").alias("first_lap_position"))
    cars = one_result_per_car(results_raw).select("race_id", "driver_id", "position").join(first_laps, ["race_id", "driver_id"])
    gains = cars.withColumn("places_gained", F.col("first_lap_position") - F.col("position")).filter("places_gained > 0")
    most = F.max("places_gained").over(Window.partitionBy("race_id"))
    top = gains.withColumn("most", most).filter("places_gained = most")
    return top.select("race_id", "driver_id", "first_lap_position", "position", "places_gained")


def lap_record_progression(lap_times_raw: DataFrame, races_raw: DataFrame, circuits_raw: DataFrame, drivers_raw: DataFrame) -> DataFrame:
    """Every lap that was faster than all laps at its circuit on earlier dates, and the best of its date."""
    races = latest_per_key(races_raw, ["raceId"]).select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"), F.col("date").alias("race_date"))
    laps = current_laps(lap_times_raw).filter("milliseconds IS NOT NULL").select("race_id", "driver_id", "lap", "milliseconds").join(races, "race_id")
    days = laps.groupBy("circuit_id", "race_date").agg(F.min("milliseconds").alias("milliseconds"))
    earlier = Window.partitionBy("circuit_id").orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    records = days.withColumn("previous_ms", F.min("milliseconds").over(earlier)).filter("previous_ms IS NULL OR milliseconds < previous_ms")
    circuits = current_rows("circuits", circuits_raw).select("circuit_id", F.col("name").alias("circuit_name"))
    drivers = current_rows("drivers", drivers_raw).select("driver_id", F.col("name").alias("driver_name"))
    found = laps.join(records, ["circuit_id", "race_date", "milliseconds"]).join(circuits, "circuit_id", "left").join(drivers, "driver_id", "left")
    return found.select("circuit_id", "circuit_name", "race_date", "race_id", "driver_id", "driver_name", "lap", "milliseconds", "previous_ms")


def qualifying_vs_finish(results_raw: DataFrame, qualifying_raw: DataFrame) -> DataFrame:
    """Per result: qualifying, grid and finishing position and the places gained between them.

    Grid 0 is a start from the pit lane, which is no place to compare with.
    """
    grid = F.when(F.col("grid") != 0, F.col("grid"))
    rows = processed_results(results_raw).join(qualifying_positions(qualifying_raw), ["race_id", "driver_id"], "left")
    return rows.select(
        "result_id",
        "race_id",
        "driver_id",
        "qualifying_position",
        "grid",
        "position",
        (F.col("qualifying_position") - grid).alias("grid_change"),
        (grid - F.col("position")).alias("places_gained"),
        (F.col("qualifying_position") - F.col("position")).alias("overall_change"),
    )


def team_pit_stops(pit_stops_raw: DataFrame, results_raw: DataFrame, constructors_raw: DataFrame) -> DataFrame:
    """Per race and team: cars that stopped, stops, and their fastest, mean and total time (ms)."""
    teams = one_result_per_car(results_raw).select("race_id", "driver_id", "constructor_id")
    names = current_rows("constructors", constructors_raw).select("constructor_id", F.col("name").alias("team"))
    stops = current_stops(pit_stops_raw).join(teams, ["race_id", "driver_id"], "left")
    found = stops.groupBy("race_id", "constructor_id").agg(
        F.count_distinct("driver_id").alias("cars"),
        F.count("*").alias("stops"),
        F.min("milliseconds").alias("fastest_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
    )
    return found.join(names, "constructor_id", "left").select("race_id", "constructor_id", "team", "cars", "stops", "fastest_ms", "mean_ms", "total_ms")


def teammate_duels(results_raw: DataFrame, qualifying_raw: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Per season, team and pair of teammates: shared races and who was ahead, in the race and in qualifying."""
    races = current_rows("races", races_raw).select("race_id", "race_year")
    cars = one_result_per_car(results_raw).join(races, "race_id").join(qualifying_positions(qualifying_raw), ["race_id", "driver_id"], "left")

    def side(name: str) -> DataFrame:
        return cars.select(
            "race_year", "race_id", "constructor_id", F.col("driver_id").alias(f"driver_{name}"), F.col("position_order").alias(f"{name}_order"), F.col("qualifying_position").alias(f"{name}_start")
        )

    pairs = side("a").join(side("b"), ["race_year", "race_id", "constructor_id"]).filter("driver_a < driver_b")
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count("*").alias("races"),
        F.expr("count_if(a_order < b_order)").alias("a_ahead"),
        F.expr("count_if(b_order < a_order)").alias("b_ahead"),
        F.expr("count_if(a_start < b_start)").alias("a_qualified_ahead"),
        F.expr("count_if(b_start < a_start)").alias("b_qualified_ahead"),
    )


#: About so many rows of standings are ranked in one task.
_ROWS_PER_TASK = 2_000_000


def standings_after_round(race_results: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Per season, round and driver name: points, wins and rank so far.

    Who has appeared in a season keeps a row in each later round. A season thus has
    rows for its drivers times its rounds, so they are only made once the totals
    are known, and are ranked in as many parts as their number asks for.
    """
    who = ["race_year", "driver_name", "driver_nationality"]
    rounds = latest_per_key(races_raw, ["raceId"]).select(F.col("raceId").alias("race_id"), "round")
    rows = race_results.join(rounds, "race_id")
    scored = rows.groupBy(*who, "round").agg(F.sum(F.col("points").cast("double")).alias("points"), F.count_if(win_flag(F.col("position"))).alias("won"))
    season = Window.partitionBy(*who).orderBy("round")
    totals = scored.select(*who, "round", F.sum("points").over(season).alias("total_points"), F.sum("won").over(season).alias("wins"), F.lead("round").over(season).alias("next_round"))
    held = rows.select(F.col("race_year").alias("year"), F.col("round").alias("held")).distinct()
    size = rows.groupBy("race_year").agg((F.approx_count_distinct(F.struct(*who)) * F.approx_count_distinct("round")).alias("n")).agg(F.sum("n")).first()[0] or 0
    lasts = (F.col("race_year") == F.col("year")) & (F.col("held") >= F.col("round")) & (F.col("next_round").isNull() | (F.col("held") < F.col("next_round")))
    shown = totals.join(F.broadcast(held), lasts, "left").withColumn("round", F.coalesce("held", "round"))
    shown = shown.select("race_year", "round", "driver_name", "driver_nationality", "total_points", "wins").repartition(1 + size // _ROWS_PER_TASK, "race_year", "round")
    best_first = Window.partitionBy("race_year", "round").orderBy(F.desc_nulls_last("total_points"), F.desc_nulls_last("wins"))
    return shown.withColumn("rank", F.rank().over(best_first))


def orphan_references(feeds: dict[str, DataFrame]) -> DataFrame:
    """Ids in the raw feeds that no delivery of their dimension holds, with the rows that carry them."""
    found = None
    for feed, column, dimension in REFERENCES:
        key = {"races": "raceId", "drivers": "driverId", "constructors": "constructorId", "circuits": "circuitId"}[dimension]
        known = feeds[dimension].select(F.col(key).alias("id")).distinct()
        # Raw rows are only counted, which hashes them; the least of a text would sort them all.
        used = feeds[feed].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("id"), F.col("raceId").alias("race"), "file_date").count()
        orphans = used.join(known, "id", "left_anti").groupBy("id").agg(
            F.sum("count").alias("rows"), F.count_distinct("race").alias("races"), F.min("file_date").alias("first_file_date")
        )
        orphans = orphans.select(F.lit(feed).alias("feed"), F.lit(column).alias("column_name"), "id", "rows", "races", "first_file_date")
        found = orphans if found is None else found.unionByName(orphans)
    return found


def race_trace(lap_times_raw: DataFrame) -> DataFrame:
    """Per lap of a car: elapsed time, place, gaps to the leader and to the car ahead (ms), and places gained.

    They follow from lap times alone, and are null once a lap of the car is missing or untimed.
    """
    laps = current_laps(lap_times_raw).select("race_id", "driver_id", "lap", F.when(F.col("lap") >= 1, F.col("milliseconds")).alias("ms"))
    car = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    so_far = car.rowsBetween(Window.unboundedPreceding, 0)
    elapsed = F.when(F.count("ms").over(so_far) == F.col("lap"), F.when(F.col("lap") >= 1, F.sum("ms").over(so_far)))
    field = Window.partitionBy("race_id", "lap").orderBy(F.asc_nulls_last("elapsed_ms"))
    placed = laps.withColumn("elapsed_ms", elapsed).withColumns(
        {
            "place": F.when(F.col("elapsed_ms").isNotNull(), F.rank().over(field)),
            "gap_to_leader_ms": F.col("elapsed_ms") - F.min("elapsed_ms").over(field),
            "gap_ahead_ms": F.col("elapsed_ms") - F.max("elapsed_ms").over(field.rangeBetween(Window.unboundedPreceding, -1)),
        }
    )
    return placed.withColumn("places_gained", F.lag("place").over(car) - F.col("place")).drop("ms")


def lap_result_conflicts(results_raw: DataFrame, lap_times_raw: DataFrame) -> DataFrame:
    """Cars whose result contradicts their lap times, one row per ``conflict``, in races that have lap times.

    Times are only compared where the number of laps agrees and every lap is timed.
    """
    laps = current_laps(lap_times_raw).groupBy("race_id", "driver_id").agg(
        F.count("*").alias("n"), F.count("milliseconds").alias("timed"), F.sum("milliseconds").alias("total_ms"), F.min("milliseconds").alias("fastest_ms")
    )
    timed_races = laps.select("race_id").distinct()
    parts = [F.regexp_extract("fastest_lap_time", r"^(\d+):([0-5]\d)\.(\d{3})$", k) for k in (1, 2, 3)]
    best = F.when(parts[2] != "", parts[0].cast("long") * 60000 + parts[1].cast("long") * 1000 + parts[2].cast("long"))
    results = one_result_per_car(results_raw).join(timed_races, "race_id", "left_semi")
    results = results.select("race_id", "driver_id", "result_id", "laps", "milliseconds", best.alias("best_ms"))
    cars = results.join(laps, ["race_id", "driver_id"], "full").withColumn("n", F.coalesce("n", F.lit(0)))
    complete = (F.col("laps") == F.col("n")) & (F.col("timed") == F.col("n"))

    def check(name, found, result_value, laps_value):
        return F.when(found, F.struct(F.lit(name).alias("conflict"), result_value.cast("long").alias("result_value"), F.col(laps_value).cast("long").alias("laps_value")))

    conflicts = F.array(
        check("no result", F.col("result_id").isNull(), F.lit(None), "n"),
        check("lap count", F.col("laps") != F.col("n"), F.col("laps"), "n"),
        check("race time", complete & (F.col("milliseconds") != F.col("total_ms")), F.col("milliseconds"), "total_ms"),
        check("fastest lap", complete & (F.col("best_ms") != F.col("fastest_ms")), F.col("best_ms"), "fastest_ms"),
    )
    return cars.select("race_id", "driver_id", F.inline(F.array_compact(conflicts)))
