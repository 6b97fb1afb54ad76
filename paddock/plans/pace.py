"""Lap-time pace per season and driver, from the largest feed.

Lap times are de-duplicated to the latest delivery per lap, joined to the
current races for the season and aggregated per season and driver. The
aggregation is partial first: each task folds its own laps before the
shuffle, so a driver who holds a large share of all laps never travels as
one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import latest_per_key
from paddock.plans.feeds import FEED_SPECS
from paddock.plans.marts import current_rows


def current_laps(lap_times_raw: DataFrame) -> DataFrame:
    """Processed lap times: per race, driver and lap the row of the latest delivery.

    The laps of a race lie together, so what groups them by race and more moves none.
    """
    spec = FEED_SPECS["lap_times"]
    return latest_per_key(spec.project(lap_times_raw).repartition("race_id"), list(spec.key))


def lap_pace(lap_times_raw: DataFrame, races_raw: DataFrame, drivers_raw: DataFrame) -> DataFrame:
    """Per season and driver: timed laps, fastest, mean and total lap time in milliseconds."""
    laps = current_laps(lap_times_raw).filter(F.col("milliseconds").isNotNull())
    races = current_rows("races", races_raw).select("race_id", "race_year")
    drivers = current_rows("drivers", drivers_raw).select("driver_id", F.col("name").alias("driver_name"))
    agg = (
        laps.select("race_id", "driver_id", "milliseconds")
        .join(races, "race_id")
        .groupBy("race_year", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.min("milliseconds").alias("fastest_ms"),
            F.avg(F.col("milliseconds").cast("double")).alias("mean_ms"),
            F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        )
    )
    return agg.join(drivers, "driver_id", "left").select(
        "race_year", "driver_id", "driver_name", "laps", "fastest_ms", "mean_ms", "total_ms"
    )


def current_stops(pit_stops_raw: DataFrame) -> DataFrame:
    """Processed pit stops: per race, driver and stop the row of the latest delivery."""
    spec = FEED_SPECS["pit_stops"]
    return latest_per_key(spec.project(pit_stops_raw), list(spec.key))


def pit_stop_pace(pit_stops_raw: DataFrame, races_raw: DataFrame, drivers_raw: DataFrame) -> DataFrame:
    """Per season and driver: stops, races with a stop, fastest, mean and total stop time (ms).

    ``milliseconds`` is the time stationary plus the pit-lane transit; stops
    without it count as stops but not in the times.
    """
    stops = current_stops(pit_stops_raw)
    races = current_rows("races", races_raw).select("race_id", "race_year")
    drivers = current_rows("drivers", drivers_raw).select("driver_id", F.col("name").alias("driver_name"))
    agg = (
        stops.select("race_id", "driver_id", "milliseconds")
        .join(races, "race_id")
        .groupBy("race_year", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.count_distinct("race_id").alias("races"),
            F.min("milliseconds").alias("fastest_ms"),
            F.avg(F.col("milliseconds").cast("double")).alias("mean_ms"),
            F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        )
    )
    return agg.join(drivers, "driver_id", "left").select(
        "race_year", "driver_id", "driver_name", "stops", "races", "fastest_ms", "mean_ms", "total_ms"
    )
