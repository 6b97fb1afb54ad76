"""The eight feeds as declarative records.

A feed says how its raw columns become processed columns, what its key is,
how rows of one delivery are de-duplicated, and how its table is stored.
One loader (``paddock.plans.ingest``) serves all eight.

Dimensions (circuits, races, constructors, drivers) arrive as a full snapshot
in every delivery and replace their table. Facts (results, pit stops, lap
times, qualifying) are upserted by key into tables partitioned by
``race_bucket`` = ``race_id div bucket_width``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, number_or_null, utc_timestamp
from paddock.operators.keys import distinct_rows, lowest_per_key
from paddock.operators.tables import race_bucket

STAMPS = ("data_source", "file_date", "ingestion_date")
BUCKET = "race_bucket"


def _circuits(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        F.lit("Production").alias("env"),
        "file_date",
    )


def _races(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        "date",
        "time",
        utc_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"),
        "file_date",
    )


def _constructors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
        "file_date",
    )


def _drivers(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        "dob",
        "nationality",
        "file_date",
    )


def _results(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "grid",
        "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points",
        "laps",
        "time",
        "milliseconds",
        F.col("fastestLap").alias("fastest_lap"),
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        number_or_null(F.col("fastestLapSpeed").cast("string"), "float").alias("fastest_lap_speed"),
        "file_date",
    )


def _pit_stops(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("stop").cast("int").alias("stop"),
        "lap",
        "time",
        "duration",
        "milliseconds",
        "file_date",
    )


def _lap_times(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
        "file_date",
    )


def _qualifying(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "position",
        "q1",
        "q2",
        "q3",
        "file_date",
    )


def _one_result_per_car(df: DataFrame) -> DataFrame:
    """Per race and driver within a delivery, the lowest result id.

    This also collapses exact repeats. Keyed by ``file_date`` as well, so the
    same function serves one delivery or many.
    """
    return lowest_per_key(df, ["file_date", "race_id", "driver_id"], "result_id")


def _by(keys):
    return lambda df: distinct_rows(df, ["file_date", *keys])


def _by_race(keys):
    """As ``_by``, comparing rows after they were moved to their race: large feeds hold few repeats to leave behind."""
    return lambda df: distinct_rows(df.repartition("race_id"), ["file_date", *keys])


def _distinct_laps(df: DataFrame) -> DataFrame:
    """One row per car and lap within a delivery; only repeated laps are moved to compare their rows.

    A car's laps from 0 to 127 are bits. Those set by ``bit_or`` but not by ``bit_xor``
    came an even number of times. If twice each, and all others once, explains the car's
    number of rows, only they are compared, else all its rows are. Every task gets a hash
    and these bits, 24 bytes, for each car with repeats; cars with equal hashes are treated as one.
    """
    bit = "if(lap BETWEEN {0} AND {0} + 63, shiftleft(1L, lap - {0}), 0L)"
    df = df.withColumn("_car", F.xxhash64("file_date", "race_id", "driver_id"))
    sums = [F.expr(f"bit_{how}({bit.format(k)})").alias(f"_{how}{k}") for k in (0, 64) for how in ("or", "xor")]
    cars = df.groupBy("_car").agg(F.count("*").alias("_rows"), *sums).where("bit_count(_or0) + bit_count(_or64) < _rows")
    twice = "bit_count(_or0) + bit_count(_or64) + bit_count(_or0 & ~_xor0) + bit_count(_or64 & ~_xor64) = _rows"
    repeats = cars.select(F.col("_car").alias("_of"), *(F.expr(f"if({twice}, _or{k} & ~_xor{k}, -1L)").alias(f"_twice{k}") for k in (0, 64)))
    hit = F.expr("CASE WHEN lap BETWEEN 0 AND 63 THEN _twice0 & shiftleft(1L, lap) != 0 WHEN lap BETWEEN 64 AND 127 THEN _twice64 & shiftleft(1L, lap - 64) != 0 ELSE true END")
    same = (F.col("_car") == F.col("_of")) & hit
    apart, compared = (df.join(F.broadcast(repeats), same, how).drop("_car") for how in ("left_anti", "left_semi"))
    return apart.unionByName(_by_race(["race_id", "driver_id", "lap"])(compared))


@dataclass(frozen=True)
class Feed:
    name: str
    kind: str  # "dimension" or "fact"
    key: tuple[str, ...]
    project: Callable[[DataFrame], DataFrame]
    dedupe: Callable[[DataFrame], DataFrame]
    partition_by: str | None = None
    bucket_width: int | None = None

    @property
    def is_fact(self) -> bool:
        return self.kind == "fact"

    def bucket(self) -> Column:
        return race_bucket(F.col("race_id"), self.bucket_width)

    @property
    def key_fixes_partition(self) -> bool:
        return "race_id" in self.key


FEED_SPECS: dict[str, Feed] = {
    "circuits": Feed("circuits", "dimension", ("circuit_id",), _circuits, _by(["circuit_id"])),
    "races": Feed(
        "races", "dimension", ("race_id",), _races, _by(["race_id"]), partition_by="race_year"
    ),
    "constructors": Feed(
        "constructors", "dimension", ("constructor_id",), _constructors, _by(["constructor_id"])
    ),
    "drivers": Feed("drivers", "dimension", ("driver_id",), _drivers, _by(["driver_id"])),
    "results": Feed(
        "results",
        "fact",
        ("result_id",),
        _results,
        _one_result_per_car,
        partition_by=BUCKET,
        bucket_width=10_000,
    ),
    "pit_stops": Feed(
        "pit_stops",
        "fact",
        ("race_id", "driver_id", "stop"),
        _pit_stops,
        _by_race(["race_id", "driver_id", "stop"]),
        partition_by=BUCKET,
        bucket_width=10_000,
    ),
    "lap_times": Feed(
        "lap_times",
        "fact",
        ("race_id", "driver_id", "lap"),
        _lap_times,
        _distinct_laps,
        partition_by=BUCKET,
        bucket_width=1_000,
    ),
    "qualifying": Feed(
        "qualifying",
        "fact",
        ("qualify_id",),
        _qualifying,
        _by(["qualify_id"]),
        partition_by=BUCKET,
        bucket_width=10_000,
    ),
}


# Business columns of each processed table, in table order; the stamps follow.
BUSINESS_COLUMNS = {
    "circuits": ["circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude", "env"],
    "races": ["race_id", "race_year", "round", "circuit_id", "name", "date", "time", "race_timestamp"],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality"],
    "drivers": ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"],
    "results": [
        "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text",
        "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
        "fastest_lap_speed",
    ],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds"],
    "qualifying": ["qualify_id", "race_id", "driver_id", "constructor_id", "number", "position", "q1", "q2", "q3"],
}


def table_columns(feed: str) -> list[str]:
    """Columns of a processed table in order: business columns, then stamps."""
    return BUSINESS_COLUMNS[feed] + list(STAMPS)
