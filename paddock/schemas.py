"""Declared schemas of the eight raw feeds.

Loaders never infer types: every feed is read with one of these schemas, so a
mistyped field becomes NULL and the rest of the row survives. Ids are BIGINT
because at full size they exceed the 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import types as T

CIRCUITS = T.StructType(
    [
        T.StructField("circuitId", T.LongType()),
        T.StructField("circuitRef", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("alt", T.IntegerType()),
        T.StructField("url", T.StringType()),
    ]
)

RACES = T.StructType(
    [
        T.StructField("raceId", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("circuitId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# Constructors are declared with a DDL string, like a user would type it.
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)

NAME = T.StructType(
    [
        T.StructField("forename", T.StringType()),
        T.StructField("surname", T.StringType()),
    ]
)

DRIVERS = T.StructType(
    [
        T.StructField("driverId", T.LongType()),
        T.StructField("driverRef", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", NAME),
        T.StructField("dob", T.DateType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# fastestLapSpeed is text in the feed; the loader converts it with try_cast.
RESULTS = T.StructType(
    [
        T.StructField("resultId", T.LongType()),
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("constructorId", T.LongType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("grid", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("positionText", T.StringType()),
        T.StructField("positionOrder", T.IntegerType()),
        T.StructField("points", T.FloatType()),
        T.StructField("laps", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
        T.StructField("fastestLap", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("fastestLapTime", T.StringType()),
        T.StructField("fastestLapSpeed", T.StringType()),
        T.StructField("statusId", T.LongType()),
    ]
)

# The declared results schema of the JSON reader, where fastestLapSpeed is a
# FLOAT: a quoted value then reads as NULL without failing the row.
RESULTS_FLOAT_SPEED = T.StructType(
    [
        f if f.name != "fastestLapSpeed" else T.StructField("fastestLapSpeed", T.FloatType())
        for f in RESULTS.fields
    ]
)

PIT_STOPS = T.StructType(
    [
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("stop", T.IntegerType()),
        T.StructField("lap", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
    ]
)

LAP_TIMES = T.StructType(
    [
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("lap", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
    ]
)

QUALIFYING = T.StructType(
    [
        T.StructField("qualifyId", T.LongType()),
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("constructorId", T.LongType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("q1", T.StringType()),
        T.StructField("q2", T.StringType()),
        T.StructField("q3", T.StringType()),
    ]
)


RAW_SCHEMAS = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": T.StructType(
        [
            T.StructField("constructorId", T.LongType()),
            T.StructField("constructorRef", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("nationality", T.StringType()),
            T.StructField("url", T.StringType()),
        ]
    ),
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
}


def with_file_date(feed: str) -> T.StructType:
    """A feed's declared schema plus the ``file_date`` column of its delivery."""
    return T.StructType(list(RAW_SCHEMAS[feed].fields) + [T.StructField("file_date", T.StringType())])
