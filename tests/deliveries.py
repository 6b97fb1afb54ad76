"""Small deliveries made up for the tests, written as a landing folder."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from paddock import schemas
from paddock.sources.landing import FEEDS, TableLanding


def race(race_id, year, file_date, **other):
    return {"raceId": race_id, "year": year, "round": 1, "circuitId": 1, "name": f"Race {race_id}", "date": date(year, 5, 1), "url": "u", "file_date": file_date} | other


def result(result_id, race_id, driver_id, position, points, file_date, **other):
    return {
        "resultId": result_id, "raceId": race_id, "driverId": driver_id, "constructorId": 1, "grid": 1, "position": position,
        "positionText": str(position), "positionOrder": position, "points": float(points), "laps": 50, "statusId": 1, "file_date": file_date,
    } | other


def driver(driver_id, file_date, surname=None, **other):
    return {"driverId": driver_id, "driverRef": f"d{driver_id}", "name": ("A", surname or f"B{driver_id}"), "nationality": "Dutch", "url": "u", "file_date": file_date} | other


def circuit(file_date, **other):
    return {"circuitId": 1, "circuitRef": "one", "name": "One", "location": "Town", "url": "u", "file_date": file_date} | other


def team(file_date, **other):
    return {"constructorId": 1, "constructorRef": "team_one", "name": "Team", "nationality": "Dutch", "url": "u", "file_date": file_date} | other


def lap(race_id, driver_id, number, milliseconds, file_date, **other):
    return {"raceId": race_id, "driverId": driver_id, "lap": number, "position": 1, "milliseconds": milliseconds, "file_date": file_date} | other


def write(spark, **feeds) -> TableLanding:
    """A landing with the given rows by feed; feeds not named are empty."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for feed in FEEDS:
        schema = schemas.with_file_date(feed)
        rows = [tuple(r.get(c) for c in schema.names) for r in feeds.get(feed, [])]
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{feed}.parquet"))
    return TableLanding(spark, folder)
