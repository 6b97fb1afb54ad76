"""Raw records that need care: empty text in CSV, and JSON that does not fit its schema."""

from paddock.plans.ingest import read_processed
from paddock.sources.landing import RAW_FORMATS, read_raw
from paddock.sources.quarantine import load_with_quarantine
from paddock.workspace import Workspace

SCHEMA = "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed STRING, statusId BIGINT"


def _round_trip(spark, feed, rows, schema):
    path = Workspace.create(spark, "test-csv").path(feed)
    header = dict(RAW_FORMATS[feed].options).get("header", "false")
    spark.createDataFrame(rows, schema).write.option("header", header).csv(path)
    return sorted(map(tuple, read_raw(spark, feed, path).collect()))


def test_empty_text_in_csv_is_not_null(spark):
    circuits = [(1, "", None, "", "X", 1.5, None, 10, "u"), (2, "r", "N", None, "", None, 2.5, None, "")]
    assert _round_trip(spark, "circuits", circuits, "a long, b string, c string, d string, e string, f double, g double, h int, i string") == circuits
    races = [(1, 2020, 1, 1, "", None, "", None), (2, 2020, 1, 1, "N", None, None, "")]
    found = _round_trip(spark, "races", races, "a long, b int, c int, d long, e string, f date, g string, h string")
    assert [r[:8] for r in found] == races
    laps = [(1, 1, 1, 1, "", 5), (1, 1, 2, 1, None, None)]
    assert _round_trip(spark, "lap_times", laps, "a long, b long, c int, d int, e string, f int") == laps


def test_records_that_do_not_fit_are_set_aside(spark):
    """The lines are made up for the test, most of them wrong on purpose."""
    good = '{"resultId":1,"raceId":5,"driverId":1,"grid":3,"points":1.5,"position":null}'
    wrong = {
        '{"resultId":2,"raceId":5,"driverId":2,"grid":"pit"}': (2, "grid", "pit"),
        '{"resultId":3,"raceId":5,"driverId":3,"laps":1.5,"grid":4}': (3, "laps", "1.5"),
        '{"resultId":4,"raceId"': (None, None, None),
        "": (None, None, None),
    }
    ws = Workspace.create(spark, "test-quarantine")
    lines = [good, *wrong, *list(wrong)[:1]]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(ws.path("raw/2021-03-21/results.json"))
    rejected = load_with_quarantine(spark, ws.path("raw"), ws, "results", SCHEMA, "resultId").collect()
    assert sorted(r.record for r in rejected) == sorted(lines[1:])
    assert all((r.record_id, r.field, r.value) == wrong[r.record] and r.file_date == "2021-03-21" for r in rejected)
    assert [(r.result_id, r.grid, r.points) for r in read_processed(spark, ws, "results").collect()] == [(1, 3, 1.5)]
