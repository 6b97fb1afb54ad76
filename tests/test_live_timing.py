"""The live timing board over laps that arrive in parts, late, corrected and repeated."""

from paddock import schemas
from paddock.streaming import live_timing
from paddock.streaming.live_timing import board_table, start_live_timing
from paddock.workspace import Workspace


def test_board_follows_corrections_across_restarts(spark):
    ws = Workspace.create(spark, "live")
    folder = ws.path("landing")

    def land(date, *laps):
        rows = [{"raceId": 1, "driverId": d, "lap": lap, "position": p, "milliseconds": ms} for d, lap, p, ms in laps]
        spark.createDataFrame(rows, schemas.with_file_date("lap_times")).drop("file_date").write.mode("append").parquet(f"{folder}/file_date={date}")
        query = start_live_timing(spark, folder, ws)
        query.awaitTermination()
        read = query.recentProgress[0].numInputRows if query.recentProgress else 0
        return read, {tuple(r)[1:] for r in board_table(spark, ws).current().collect()}

    assert land("2021-03-28", (7, 1, 2, 900), (7, 2, 1, 800), (8, 1, 1, None)) == (3, {(7, 2, 2, 1, 800, 800, 2), (8, 1, 1, 1, None, None, None)})
    # The best lap is corrected, so the first one is best again. Only the new row is read.
    assert land("2021-04-18", (7, 2, 3, 950)) == (1, {(7, 2, 2, 3, 950, 900, 1), (8, 1, 1, 1, None, None, None)})
    # An older delivery that comes late adds its laps but corrects nothing.
    _, late = land("2021-03-21", (7, 2, 9, 100), (7, 3, None, 900), (7, 3, None, 900))
    assert late == {(7, 3, 3, None, 900, 900, 1), (8, 1, 1, 1, None, None, None)}


def test_cars_and_races_are_updated_together(spark, tmp_path, monkeypatch):
    calls, update = spark.sparkContext.accumulator(0), live_timing._update_races

    def counted(*args):
        calls.add(1)
        return update(*args)

    monkeypatch.setattr(live_timing, "_update_races", counted)
    ws, folder = Workspace.create(spark, "live-many"), f"{tmp_path}/landing"
    laps = spark.range(8 * 10 * 3).selectExpr("id div 30 AS raceId", "id div 3 % 10 AS driverId", "int(id % 3) AS lap", "int(900 + id % 3) AS milliseconds", "1 AS position")
    laps.write.parquet(f"{folder}/file_date=2021-03-28")
    start_live_timing(spark, folder, ws).awaitTermination()
    want = {(race, driver, 3, 2, 1, 902, 900, 0) for race in range(8) for driver in range(10)}
    assert {tuple(r) for r in board_table(spark, ws).current().collect()} == want
    assert calls.value == 1
