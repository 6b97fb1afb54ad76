"""Tables kept current by appended batches, and the delivery runs that use them."""

import os
import time

import deliveries as d
import pytest
from paddock.operators.keys import rank_rows
from paddock.plans import marts, runs
from paddock.plans.ingest import fact_table, ingest_all, load_delivery, read_processed, run_together
from paddock.sources.files import file_stamps
from paddock.workspace import Workspace

FIRST, SECOND, THIRD = "2021-03-21", "2021-03-28", "2021-04-18"


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k long, v string")


def _current(table):
    return sorted(map(tuple, table.current().collect()))


def _landing(spark):
    """Result 1 moves from 2019 to 2020, driver 2 gets another name, and result 4 stays."""
    three = (FIRST, SECOND, THIRD)
    return d.write(
        spark,
        races=[d.race(k, year, f) for k, year in ((5, 2019), (6, 2020), (7, 2018)) for f in three],
        circuits=[d.circuit(f) for f in three],
        constructors=[d.team(f) for f in three],
        drivers=[d.driver(k, f, "New" if k == 2 and f == THIRD else None) for k in (1, 2, 3) for f in three],
        results=[
            d.result(1, 5, 1, 1, 25, FIRST), d.result(2, 5, 2, 2, 18, FIRST), d.result(3, 6, 2, 1, 25, FIRST), d.result(4, 7, 3, 1, 9, FIRST),
            d.result(1, 6, 1, 1, 25, SECOND),
        ],
    )


def _standings(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_result_that_moves_leaves_its_old_season(spark):
    land, ws = _landing(spark), Workspace.create(spark, "test-moved")
    done = []
    for date, seasons in ((FIRST, [2018, 2019, 2020]), (SECOND, [2019, 2020]), (THIRD, [2019, 2020])):
        stamps = file_stamps(spark, ws.presentation)
        assert runs.process_batch(spark, land, ws, date, done).seasons == seasons
        done.append(date)
        untouched = {p: t for p, t in stamps.items() if "race_year=2018" in p}
        assert untouched.items() <= file_stamps(spark, ws.presentation).items()
        rr = marts.race_results_from_landing(land, upto=date)
        stored = runs.read_presentation(spark, ws, "race_results").drop("created_date")
        assert _standings(stored) == _standings(rr.drop("created_date"))
        for name, recount in (("driver_standings", marts.driver_standings), ("constructor_standings", marts.constructor_standings)):
            assert _standings(runs.read_presentation(spark, ws, name)) == _standings(recount(rr))
    assert read_processed(spark, ws, "results").count() == 4
    assert runs.process_batch(spark, land, ws, THIRD, done).seasons == []


def test_a_delivery_leaves_the_files_of_earlier_ones(spark):
    land = d.write(spark, lap_times=[d.lap(5, 1, 1, 100, FIRST), d.lap(2500, 1, 1, 101, FIRST), d.lap(2500, 1, 1, 99, SECOND), d.lap(2500, 2, 1, 98, SECOND)])
    ws = Workspace.create(spark, "test-append")
    load_delivery(spark, land, ws, "lap_times", FIRST)
    table = fact_table(spark, ws, "lap_times")
    before = file_stamps(spark, table.path)
    for _ in range(2):
        load_delivery(spark, land, ws, "lap_times", SECOND)
        assert before.items() <= file_stamps(spark, table.path).items()
        assert sorted((r.race_id, r.driver_id, r.milliseconds) for r in table.current().collect()) == [(5, 1, 100), (2500, 1, 99), (2500, 2, 98)]


def test_the_first_failure_stops_the_other_steps(spark):
    def endless():
        spark.range(1 << 45).selectExpr("sum(id % 7)").collect()

    def broken():
        time.sleep(1)
        raise OSError("no such delivery")

    with pytest.raises(OSError, match="no such delivery"):
        run_together(spark, [endless, broken, endless])
    assert run_together(spark, [lambda: 1, spark.range(3).count]) == [1, 3]


def test_a_feed_that_cannot_be_read_fails_the_load(spark):
    land = _landing(spark)
    land.dates()
    broken = land.path("results")
    part = next(f for f in os.listdir(broken) if f.endswith(".parquet"))
    with open(os.path.join(broken, part), "wb") as f:
        f.write(b"not a table")
    with pytest.raises(Exception, match="parquet|Parquet"):
        ingest_all(spark, land, Workspace.create(spark, "test-broken"), FIRST)


def test_ranks_equal_a_plain_window(spark):
    rows = spark.range(500).selectExpr("id % 3 AS season", "if(id % 50 = 7, NULL, cast(id * id % 11 AS double)) AS points", "id % 4 AS wins", "id")
    ranked = rank_rows(rows, "rank", ["season"], ["points", "wins"])
    plain = rows.selectExpr("*", "rank() OVER (PARTITION BY season ORDER BY points DESC NULLS LAST, wins DESC NULLS LAST) AS rank")
    assert sorted(map(str, ranked.collect())) == sorted(map(str, plain.collect()))
