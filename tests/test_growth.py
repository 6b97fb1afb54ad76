"""What must not grow with the tables: sorted raw rows, shuffled copies of whole tables."""

import re

import deliveries as d
import numpy as np
from pyspark.sql import functions as F

from paddock import schemas
from paddock.llm import quality_rules
from paddock.plans import marts, racecraft, runs
from paddock.plans.feeds import FEED_SPECS
from paddock.plans.ingest import fact_table
from paddock.sources.landing import FEEDS
from paddock.workspace import Workspace


def plan(df) -> list[str]:
    """The steps of ``df`` before they adapt to the data, from the result down to its inputs."""
    return df._jdf.queryExecution().sparkPlan().toString().splitlines()


def test_orphan_references_never_sort_raw_rows(spark):
    feeds = {feed: spark.createDataFrame([], schemas.with_file_date(feed)) for feed in FEEDS}
    first = None
    steps = plan(racecraft.orphan_references(feeds))
    assert any("Scan" in step for step in steps)
    for step in steps:
        first = found.group() if (found := re.search(r"\w+Aggregate", step)) else first
        assert "Scan" not in step or first == "HashAggregate"


def test_standings_after_round_rank_their_rows_as_they_are_made(spark):
    results = spark.createDataFrame([], "race_id long, race_year int, driver_name string, driver_nationality string, points float, position int")
    steps = plan(racecraft.standings_after_round(results, spark.createDataFrame([], schemas.with_file_date("races"))))
    made = next(k for k, step in enumerate(steps) if "Join" in step)
    assert any("Window" in step for step in steps[:made])
    assert not any("Aggregate" in step for step in steps[:made])


def _moved(df) -> int:
    """How often rows change tasks on the longest way from an input to the result."""
    depth, most = [], 0
    for step in df._jdf.queryExecution().executedPlan().toString().splitlines():
        at = len(step) - len(step.lstrip(" :+-"))
        depth = [d for d in depth if d < at] if "Exchange" not in step else [*(d for d in depth if d < at), at]
        most = max(most, len(depth))
    return most


def test_race_trace_moves_laps_once(spark):
    laps = spark.createDataFrame([], schemas.with_file_date("lap_times"))
    assert _moved(racecraft.race_trace(laps)) == 1


def test_loaded_laps_stay_in_place_unless_their_car_has_repeats(spark):
    laps = spark.range(0, 400, 1, 4).selectExpr(
        "1L AS race_id", "id % 4 AS driver_id", "int(CASE WHEN id % 4 < 2 THEN id div 4 WHEN id % 4 = 2 THEN id div 8 ELSE 1000 + id END) AS lap",
        "'1:30' AS time", "'2021-03-28' AS file_date", "int(id div 100) AS part",
    )
    rows = FEED_SPECS["lap_times"].dedupe(laps).withColumn("at", F.spark_partition_id()).collect()
    assert sorted((r.driver_id, r.lap) for r in rows) == sorted({(r.driver_id, r.lap) for r in laps.collect()})
    assert len(rows) == 350 and all(r.at == r.part for r in rows if r.driver_id < 2)


def test_only_repeated_laps_are_moved(spark):
    laps = [(car, lap, 90 + lap, lap % 4) for car in range(40) for lap in (*range(100), 7, 70)]
    laps += [(50, lap, 90, 0) for lap in (3, 3, 3, 4, 130, 130, None, None)]
    rows = spark.createDataFrame(laps, "driver_id long, lap int, ms int, part int").repartition(4, "part").selectExpr("*", "1L AS race_id", "'2021-03-28' AS file_date")
    rows = rows.withColumn("part", F.spark_partition_id()).localCheckpoint()
    found = FEED_SPECS["lap_times"].dedupe(rows).withColumn("at", F.spark_partition_id()).collect()
    assert sorted((r.driver_id, r.lap or 0) for r in found) == sorted({(car, lap or 0) for car, lap, _, _ in laps})
    assert all(r.at == r.part for r in found if r.driver_id < 40 and r.lap not in (7, 70))


def test_laps_of_cars_without_news_stay_where_they_are(spark, tmp_path):
    laps = fact_table(spark, Workspace(f"{tmp_path}"), "lap_times")
    columns = "race_id long, driver_id long, lap int, ms int"
    laps.append("1", spark.createDataFrame([(1, 1, 1, 90), (1, 2, 1, 91), (1, 2, 2, 92), (1, None, 1, 93)], columns))
    laps.append("2", spark.createDataFrame([(1, 2, 2, 80), (1, None, 1, 81)], columns))
    rows = laps.current()
    assert sorted(r.ms for r in rows.collect()) == [80, 81, 90, 91, 93]
    assert any("Join" in step and "driver_id" in step and "LeftAnti" in step for step in plan(rows))


def test_later_deliveries_pick_the_results_they_touch_once(spark, monkeypatch):
    """Tables read from files of their own have a known size, so joins need not move all stored results."""
    days, read = ("2021-03-21", "2021-03-28"), []
    land = d.write(
        spark, races=[d.race(5, 2019, f) for f in days], circuits=[d.circuit(f) for f in days], constructors=[d.team(f) for f in days],
        drivers=[d.driver(k, f) for k in (1, 2) for f in days], results=[d.result(1, 5, 1, 1, 25, days[0]), d.result(2, 5, 2, 2, 18, days[1])],
    )
    for name in ("race_results", "scored_rows"):
        made = getattr(marts, name)
        monkeypatch.setattr(marts, name, lambda results, *others, made=made: read.append(results.inputFiles()) or made(results, *others))
    ws = Workspace.create(spark, "test-touched")
    runs.process_batch(spark, land, ws, days[0])
    read.clear()
    runs.process_batch(spark, land, ws, days[1], days[:1])
    assert len(read) == 2 and all(files and not any("/processed/" in f for f in files) for files in read)
    assert [runs.table_rows(spark, ws, t) for t in runs.PRESENTATION_TABLES] == [2, 2, 1, 2]


def test_texts_stay_in_place_when_trusted_ones_are_counted(spark, monkeypatch):
    seen, key = [], "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(quality_rules, "gram_counts", lambda docs: seen.append(docs) or np.zeros((2, 1)))
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        quality_rules.log_ratios(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int"))
        assert any("BroadcastHashJoin" in step for step in plan(seen[1]))
    finally:
        spark.conf.set(key, before)
