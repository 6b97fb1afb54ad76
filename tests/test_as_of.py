"""State as of a row's own time, and histories built in one pass, against plain versions."""

import deliveries as d
from pyspark.sql import functions as F

from paddock.jobs import presentation
from paddock.jobs.loading import compact_fact_tables
from paddock.operators import history as H

FIRST, SECOND, THIRD = "2019-03-21", "2020-03-28", "2021-04-18"


def test_results_keep_the_names_of_race_day(spark):
    three = (FIRST, SECOND, THIRD)
    land = d.write(
        spark,
        races=[d.race(k, year, f) for k, year in ((1, 2018), (2, 2019), (3, 2020), (4, 2022)) for f in three],
        drivers=[d.driver(1, f, f"Name {n}", number=n) for n, f in enumerate(three)] + [d.driver(2, THIRD)],
        constructors=[d.team(f, name=f"Team {n}") for n, f in enumerate(three)],
        circuits=[d.circuit(f) for f in three],
        results=[d.result(k, k, 1, 1, 25, THIRD) for k in (1, 2, 3, 4)] + [d.result(10, 2, 2, 1, 9, THIRD), d.result(11, 2, 77, 1, 9, THIRD, constructorId=9), d.result(12, 99, 1, 1, 9, THIRD)],
    )
    found = {r.result_id: (r.driver_name, r.driver_number, r.team, r.circuit_name) for r in presentation.results_as_raced(spark, land.root).collect()}
    assert found == {
        1: ("A Name 0", 0, "Team 0", "One"), 2: ("A Name 0", 0, "Team 0", "One"), 3: ("A Name 1", 1, "Team 1", "One"), 4: ("A Name 2", 2, "Team 2", "One"),
        10: ("A B2", None, "Team 0", "One"), 11: (None, None, None, "One"),
    }


def test_history_in_one_pass_equals_recording_each_version(spark):
    states = [[(1, "a"), (2, None), (3, "c")], [(1, "a"), (2, "b"), (4, "d")], [(1, "a"), (3, "c"), (4, "d")], [(1, "x"), (3, "c"), (2, "b")]]
    times = [F.lit(f"2021-0{k + 1}-01").cast("timestamp") for k in range(4)]
    frames = [spark.createDataFrame(s, "k long, v string") for s in states]
    step = H.start_history(frames[0], times[0])
    versions = H.add_version(H.new_versions_table(spark), 0, times[0])
    for k in range(1, 4):
        step, versions = H.record_version(step, frames[k], ["k"], k, times[k]), H.add_version(versions, k, times[k])
    rows = spark.createDataFrame([(*r, k) for k, s in enumerate(states) for r in s], "k long, v string, version int")
    whole = H.history_of(rows, versions, ["k"])
    assert whole.columns == step.columns and sorted(map(str, whole.collect())) == sorted(map(str, step.collect()))


def test_compaction_keeps_rows_and_needs_no_more_files(spark, odd):
    found = compact_fact_tables(spark, odd).collect()
    assert len(found) == 4 and all(r.rows_before == r.rows_after > 0 and r.files_after <= r.files_before for r in found)
