"""Plan checks: filters reach the scan, no Python runs in the plans."""

from paddock.jobs import analysis, exploration
from paddock.jobs.common import landing
from paddock.plans import marts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_report_plans(spark, sf001):
    for df in (
        analysis.top_driver_trend(spark, sf001),
        marts.driver_standings(marts.race_results_from_landing(landing(spark, sf001))),
        exploration.feed_race_profile(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_delivery_filter_is_pushed_to_the_scan(spark, sf001):
    rows = landing(spark, sf001).delivery("results", "2021-03-28")
    plan = _plan(rows.select("resultId"))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan
    assert "ReadSchema: struct<resultId:bigint,file_date:string>" in plan


def test_hot_driver_is_folded_before_the_shuffle(spark):
    """A driver holding a third of all laps: results stay exact and the plan pre-aggregates."""
    import tempfile

    from pyspark.sql import functions as F

    from paddock.plans.pace import lap_pace

    folder = tempfile.mkdtemp(prefix="hot-")
    laps = spark.range(3000).select(
        F.lit(1).cast("long").alias("raceId"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("long").alias("driverId"),
        (F.col("id") + 1).cast("int").alias("lap"),
        F.lit(1).alias("position"),
        F.lit("1:30.000").alias("time"),
        (F.col("id") % 7 + 90000).cast("int").alias("milliseconds"),
        F.lit("2021-03-21").alias("file_date"),
    )
    # Repeated copies of the hot driver's rows, as re-sent deliveries bring.
    laps = laps.unionByName(laps.filter(F.col("driverId") == 1))
    laps.write.parquet(f"{folder}/lap_times")
    spark.createDataFrame(
        [(1, 2020, 1, 1, "GP", None, None, None, "2021-03-21")],
        "raceId long, year int, round int, circuitId long, name string, date date, time string, url string, file_date string",
    ).write.parquet(f"{folder}/races")
    drivers = spark.read.parquet(f"{folder}/lap_times").select(
        F.col("driverId"), F.lit("ref").alias("driverRef"), F.lit(None).cast("int").alias("number"),
        F.lit(None).cast("string").alias("code"),
        F.struct(F.lit("A").alias("forename"), F.lit("B").alias("surname")).alias("name"),
        F.lit(None).cast("date").alias("dob"), F.lit("X").alias("nationality"), F.lit("u").alias("url"),
        F.lit("2021-03-21").alias("file_date"),
    ).distinct()
    out = lap_pace(spark.read.parquet(f"{folder}/lap_times"), spark.read.parquet(f"{folder}/races"), drivers)
    got = {r.driver_id: (r.laps, r.total_ms) for r in out.collect()}
    raw = spark.read.parquet(f"{folder}/lap_times").dropDuplicates(["raceId", "driverId", "lap"])
    want = {r.driverId: (r.n, r.t) for r in raw.groupBy("driverId").agg(F.count("*").alias("n"), F.sum("milliseconds").alias("t")).collect()}
    assert got == want and got[1][0] == 1000
    plan = _plan(out)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_count" in plan and "partial_sum" in plan
