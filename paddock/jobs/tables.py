"""Catalog jobs: partitioned folders, managed and external tables, CTAS, appends, views.

race_results is computed from every delivery and then stored the way each
job asks. Tables live in a database whose location is inside the job's
workspace, so managed data lands on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs.common import landing, workspace
from paddock.plans import marts

SEASON_COLUMNS = ["race_id", "driver_id", "race_year", "driver_name", "team", "points", "position"]

RACE_RESULTS_DDL = (
    "race_id BIGINT, driver_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
    "circuit_location STRING, driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, "
    "grid INT, fastest_lap INT, race_time STRING, points FLOAT, position INT, file_date STRING, "
    "created_date TIMESTAMP"
)


def _rr(spark: SparkSession, folder: str) -> DataFrame:
    return marts.race_results_from_landing(landing(spark, folder))


def _database(spark: SparkSession, ws, label: str) -> str:
    db = f"{label}_{ws.root.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{ws.path('catalog')}'")
    return db


def partitioned_race_results_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write race_results with one directory per season and count rows per season read back.

    The folder is registered as a table, whose partitions can be listed.
    race_year comes back as an integer, and a filter on it reads only the
    matching directories.
    """
    ws = workspace(spark, "rr-by-season")
    path = ws.path("race_results_by_season")
    _rr(spark, folder).write.mode("overwrite").partitionBy("race_year").parquet(path)
    table = f"{_database(spark, ws, 'by_season')}.race_results"
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    back = spark.table(table)
    return back.groupBy("race_year").agg(F.count(F.lit(1)).alias("rows"))


def managed_race_results(spark: SparkSession, folder: str, race_year: int = 2020) -> DataFrame:
    """One season of race_results as a catalog-managed table, read back.

    Creating it a second time fails; dropping it deletes its files.
    """
    ws = workspace(spark, "rr-managed")
    db = _database(spark, ws, "managed")
    season = _rr(spark, folder).filter(F.col("race_year") == race_year).select(*SEASON_COLUMNS)
    season.write.mode("errorifexists").saveAsTable(f"{db}.race_results_season")
    return spark.table(f"{db}.race_results_season")


def external_race_results(spark: SparkSession, folder: str, race_year: int = 2020) -> DataFrame:
    """One season stored at a path as an external table, dropped and registered again.

    Dropping an external table keeps its files; the new registration takes
    its schema from them.
    """
    ws = workspace(spark, "rr-external")
    db = _database(spark, ws, "external")
    path = ws.path("race_results_season_files")
    season = _rr(spark, folder).filter(F.col("race_year") == race_year).select(*SEASON_COLUMNS)
    season.write.option("path", path).saveAsTable(f"{db}.race_results_ext")
    spark.sql(f"DROP TABLE {db}.race_results_ext")
    spark.sql(f"CREATE TABLE {db}.race_results_ext USING parquet LOCATION '{path}'")
    return spark.table(f"{db}.race_results_ext")


def race_results_ctas(spark: SparkSession, folder: str, race_year: int = 2020) -> DataFrame:
    """``CREATE TABLE ... AS SELECT`` of one season of race_results."""
    ws = workspace(spark, "rr-ctas")
    db = _database(spark, ws, "ctas")
    rr = _rr(spark, folder)
    spark.sql(
        f"CREATE TABLE {db}.race_results_season USING parquet AS "
        "SELECT race_id, driver_id, race_year, driver_name, team, points, position FROM {rr} "
        "WHERE race_year = :race_year",
        args={"race_year": race_year},
        rr=rr,
    )
    return spark.table(f"{db}.race_results_season")


def race_results_append(spark: SparkSession, folder: str, race_year: int = 2020) -> DataFrame:
    """Append one season twice, by position, into an empty typed table; duplicates stay."""
    ws = workspace(spark, "rr-append")
    db = _database(spark, ws, "appends")
    spark.sql(f"CREATE TABLE {db}.race_results ({RACE_RESULTS_DDL}) USING parquet")
    season = _rr(spark, folder).filter(F.col("race_year") == race_year).select(*marts.RACE_RESULTS_COLUMNS)
    staged = ws.path("season_rows")
    season.write.parquet(staged)
    for _ in range(2):
        spark.sql(f"INSERT INTO {db}.race_results SELECT * FROM parquet.`{staged}`")
    return spark.table(f"{db}.race_results").select(*SEASON_COLUMNS)


def race_results_views(spark: SparkSession, folder: str) -> DataFrame:
    """Session, global and permanent views over race_results and their row counts.

    The global view is read from a second session; the permanent view is
    defined over the stored table, since a permanent view cannot depend on
    a session view.
    """
    ws = workspace(spark, "rr-views")
    db = _database(spark, ws, "views")
    _rr(spark, folder).write.saveAsTable(f"{db}.race_results")
    rr = spark.table(f"{db}.race_results")
    rr.filter(F.col("race_year") == 2018).createOrReplaceTempView("v_race_results")
    rr.filter(F.col("race_year") == 2012).createOrReplaceGlobalTempView("gv_race_results")
    spark.sql(
        f"CREATE OR REPLACE VIEW {db}.pv_race_results AS SELECT * FROM {db}.race_results WHERE race_year = 2000"
    )
    other = spark.newSession()
    counts = [
        ("v_race_results", spark.table("v_race_results").count()),
        ("gv_race_results", other.table("global_temp.gv_race_results").count()),
        ("pv_race_results", spark.table(f"{db}.pv_race_results").count()),
    ]
    return spark.createDataFrame(counts, "view_name string, rows bigint")
