"""Shared set-up of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from paddock.sources.landing import TableLanding
from paddock.workspace import Workspace

DEFAULT_DATE = "2021-04-18"


def landing(spark: SparkSession, folder: str) -> TableLanding:
    """The delivered tables in ``folder`` as a landing zone."""
    return TableLanding(spark, folder)


def workspace(spark: SparkSession, label: str) -> Workspace:
    """A fresh workspace for one job run."""
    return Workspace.create(spark, label)
