"""paddock: motor-racing analytics on Spark.

Loads dated deliveries of eight racing feeds into typed Parquet tables, keeps
them current with repeatable upserts and partition overwrites, answers as-of
questions from a row-history table, and builds season standings, an
era-neutral score table and all-time driver and team rankings.

Everything is written with Spark's public DataFrame, SQL and Structured
Streaming APIs, so the same code runs on a laptop and on a large cluster.
"""

from paddock.workspace import Workspace

__all__ = ["Workspace"]
