"""Ready-to-run jobs: each takes a session and the folder of delivered tables.

Every job reads the delivered feed tables in ``folder`` (one Parquet table per
feed with a ``file_date`` column), does its work on Spark and returns the
resulting DataFrame. Jobs that store tables write them into a fresh workspace
under the session's ``spark.checkpoint.dir`` and return the stored table read
back, so the result does not depend on the lineage that produced it.
"""
