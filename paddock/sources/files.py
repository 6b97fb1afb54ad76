"""File-system helpers on the cluster's shared storage.

They go through Hadoop's FileSystem API, so the same call works for a local
folder, HDFS or an object store, whichever the path names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def file_stamps(spark: SparkSession, path: str) -> dict[str, int]:
    """Modification time of every data file under ``path``, by file path."""
    fs, hpath = _fs_and_path(spark, path)
    out: dict[str, int] = {}
    if not fs.exists(hpath):
        return out
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath().toString()
        if not p.rsplit("/", 1)[-1].startswith(("_", ".")):
            out[p] = int(st.getModificationTime())
    return out


def tree_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created during the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
