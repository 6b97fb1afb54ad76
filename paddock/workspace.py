"""Where a run keeps the tables it writes.

A workspace is one folder on the cluster's shared storage holding the
processed layer, the presentation layer, stream checkpoints and staged files.
Its parent is the folder the session names in ``spark.checkpoint.dir``, which
every executor can reach; the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from paddock.sources.files import remove_tree


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, the checkpoint folder set on the running
    context (``SparkContext.setCheckpointDir``) is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "that every executor can reach"
        )
    return root.rstrip("/")


#: Workspaces created by this process, for ``remove_workspaces``.
_made: list["Workspace"] = []


@dataclass(frozen=True)
class Workspace:
    """Folder layout of one set of layers.

    ``root/processed`` holds the typed feed tables, ``root/presentation`` the
    derived tables, ``root/checkpoints`` stream state and ``root/staging``
    short-lived files.
    """

    root: str
    owned: bool = False

    @classmethod
    def create(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        """A fresh, empty workspace under the shared checkpoint folder.

        It is marked as made by this run, which allows clearing it.
        """
        made = cls(f"{shared_root(spark)}/paddock-{label}-{uuid.uuid4().hex[:12]}", owned=True)
        _made.append(made)
        return made

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def presentation(self) -> str:
        return f"{self.root}/presentation"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def staging(self, name: str) -> str:
        return f"{self.root}/staging/{name}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def remove(self, spark: SparkSession) -> None:
        """Delete the whole workspace; only for workspaces made by this run."""
        if not self.owned:
            raise PermissionError("only a workspace created in this run can be removed")
        remove_tree(spark, self.root)


def remove_workspaces(spark: SparkSession) -> int:
    """Delete every workspace that this process created, and the databases in them.

    Jobs return DataFrames that still read their workspace, so call this once
    their results are stored elsewhere. Returns how many were removed.
    """
    count = len(_made)
    while _made:
        made = _made.pop()
        tag = made.root.rsplit("-", 1)[-1]
        for (name,) in spark.sql(f"SHOW DATABASES LIKE '*_{tag}'").collect():
            spark.sql(f"DROP DATABASE {name} CASCADE")
        made.remove(spark)
    return count
