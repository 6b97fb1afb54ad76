"""Connected components of a graph given as links.

Rounds of contraction: every node points at the smallest node, in a random
order, among itself and its neighbours; links are then carried over to the
nodes pointed at. A random order removes a fixed share of the nodes on
average, so the number of rounds grows with the logarithm of the graph. Each
order serves two rounds, because a hub that has become the smallest node takes
in all its neighbours at once. All steps are joins and partial aggregations
over links, so a hub is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.stored import Steps


def components(links: DataFrame, steps: Steps) -> DataFrame:
    """``node`` and ``root`` for each node of ``links`` (``a``, ``b``: long).

    Nodes of one component share the root, which is one of them. Loops and
    repeated links are allowed; no link gives no row.
    """
    live = steps.keep(links.where("a <> b").select("a", "b").distinct(), "links")
    pointers = []
    while not live.isEmpty():
        order = F.xxhash64(F.col("n"), F.lit(len(pointers) // 2))
        ends = live.select(F.explode(F.array(F.struct("a", F.col("b").alias("n")), F.struct(F.col("b").alias("a"), F.col("a").alias("n")),
                                             F.struct("a", F.col("a").alias("n")), F.struct(F.col("b").alias("a"), F.col("b").alias("n")))).alias("e")).select("e.*")
        pointer = steps.keep(
            ends.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order.alias("o"), "n"))["n"].alias("root")), "pointers"
        )
        pointers.append(pointer)
        live = steps.keep(
            live.join(pointer.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(pointer.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
    if not pointers:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))
    whole = pointers.pop()
    while pointers:
        later = whole.select(F.col("node").alias("root"), F.col("root").alias("end"))
        whole = pointers.pop().join(later, "root", "left").select("node", F.coalesce("end", "root").alias("root"))
    return whole
