"""A dataset manifest as a Merkle tree, with a proof for every row.

Leaves are digests of rows. Those of one tree stand in order, and every run of
``RUN`` nodes becomes a node of the next level until one is left, the tree's
root. The roots of all trees are the leaves of one more tree, whose root stands
for the whole dataset: any change to any row changes it.

Every node is labelled with the interval of leaf ranks that it covers. A node's
parent is the node one level up whose interval contains its own; since a level's
intervals have one width, the width gives the bucket in which to look for it. The
parent's interval without the node's own holds its siblings. Ancestors are thus
attached level by level with joins in which no node meets more than ``RUN``
others, and each level has an eighth of the rows of the one below.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.stored import Steps

RUN = 8


def digest(values: Sequence[Column]) -> Column:
    """SHA-256, as lower-case hex, of values in a form that keeps them apart.

    Each value is written as its length in UTF-8 bytes, a colon and its text; a
    null is written as ``-``.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def _ranked(leaves: DataFrame, steps: Steps) -> DataFrame:
    """``leaves`` with ``low``, their rank in their tree, and ``size``, the tree's leaves.

    Rows are sorted in ranges, whatever the sizes of the trees, and numbered by
    their range and place in it.
    """
    order = ["tree", "key", "digest"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered = steps.keep(ordered, "ordered")
    part = F.shiftright("place", 33)
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    runs = runs.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(Window.partitionBy("tree")).alias("size")
    )
    return ordered.withColumn("part", part).join(runs, ["tree", "part"]).withColumn("low", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _bucket(level: int) -> Column:
    """Which interval of a level holds a node of the level below."""
    return F.floor(F.col("low") / F.lit(RUN**level)).cast("long")


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


@dataclass(frozen=True)
class Trees:
    """Levels of nodes from the leaves up: ``tree``, ``size``, ``low``, ``high``, ``digest``.

    Above the leaves, ``below`` lists a node's children, and ``carried`` marks a
    root that only stands in for itself because other trees are higher.
    """

    levels: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1]

    def with_paths(self, above: DataFrame | None = None) -> DataFrame:
        """The leaves with ``root``, ``path`` and ``top``.

        ``path`` has for every ancestor, from the parent up, the digests
        ``before`` and ``after`` the node among its children. Where the roots are
        leaves of another tree, ``above`` names each by ``tree`` and gives its
        ``path`` and ``top``, the root of that tree.
        """
        onwards = self.roots.withColumn("root", F.col("digest"))
        if above is None:
            onwards = onwards.withColumns({"path": F.array().cast("array<struct<before:string,after:string>>"), "top": F.col("digest")})
        else:
            onwards = onwards.join(above.select("tree", "path", "top"), "tree")
        for level in range(len(self.levels) - 1, 0, -1):
            own = {"tree": "p_tree", "low": "p_low", "high": "p_high", "below": "p_below", "carried": "p_carried"}
            parents = onwards.select(*(F.col(c).alias(p) for c, p in own.items()), _bucket(level).alias("p_bucket"), "root", "path", "top")
            nodes = self.levels[level - 1]
            contained = (F.col("low") >= F.col("p_low")) & (F.col("high") <= F.col("p_high"))
            attached = nodes.join(parents, (F.col("tree") == F.col("p_tree")) & (_bucket(level) == F.col("p_bucket")) & contained)
            sides = {"before": lambda n: n["high"] <= F.col("low"), "after": lambda n: n["low"] >= F.col("high")}
            siblings = F.struct(*(_joined(F.filter("p_below", outside)).alias(side) for side, outside in sides.items()))
            path = F.when(F.col("p_carried"), F.col("path")).otherwise(F.concat(F.array(siblings), F.col("path")))
            onwards = attached.select(*nodes.columns, "root", path.alias("path"), "top")
        return onwards


def grow(leaves: DataFrame, steps: Steps) -> Trees:
    """The trees over ``leaves``: ``tree`` and ``key`` without nulls in ``tree``, and ``digest``.

    Leaves stand by ``key``, nulls first, then by digest. Other columns stay with
    the leaves, except those named like a node's own.
    """
    ranked = _ranked(leaves, steps).withColumn("high", F.col("low") + 1)
    levels = [steps.keep(ranked, "leaves")]
    longest = levels[0].agg(F.max("size")).first()[0] or 0
    while RUN ** (len(levels) - 1) < longest:
        level = len(levels)
        children = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
        nodes = levels[-1].groupBy("tree", "size", _bucket(level).alias("bucket")).agg(children.alias("below"))  # no more than RUN each
        first, last = F.col("below")[0], F.element_at("below", -1)
        whole = (first["low"] == 0) & (first["high"] == F.col("size"))
        nodes = nodes.select(
            "tree", "size", first["low"].alias("low"), last["high"].alias("high"), F.when(whole, first["digest"]).otherwise(F.sha2(_joined(F.col("below")), 256)).alias("digest"), "below", whole.alias("carried")
        )
        levels.append(steps.keep(nodes, f"level-{level}"))
    return Trees(levels)


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on a path, from the leaf's own up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def audit(docs: DataFrame, received: str = "text") -> DataFrame:
    """Check documents as received against the manifest of the originals.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and the
    text as received in the column named ``received``. Each language is a tree of
    its own. Returns for every row ``doc_id``, its ``leaf``, ``subroot`` (of its
    language) and ``root`` (of all), ``proof_sha256`` (of its siblings),
    ``folded_root`` (from the received row and those siblings) and ``verified``.
    Nulls differ from empty texts. Rows without a language form a tree too, rows
    without an id come first in theirs, and rows that repeat an id stand by their
    digests. No row gives no row. Other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "manifest")

    def leaf(text: str) -> Column:
        return digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    tree = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang"))  # null first, then in order
    leaves = steps.keep(docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), leaf("text").alias("digest"), leaf(received).alias("found")), "digests")
    languages = grow(leaves, steps)
    whole = grow(languages.roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), steps)
    above = steps.keep(whole.with_paths().select(F.col("key").alias("tree"), "path", "top"), "above")
    proven = languages.with_paths(above)
    folded = proven.select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        proof_digest(F.col("path")).alias("proof_sha256"),
        fold(F.col("found"), F.col("path")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
