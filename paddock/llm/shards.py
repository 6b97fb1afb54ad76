"""Assignment of documents to shards by jump consistent hashing.

The shard of a document depends on its id and the number of shards alone.
When shards are appended, a document either stays or moves to a new shard, and
only the share that the new shards should hold moves. No table of ring
positions is kept: the document jumps forward from shard 0, each time to the
next shard count at which it would move, until the jump leaves the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
#: Each shard is numbered in so many independent parts, so that no task sorts a whole shard.
PARTS = 1024


def _jumps(key: Column, shards: int) -> Column:
    """``shard``, where the key lies among ``shards``, and ``next``, the first shard beyond them that takes it."""

    def jump(state: Column, _: Column) -> Column:
        # One uniform draw in (0, 1] for each shard that the key has been in.
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        beyond = F.floor((state["next"] + 1) / draw).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), beyond.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key."""
    return _jumps(key, shards)["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with their place in ``shards`` shards.

    Adds ``size`` (UTF-8 bytes of the text and 8 for the id), ``text_crc32``,
    ``law`` (``key``: the id and the number of shards decide), ``shard``,
    ``slot`` (the document's place in its shard, without gaps from 0) and
    ``grown_shard`` (its shard if there were one more). Columns of these names
    are replaced. A null text counts as empty, a null id is a key like any
    other, and rows that repeat an id share its shard in slots of their own.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS))
    text = F.coalesce("text", F.lit(""))
    jumps = _jumps(F.col("doc_id"), shards)
    counts = docs.select(jump_shard(F.col("doc_id"), shards).alias("_in_shard"), part.alias("_in_part")).groupBy("_in_shard", "_in_part").count()
    earlier = Window.partitionBy("_in_shard").orderBy("_in_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_in_shard", "_in_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier"))
    placed = docs.withColumns(
        {
            "size": F.octet_length(text).cast("long") + 8,
            "text_crc32": F.crc32(text.cast("binary")),
            "law": F.lit("key"),
            "_jumps": jumps,
        }
    ).withColumns(
        {
            "shard": F.col("_jumps.shard").cast("int"),
            "grown_shard": F.when(F.col("_jumps.next") == shards, F.lit(shards)).otherwise(F.col("_jumps.shard")).cast("int"),
            "_part": part,
        }
    )
    own = Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.drop("_jumps").withColumn("_own", F.row_number().over(own))
    joined = numbered.join(offsets, (F.col("shard") == F.col("_in_shard")) & (F.col("_part") == F.col("_in_part")))
    return joined.withColumn("slot", F.col("_earlier") + F.col("_own") - 1).drop("_in_shard", "_in_part", "_earlier", "_own", "_part")
