"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document is due an expected
number of copies: its whole part is given for certain, and the rest is the
chance to be in a sample of one more copy. The sample is drawn by ranking
documents by their random odds divided by their inclusion odds and taking them
in that order until the source's words are reached. Its size is thus fixed,
while documents keep unequal chances. Unless told otherwise, longer texts are due
more copies: a preference that grows by one with every doubling of the length.

The whole decision comes down to one row per source (a rank to stop at and one
document that closes the gap), so it is applied to documents of any size by a
join with that small table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.stored import Steps
from paddock.llm.words import chunks, words_of

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Ranks are first summed in so many bins, so that only one bin of a source is sorted.
BINS = 4096


def word_counts(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``source``, the ``extra`` columns and ``size``, the number of words."""
    names = ["doc_id", "source", *extra]
    kept = docs.select(*names, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sizes = pa.array(words_of(batch.column("text")).counts, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), sizes], [*names, "size"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(run, f"{fields}, size long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source with its ``source_size`` and ``target``.

    Sources in code point order, null last, take the weights in turn. The
    targets share the size of all sources by weight, but none is above ``most``
    times its source's size. They are ``least(limit, level * weight)`` for one
    common level. Taking the sources by ``limit / weight`` and assuming that
    all before a source are at their limit never gives too high a level, and
    gives the right one for one source; so it is the largest of these.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = totals.withColumn("turn", turn).withColumns(
        {"weight": F.get(cycle, (F.col("turn") - 1) % len(weights)), "limit": F.lit(float(most)) * F.col("source_size")}
    )
    before = Window.orderBy(F.col("limit") / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    target = F.least("limit", F.max("level").over(everywhere) * F.col("weight"))
    return levels.select("turn", "source", "source_size", target.alias("target"))


def _preference(column: str | None) -> Column:
    """How much a document is preferred: by its length, or as ``column`` says, to two digits.

    There are thus few different values, however many documents.
    """
    if column is None:
        return F.length(F.bin(F.coalesce(F.length("text"), F.lit(0)) + 1)).cast("double")
    return F.coalesce(F.format_string("%.1e", F.col(column).cast("double")).cast("double"), F.lit(0.0))


def copies_per_preference(sized: DataFrame, sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` with ``level``, the copies due for a preference of 1.

    With ``most`` copies at most, the documents' dues add up to the target. As
    in ``source_targets``, this is the largest of the levels found by assuming
    that all documents preferred more are at their limit.
    """
    liked = sized.where("preference > 0 and size > 0").groupBy("source", "preference").agg(F.sum("size").alias("size"))
    order = Window.partitionBy("turn").orderBy(F.desc("preference"))
    full = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    open_size = F.sum(F.col("size") * F.col("preference")).over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = _with_source(liked, sources).select("turn", ((F.col("target") - full) / open_size).alias("level"))
    return sources.join(levels.groupBy("turn").agg(F.max("level").alias("level")), "turn", "left").fillna(0.0, ["level"])


def _odds(chance: Column) -> Column:
    inner = F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-9))
    return inner / (1 - inner)


def _due(seed: int, most: int) -> dict[str, Column]:
    """Certain copies, rank and bin of a document joined with its source's row."""
    due = F.least(F.lit(float(most)), F.col("level") * F.col("preference"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) * F.lit(2.0**-53)
    # The source's own odds change no order within it; they spread ranks evenly over the bins.
    rank = _odds(draw) / _odds(due - F.floor(due)) * _odds(share - F.floor(share))
    return {"certain": F.floor(due).cast("int"), "rank": rank, "bin": F.floor(rank / (1 + rank) * BINS).cast("int")}


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0, preference: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and per source what ``copies`` needs to know.

    ``preference`` names a column of non-negative numbers; within a source,
    documents are due copies in proportion to it, up to ``most``. Null counts as
    0, which is never taken. Without it, longer texts are preferred.
    """
    steps = Steps(docs.sparkSession, "mixture")
    sized = steps.keep(word_counts(docs.withColumn("preference", _preference(preference)), ["preference"]), "sizes")
    sources = steps.keep(copies_per_preference(sized, steps.keep(source_targets(sized, weights, most), "targets"), most), "sources")
    dealt = _with_source(sized, sources).withColumns(_due(seed, most))
    bins = steps.keep(
        dealt.groupBy("turn", "bin").agg(
            F.sum(F.col("certain") * F.col("size")).alias("certain_size"), F.sum(F.when(F.col("certain") < most, F.col("size")).otherwise(0)).alias("open_size")
        ),
        "bins",
    )
    certain = bins.groupBy("turn").agg(F.sum("certain_size").alias("certain_size"))
    wanted = sources.join(certain, "turn").select("turn", (F.col("target") - F.col("certain_size")).alias("wanted"))
    through = F.sum("open_size").over(Window.partitionBy("turn").orderBy("bin"))
    full = bins.withColumn("through", through).join(wanted, "turn").where("through > wanted")
    last_bin = steps.keep(
        full.groupBy("turn", "wanted").agg(F.min(F.struct(F.col("bin").alias("last_bin"), (F.col("through") - F.col("open_size")).alias("reached"))).alias("x")).select("turn", "wanted", "x.*"),
        "last-bins",
    )
    open_docs = dealt.where(F.col("certain") < most).join(last_bin, "turn")
    within = F.col("reached") + F.sum("size").over(Window.partitionBy("turn").orderBy("rank"))
    fits = open_docs.where("bin = last_bin").withColumn("within", within).where("within <= wanted")
    stops = last_bin.join(fits.groupBy("turn").agg(F.max("rank").alias("last_rank"), F.max("within").alias("within")), "turn", "left")
    stops = steps.keep(
        stops.select("turn", "last_bin", F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank"), (F.col("wanted") - F.coalesce("within", "reached")).alias("gap")), "stops"
    )
    left_out = dealt.where(F.col("certain") < most).join(stops, "turn").where(~_in_sample()).where("size > 0 and size < 2 * gap")
    closing = left_out.groupBy("turn").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "rank", "doc_id"))["doc_id"].alias("closing_id"))
    plan = sources.join(stops.drop("gap"), "turn", "left").join(closing, "turn", "left")
    return sized, steps.keep(plan, "plan")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, rows["source"].eqNullSafe(named["_source"])).drop("_source")


def _in_sample() -> Column:
    return F.col("last_bin").isNull() | (F.col("bin") < F.col("last_bin")) | ((F.col("bin") == F.col("last_bin")) & (F.col("rank") <= F.col("last_rank")))


def copies(rows: DataFrame, plan: DataFrame, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``rows`` (``doc_id``, ``source``, ``preference``) with the plan's columns and ``copies``."""
    drawn = (F.col("certain") < most) & (F.col("target") > 0) & (_in_sample() | F.coalesce(F.col("closing_id") == F.col("doc_id"), F.lit(False)))
    return _with_source(rows, plan).withColumns(_due(seed, most)).withColumn("copies", F.col("certain") + drawn.cast("int"))


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """What the mix takes of every document, in words.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (the source's),
    ``taken`` (words of all copies) and ``copies`` (0 to ``most``). Null and
    empty texts have size 0. A null source is a source of its own. Rows that
    repeat an id and its length are drawn together. Other columns are ignored.
    """
    sized, plan = mixing_plan(docs, weights, most, seed)
    dealt = copies(sized, plan, most, seed)
    return dealt.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies."""
    _, plan = mixing_plan(docs, weights, most, seed)
    row = F.struct(*(docs[c] for c in docs.columns))
    keyed = docs.select("doc_id", "source", _preference(None).alias("preference"), row.alias("row"))
    repeated = copies(keyed, plan, most, seed).where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select("row.*")
