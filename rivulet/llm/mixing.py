"""Mix sources of a corpus so that their sizes meet target weights.

Each row gets a hash from its key.  A source that must shrink keeps the rows
below a hash threshold; one that must grow repeats all rows a whole number of
times and those below the threshold once more.  Thresholds come from
histograms of size by source and hash bucket: the bucket in which the budget
runs out is cut into finer buckets, and only that bucket, until the threshold
is exact enough.  No rows are sorted, and a source of any size costs a few
thousand histogram cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import saved

#: Each refinement cuts a bucket into 2^LEVEL_BITS finer ones.
LEVEL_BITS = 10
LEVELS = 3
HASH_BITS = LEVEL_BITS * LEVELS


def row_hash(*keys: Column) -> Column:
    """Hash of a row's key between 0 and 2^HASH_BITS - 1.  Rows with equal
    keys share it, so they are taken or left together."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - HASH_BITS)


def targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3),
            share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Target size of every source.

    ``sizes`` has columns ``source`` and ``size``.  Sources in code-point
    order, null last, weigh ``weights`` in turn and share ``share`` of the
    total size.  A target stops at ``max_repeats`` times its source's size;
    what it leaves is shared among the others by weight.

    Returns ``source, source_size, target``, one row for each source.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("cap_by_weight", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
        .withColumn("weight", F.get(turn, (F.row_number().over(ranked) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("cap_by_weight", F.col("cap") / F.col("weight"))
    )
    # A unit of weight is worth what is left after the sources that reach
    # their cap; taking sources by cap per weight, that worth rises until
    # the first source stays below its cap and falls afterwards.
    worth = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (
        sources.withColumn("worth", worth)
        .withColumn("worth", F.max("worth").over(everything))
        .select("source", "source_size",
                F.least("cap", F.greatest(F.col("worth"), F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def thresholds(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """Whole copies and hash threshold that bring each source to its target.

    ``sizes`` has ``source, size, hash`` (see ``row_hash``); ``goals`` is the
    result of ``targets``.  Returns the columns of ``goals`` with ``whole``
    (copies of every row) and ``cut`` (rows with a smaller hash get one more).
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = saved(goals.withColumn("whole", F.floor(ratio).cast("long"))
                  .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "goals")
    found = start.select(F.col("source").alias("of"), F.col("rest"), F.lit(0).cast("long").alias("cut"))
    for level in range(1, LEVELS + 1):
        width = HASH_BITS - level * LEVEL_BITS
        bucket = F.shiftright("hash", width)
        histogram = (
            sizes.where("size > 0")
            .join(found, F.col("source").eqNullSafe(F.col("of"))
                  & (F.shiftright("hash", width + LEVEL_BITS) == F.shiftright("cut", width + LEVEL_BITS)))
            .groupBy("of", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("held"))
        )
        upward = Window.partitionBy("of").orderBy("bucket")
        filled = histogram.withColumn("filled", F.sum("held").over(upward))
        # The boundary bucket is the first that the rest of the budget can't fill.
        boundary = (filled.where(F.col("filled") > F.col("rest"))
                    .groupBy("of").agg(F.min_by(F.struct("bucket", "held", "filled", "rest"), "bucket").alias("b")))
        left = F.col("b.rest") - F.col("b.filled") + F.col("b.held")
        at = F.shiftleft(F.col("b.bucket"), width)
        if level == LEVELS:  # take the last bucket if that comes nearer
            at += F.when(left * 2 > F.col("b.held"), 1).otherwise(0)
        found = boundary.select("of", left.alias("rest"), at.alias("cut"))
    cuts = found.select("of", "cut")
    return (start.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut")))


def mix(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
        weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
        max_repeats: int = 3) -> DataFrame:
    """Say how often the mix takes each row of ``docs``.

    ``size`` is a row's size, such as its number of words; null counts as 0.
    Returns one row for each input row: ``doc`` (a struct of its columns,
    so no name can clash), ``size, source_size, target`` (of its source) and
    ``copies``, from 0 to ``max_repeats``.  Rows with equal keys get equal
    copies, a null source is a source of its own, and an empty table gives
    an empty result.  Reruns agree, as only hashes of keys decide.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).cast("string").alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       row_hash(F.col(key)).alias("hash"))
    sizes = saved(rows.select("source", "size", "hash"), "sizes")
    cuts = saved(thresholds(sizes, targets(sizes, weights, share, max_repeats)), "thresholds")
    cuts = cuts.withColumnRenamed("source", "of")
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .select("doc", "size", "source_size", "target",
                    (F.col("whole") + (F.col("hash") < F.col("cut")).cast("long")).alias("copies")))
