"""Exact per-row event-time lateness over an arrival order.

A row is late when its window end is at or before the highest event time of
all rows that arrived before it, minus a delay.  Unlike a micro-batch
watermark this does not depend on how the input is cut into batches, so the
batch result of a job and its streaming result agree.

The highest earlier event time is a prefix maximum over a global order.  A
window function without ``partitionBy`` would move every row into one task,
so the prefix is computed in two levels instead:

1. rows are cut into *buckets*: contiguous pieces of the order.  By default
   these are sampled ranges of the exact order key (``range_buckets``), so
   even a burst of rows sharing one arrival second is split; a coarse
   monotone function of the order (``time_bucket``, ``number_bucket``) can
   be used instead when no group can be hot;
2. per bucket, the maximum event time and the row count are aggregated, and
   a running maximum and running count over the few bucket rows give what
   came before each bucket;
3. within each bucket, a windowed running maximum over the exact order gives
   the rest (and a row number, for an exact global rank).

Copies of a record share its place in the order, so they fall into one
bucket and are dropped without an extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import shared_dir
from rivulet.operators.windows import shift

BUCKET = "_arrival_bucket"


def time_bucket(ts: Column, seconds: float = 1.0) -> Column:
    """Arrival bucket of a timestamp: its index of ``seconds``-long slices."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds * 1_000_000)))


def number_bucket(seq: Column, width: int = 65536) -> Column:
    """Arrival bucket of a sequence number: its index of ``width``-wide ranges."""
    return F.floor(seq / F.lit(width))


def range_buckets(df: DataFrame, order_cols: Sequence[str], dedupe: bool = False,
                  ranges: int | None = None, keep: str = "checkpoint") -> DataFrame:
    """Cut the rows into contiguous, similar-sized ranges of ``order_cols``
    and number the ranges in order (column ``BUCKET``), materialised.

    Range boundaries come from a sample of the full order key, so rows that
    tie on the leading columns (a burst in one arrival second) are still
    split by the later ones, and no range holds a hot share of the data.
    Without ``ranges`` adaptive execution sizes them (it merges only
    neighbouring ranges, so the numbering stays in order).  Exact copies
    share their order key and hence their range, so ``dedupe`` drops them
    without a further shuffle.

    The numbering comes from the physical partition, so it is fixed before
    use: ``keep="checkpoint"`` writes the rows to the session's checkpoint
    folder (cutting the lineage), ``keep="cache"`` caches and counts them for
    short-lived use such as one micro-batch (the caller unpersists).
    """
    spark = df.sparkSession
    ranged = (df.repartitionByRange(ranges, *order_cols) if ranges
              else df.repartitionByRange(*order_cols))
    if dedupe:
        ranged = ranged.distinct()
    ranged = ranged.withColumn(BUCKET, F.spark_partition_id().cast("long"))
    if keep == "cache":
        ranged = ranged.cache()
        ranged.count()
        return ranged
    shared_dir(spark)
    return ranged.checkpoint(eager=True)


def with_earlier_high(df: DataFrame, event_col: str, order_cols: Sequence[str],
                      bucket: Column | None = None, out_col: str = "earlier_high",
                      dedupe_keys: Sequence[str] | None = None,
                      num_partitions: int | None = None,
                      rank_col: str | None = None,
                      materialize: bool = False) -> DataFrame:
    """Add ``out_col``: the highest ``event_col`` among rows strictly
    earlier in ``order_cols`` order (null for the first row).

    ``bucket`` must be non-decreasing along ``order_cols``; without it (and
    without ``materialize``) the input must already carry range numbers from
    ``range_buckets``, copies already dropped.  With ``dedupe_keys``, copies
    (rows equal on those keys, and therefore equal in every column) are
    dropped by a hash-based ``distinct`` inside the bucket partitioning.

    ``rank_col`` adds each row's exact 0-based position in the global
    order (earlier buckets' row counts plus the row number in its bucket), a
    single ``long`` that later aggregations can order by.

    With ``materialize`` (batch jobs) ``bucket`` is not used: the rows are
    cut into sampled ranges of the exact order (see ``range_buckets``) and
    checkpointed to the session's checkpoint folder, so no bucket can be
    hot and the per-bucket summary and the per-row pass read the rows back
    instead of recomputing the input twice.  Micro-batches pass rows
    already cut by ``range_buckets(..., keep="cache")``.
    """
    ranged = materialize or bucket is None
    if materialize:
        staged = range_buckets(df, order_cols, dedupe=bool(dedupe_keys),
                               ranges=num_partitions)
    elif bucket is None:
        staged = df
    else:
        staged = df.withColumn(BUCKET, bucket)
        staged = (staged.repartition(num_partitions, BUCKET) if num_partitions
                  else staged.repartition(BUCKET))
        if dedupe_keys:
            staged = staged.distinct()

    per_bucket = staged.groupBy(BUCKET).agg(F.max(event_col).alias("_bucket_high"),
                                            F.count(F.lit(1)).alias("_bucket_rows"))
    # One row per bucket: global running aggregates over a small table.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        BUCKET, F.max("_bucket_high").over(before).alias("_before_bucket"),
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_rows_before"))

    if ranged:
        # Range-partition the range numbers: each task gets a run of whole
        # ranges of similar total size, and the window needs no other shuffle.
        staged = staged.repartitionByRange(BUCKET)
    ordered = Window.partitionBy(BUCKET).orderBy(*order_cols)
    within = ordered.rowsBetween(Window.unboundedPreceding, -1)
    marked = staged.withColumn("_within_bucket", F.max(event_col).over(within))
    if rank_col:
        marked = marked.withColumn("_row_in_bucket", F.row_number().over(ordered) - 1)
    joined = (marked.join(prefix, BUCKET, "left")
              .withColumn(out_col, F.greatest("_before_bucket", "_within_bucket")))
    if rank_col:
        joined = joined.withColumn(rank_col, F.col("_rows_before") + F.col("_row_in_bucket"))
    return joined.drop(BUCKET, "_before_bucket", "_within_bucket", "_rows_before",
                       "_row_in_bucket")


def mark_late(df: DataFrame, event_col: str, order_cols: Sequence[str],
              window_end: Column, delay_seconds: int, bucket: Column | None = None,
              dedupe_keys: Sequence[str] | None = None,
              watermark_col: str = "watermark", rank_col: str | None = None,
              materialize: bool = False) -> DataFrame:
    """Add ``watermark_col`` (highest earlier event time minus the delay) and
    ``is_late`` (window end at or before that watermark); optionally the
    global arrival rank (see ``with_earlier_high``)."""
    marked = with_earlier_high(df, event_col, order_cols, bucket,
                               out_col="_earlier_high", dedupe_keys=dedupe_keys,
                               rank_col=rank_col, materialize=materialize)
    watermark = shift(F.col("_earlier_high"), -delay_seconds)
    return (marked.withColumn(watermark_col, watermark)
            .withColumn("is_late", F.coalesce(window_end <= F.col(watermark_col), F.lit(False)))
            .drop("_earlier_high"))
