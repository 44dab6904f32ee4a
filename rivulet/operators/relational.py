"""Relational building blocks: ranking within groups, latest row per key,
size-checked broadcast, routing and union."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on rows of a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str | None = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``.

    ``row_number() <= n`` plans as a window group limit, which Spark also
    applies before the shuffle, so a huge group sends at most ``n`` rows
    per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str,
                   columns: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the highest ``version``.

    A single hash aggregate with map-side partial aggregation, so a hot key
    costs one partial row per task.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(version))
    return (df.groupBy(*keys).agg(latest.alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns]))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    The count runs on the small side only.  Above the bound the side is left
    to a shuffle join, where adaptive execution splits skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def tag_routes(df: DataFrame, routes: dict[str, Column], col: str = "routes") -> DataFrame:
    """Tag each row with the names of every route whose condition holds."""
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in routes.items()]))
    return df.withColumn(col, tags)


def select_route(tagged: DataFrame, name: str, col: str = "routes") -> DataFrame:
    """The rows tagged with route ``name``."""
    return tagged.where(F.array_contains(col, name)).drop(col)


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge frames of one schema by column name, keeping duplicates."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def keep_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    A plain ``where`` on a column computed by an expensive projection (such
    as decoding and splitting a line) is pushed below that projection by the
    optimizer, which inlines the expensive expression into the filter once
    per reference.  Keeping rows through a generator instead evaluates the
    projection once per row: rows that fail produce an empty array.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(kept.otherwise(F.array())))
