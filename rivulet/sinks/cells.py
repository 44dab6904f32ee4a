"""Turning rows into wide-column cells, and writing cells to a cell table.

A cell table stored as Parquet keeps every version; readers take the newest
(``rivulet.sources.cells``).  A client for a live wide-column store can take
the same cell rows per partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def to_cells(rows: DataFrame, row_key: Column, family: str, values: Mapping[str, Column],
             version: Column, tie_breaker: Column | None = None) -> DataFrame:
    """One cell per (row, qualifier) with the value's UTF-8 bytes.

    Cells with the same row key, qualifier and version keep the value of the
    row with the highest ``tie_breaker``.
    """
    stacked = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.cast("string").alias("text"))
                        for q, v in values.items()])
    cells = rows.select(row_key.alias("row_key"), version.alias("version"),
                        (tie_breaker if tie_breaker is not None else F.lit(0)).alias("_tie"),
                        F.explode(stacked).alias("c"))
    cells = cells.select("row_key", "version", "_tie", "c.qualifier",
                         F.encode("c.text", "UTF-8").alias("value"))
    newest = (cells.groupBy("row_key", "qualifier", "version")
              .agg(F.max_by("value", "_tie").alias("value")))
    return newest.select("row_key", F.lit(family).alias("family"), "qualifier", "value", "version")


def write_cells(cells: DataFrame, path: str) -> None:
    """Append cells to a Parquet cell table (every version is kept)."""
    cells.select(*CELL_COLUMNS).write.mode("append").parquet(path)
