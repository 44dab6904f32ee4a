"""Wide-column tables kept as cell rows ``(row_key, family, qualifier,
value, version)``: scanning one family into one row per row key.

The newest version of each cell wins.  The scan is a single hash
aggregation on ``row_key`` with one ``max_by`` per wanted qualifier (no
pivot, no self-join); values are decoded from UTF-8.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_cells(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One row per row key having a cell of ``family``; one string column per
    qualifier, null when the cell is absent.  Bytes that aren't UTF-8 become
    replacement characters."""
    wanted = cells.where(F.col("family") == family)
    latest = [
        F.max_by(F.col("value"), F.when(F.col("qualifier") == q, F.col("version"))).alias(q)
        for q in qualifiers
    ]
    rows = wanted.groupBy("row_key").agg(*latest)
    return rows.select("row_key", *[F.make_valid_utf8(F.col(q).cast("string")).alias(q) for q in qualifiers])
