"""Put each row beside the next one in key order, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, values: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``next``, a struct of ``values`` of the row with the next smaller
    key; the smallest key gets the row with the largest.

    Keys are cut into ranges of about equal row counts, and each range is
    ordered by itself.  A key that bounds a range also goes to the range
    above as the row that follows its smallest one.  Rows with equal keys
    follow each other in the order of ``values``.  An only row follows itself.
    """
    if buckets is None:
        buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / buckets for i in range(1, buckets)]
    cuts, top = rows.agg(F.percentile_approx(key, shares, 20 * buckets), F.max(key)).first()
    if top is None:
        return rows.withColumn("next", F.struct(*values))
    cuts = F.lit(sorted(set(cuts)))
    below = F.size(F.filter(cuts, lambda c: c < F.col(key)))
    places = F.array(F.struct(below.alias("range"), F.lit(False).alias("guest")),
                     F.when(F.array_contains(cuts, F.col(key)),
                            F.struct((below + 1).alias("range"), F.lit(True).alias("guest"))),
                     F.when(F.col(key) == top, F.struct(F.lit(0).alias("range"), F.lit(True).alias("guest"))))
    placed = rows.withColumn("place", F.explode(F.array_compact(places)))
    down = Window.partitionBy("place.range").orderBy(
        "place.guest", F.col(key).desc(), *values)
    return (placed.withColumn("next", F.lead(F.struct(*values)).over(down))
            .where(~F.col("place.guest")).drop("place"))
