"""Keyed integer readings: per-key running sums and pair means, global
window sums and counts, and even/odd routing.

One key holds a large share of the readings, so per-key order-dependent
results use the bucketed prefix operator instead of a window over the whole
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import div_toward_zero
from rivulet.operators.prefix import keyed_running_count, keyed_running_total
from rivulet.operators.relational import select_route, tag_routes
from rivulet.operators.windows import tumbling
from rivulet.session import use_utc
from rivulet.tables import read_table

SEQ_BUCKET = 65536


def load_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings table of ``base_dir`` (UTC session)."""
    use_utc(spark)
    return read_table(spark, base_dir, "keyed_readings")


def seq_bucket(width: int = SEQ_BUCKET):
    """Bucket of the arrival sequence used by the running totals."""
    return F.floor(F.col("seq") / width)


def keyed_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every non-null reading, the 64-bit sum of its key so far."""
    readings = load_readings(spark, base_dir).where(F.col("value").isNotNull())
    summed = keyed_running_total(readings, ["key"], ["seq"], F.col("value"),
                                 seq_bucket(), "running_sum")
    return summed.select("seq", "key", "running_sum")


def keyed_count_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the integer mean of each consecutive pair of readings.

    Each reading gets its 1-based index within its key; readings 2k-1 and 2k
    form pair k, aggregated as a two-row group (a trailing unpaired reading
    forms a one-row group and gives no output).
    """
    readings = load_readings(spark, base_dir).where(F.col("value").isNotNull())
    indexed = keyed_running_count(readings, ["key"], ["seq"], seq_bucket(), "idx")
    pairs = (indexed.groupBy("key", F.floor((F.col("idx") - 1) / 2).alias("pair"))
             .agg(F.count("*").alias("n"), F.max("seq").alias("seq"),
                  F.sum(F.col("value").cast("bigint")).alias("total")))
    return (pairs.where(F.col("n") == 2)
            .select("key", "seq", div_toward_zero(F.col("total"), 2).alias("mean")))


def _windows(readings: DataFrame, seconds: int) -> DataFrame:
    start, end = tumbling(F.col("arrival_ts"), seconds)
    return readings.withColumn("window_start", start).withColumn("window_end", end)


def reading_window_sum(spark: SparkSession, base_dir: str, seconds: int = 5) -> DataFrame:
    """Global sum of readings per processing-time window (null when every
    value in the window is null)."""
    readings = _windows(load_readings(spark, base_dir), seconds)
    return (readings.groupBy("window_start", "window_end")
            .agg(F.sum(F.col("value").cast("bigint")).alias("total")))


def reading_window_counts(spark: SparkSession, base_dir: str, seconds: int = 5) -> DataFrame:
    """Bounds and row count of every processing-time window."""
    readings = _windows(load_readings(spark, base_dir), seconds)
    return readings.groupBy("window_start", "window_end").agg(F.count("*").alias("rows"))


def route_readings(readings: DataFrame) -> DataFrame:
    """Tag readings ``even`` or ``odd``; null values get no tag."""
    return tag_routes(readings, {"even": F.col("value") % 2 == 0,
                                 "odd": F.col("value") % 2 != 0})


def reading_even_odd_split(spark: SparkSession, base_dir: str,
                           branch: str = "even") -> DataFrame:
    """The readings of one branch; the other branch is
    ``select_route(route_readings(...), other)``."""
    tagged = route_readings(load_readings(spark, base_dir))
    return select_route(tagged, branch).select("seq", "key", "value")


# Reference SQL (DuckDB).
KEYED_RUNNING_SUM_SQL = """
SELECT seq, key, sum(value::BIGINT) OVER (PARTITION BY key ORDER BY seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_sum
FROM keyed_readings WHERE value IS NOT NULL
"""
KEYED_COUNT_AVERAGE_SQL = """
WITH i AS (
  SELECT key, seq, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS idx
  FROM keyed_readings WHERE value IS NOT NULL
), p AS (
  SELECT key, (idx - 1) // 2 AS pair, count(*) AS n, max(seq) AS seq, sum(value::BIGINT) AS total
  FROM i GROUP BY ALL
)
SELECT key, seq, trunc(total / 2)::BIGINT AS mean FROM p WHERE n = 2
"""
_W5 = """
WITH w AS (SELECT *, to_timestamp(floor(epoch(arrival_ts) / 5) * 5) AS window_start FROM keyed_readings)
"""
READING_WINDOW_SUM_SQL = _W5 + """
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, sum(value::BIGINT)::BIGINT AS total
FROM w GROUP BY window_start
"""
READING_WINDOW_COUNTS_SQL = _W5 + """
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS rows
FROM w GROUP BY window_start
"""
READING_EVEN_ODD_SPLIT_SQL = """
SELECT seq, key, value FROM keyed_readings WHERE value IS NOT NULL AND value % 2 = 0
"""
