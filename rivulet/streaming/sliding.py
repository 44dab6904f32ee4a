"""Smoothed live traffic: ten-minute totals per domain that advance every
minute, streamed with the flagship's 10-second lateness.

A row falls in ten windows, and by the time it arrives some of them may have
closed while the others still take it.  Rows are therefore summed by their
minute and by the first window that still counts them.  These small parts are
all the stream keeps; a window's total is the sum of the parts it covers, so a
row is stored once and not ten times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.windows import shift, tumbling, tumbling_start
from rivulet.plans.access_log import ARRIVAL_ORDER, valid_rows, with_log_ctes
from rivulet.plans.traffic import DELAY_SECONDS
from rivulet.session import run_dir, use_utc
from rivulet.sinks.upsert import UpsertTable
from rivulet.sources.topic import read_topic_stream
from rivulet.streaming.exact_windows import ExactWindowStream

WINDOW_SECONDS, SLIDE_SECONDS = 600, 60

#: ``window_start`` is the start of the part's minute, ``first_end`` and
#: ``window_end`` the ends of the first and last window that count it.
PART = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("first_end", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("traffic", T.LongType()),
    T.StructField("rows", T.LongType()),
])
TOTAL = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("traffic", T.LongType()),
    T.StructField("rows", T.LongType()),
])


class SlidingTrafficStream(ExactWindowStream):
    """Traffic and rows per domain in sliding windows, upserted by window and
    domain.  The window is a multiple of the slide."""

    redelivered = True
    open_schema = PART

    def __init__(self, spark: SparkSession, root: str, window_seconds: int = WINDOW_SECONDS,
                 slide_seconds: int = SLIDE_SECONDS, delay_seconds: int = DELAY_SECONDS):
        super().__init__(spark, root, ["domain"], "event_ts", ARRIVAL_ORDER, window_seconds, delay_seconds)
        self.slide_seconds = slide_seconds
        self.totals = UpsertTable(spark, f"{self.root}/totals", ["window_start", "domain"], TOTAL)

    def window_of(self, event: Column) -> tuple[Column, Column]:
        start, _ = tumbling(event, self.slide_seconds)
        return start, shift(start, self.window_seconds)

    def rows(self, records: DataFrame) -> DataFrame:
        return valid_rows(records, dedupe=False, others=True)

    def partial(self, counted: DataFrame) -> DataFrame:
        own = shift(F.col("window_start"), self.slide_seconds)
        still_open = shift(tumbling_start(F.col("watermark"), self.slide_seconds), self.slide_seconds)
        return (counted.withColumn("first_end", F.greatest(own, still_open))
                .withColumn("rows", F.lit(1).cast("long")))

    def merge(self, partials: DataFrame) -> DataFrame:
        return (partials.groupBy("window_start", "window_end", "first_end", "domain")
                .agg(F.sum("traffic").alias("traffic"), F.sum("rows").alias("rows")))

    def finished(self, merged: DataFrame, before: Column, after: Column | None) -> DataFrame:
        ends = F.sequence("first_end", "window_end", F.make_interval(secs=F.lit(self.slide_seconds)))
        windows = merged.select(F.explode(ends).alias("end"), "domain", "traffic", "rows")
        windows = windows.where(before.isNull() | (F.col("end") > before))
        if after is not None:
            windows = windows.where(F.col("end") <= after)
        return (windows.groupBy(shift(F.col("end"), -self.window_seconds).alias("window_start"),
                                F.col("end").alias("window_end"), "domain")
                .agg(F.sum("traffic").alias("traffic"), F.sum("rows").alias("rows")))

    def emit(self, closed: DataFrame, late: DataFrame | None, batch_id: int) -> None:
        self.totals.upsert(closed, batch_id)


def domain_traffic_sliding_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic records in ``base_dir`` to their end, and return the
    totals of all windows."""
    use_utc(spark)
    job = SlidingTrafficStream(spark, root or run_dir(spark, "domain_traffic_sliding_stream"))
    job.run_available(read_topic_stream(spark, base_dir))
    return job.totals.current()


# Reference SQL (DuckDB).
DOMAIN_TRAFFIC_SLIDING_STREAM_SQL = with_log_ctes("""
, seen AS (
  SELECT *, max(event_ts) OVER (ORDER BY arrival_ts, topic, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM valid
), placed AS (
  SELECT *, to_timestamp((floor(epoch(event_ts) / 60) - k) * 60) AS window_start
  FROM seen, range(10) AS back(k)
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, domain,
       sum(traffic)::BIGINT AS traffic, count(*) AS rows
FROM placed WHERE watermark IS NULL OR window_start + INTERVAL 10 MINUTE > watermark
GROUP BY ALL
""")
