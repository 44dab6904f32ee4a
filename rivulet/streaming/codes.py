"""Device code events as a stream: per code and 3-second event-time window,
row count and first and last event time, with rows later than 10 seconds
dropped by the exact per-row rule (see ``ExactWindowStream``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.plans.codes import DELAY_SECONDS, WINDOW_SECONDS, parse_codes
from rivulet.streaming.exact_windows import ExactWindowStream, emit_partitioned

OPEN = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("code", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("first_ts", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType()),
])
SUMMARY_COLUMNS = ["code", "window_start", "window_end", "rows", "first_ts", "last_ts"]


class CodeWindowStream(ExactWindowStream):
    open_schema = OPEN

    def __init__(self, spark: SparkSession, root: str, window_seconds: int = WINDOW_SECONDS,
                 delay_seconds: int = DELAY_SECONDS):
        super().__init__(spark, root, ["code"], "event_ts", ["seq"], window_seconds, delay_seconds)

    def rows(self, lines: DataFrame) -> DataFrame:
        return parse_codes(lines).where("event_ts IS NOT NULL")

    def partial(self, counted: DataFrame) -> DataFrame:
        return (counted.groupBy("window_start", "window_end", "code")
                .agg(F.count("*").alias("rows"), F.min("event_ts").alias("first_ts"),
                     F.max("event_ts").alias("last_ts")))

    def merge(self, partials: DataFrame) -> DataFrame:
        return (partials.groupBy("window_start", "window_end", "code")
                .agg(F.sum("rows").alias("rows"), F.min("first_ts").alias("first_ts"),
                     F.max("last_ts").alias("last_ts")))

    def emit(self, closed: DataFrame, late: DataFrame | None, batch_id: int) -> None:
        emit_partitioned(closed.select(*SUMMARY_COLUMNS), f"{self.root}/summary", batch_id)
        if late is not None:
            late_rows = late.select("seq", "code", "time_ms", "window_start",
                                    F.unix_millis("watermark").alias("watermark_ms"))
            emit_partitioned(late_rows, f"{self.root}/late", batch_id)

    def summary(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/summary").select(*SUMMARY_COLUMNS)

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/late").select(
            "seq", "code", "time_ms", "window_start", "watermark_ms")
