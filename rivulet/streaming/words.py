"""Word counts over the socket feed as a stream, in 5-second
processing-time windows.

Processing time is each line's arrival time.  A window closes when arrival
time has passed its end, and is emitted exactly once; when the input ends,
``run_available`` emits the last windows too (Spark's append mode would
keep them open, waiting for later input).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.plans.words import socket_tokens
from rivulet.session import run_dir, use_utc
from rivulet.streaming.exact_windows import ExactWindowStream, emit_partitioned
from rivulet.tables import stream_table

OPEN = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])
COUNT_COLUMNS = ["window_start", "window_end", "word", "count"]


class WindowedWordCount(ExactWindowStream):
    """Tumbling processing-time word counts; nothing is late, since arrival
    time only moves forward (delay 0 closes a window as soon as arrival time
    reaches its end)."""

    open_schema = OPEN

    def __init__(self, spark: SparkSession, root: str, window_seconds: int = 5):
        super().__init__(spark, root, ["word"], "arrival_ts", ["line_id", "position"],
                         window_seconds, 0)

    def rows(self, lines: DataFrame) -> DataFrame:
        socket = lines.where(F.col("source") == "socket")
        return socket_tokens(socket, lower=False).withColumnRenamed("token", "word")

    def partial(self, counted: DataFrame) -> DataFrame:
        return (counted.groupBy("window_start", "window_end", "word")
                .agg(F.count("*").alias("count")))

    def merge(self, partials: DataFrame) -> DataFrame:
        return (partials.groupBy("window_start", "window_end", "word")
                .agg(F.sum("count").alias("count")))

    def emit(self, closed: DataFrame, late: DataFrame | None, batch_id: int) -> None:
        emit_partitioned(closed.select(*COUNT_COLUMNS), f"{self.root}/counts", batch_id)

    def counts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/counts").select(*COUNT_COLUMNS)


def run_word_count_tumbling(spark: SparkSession, base_dir: str, root: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Stream the socket feed to its end; return the counts of all windows."""
    use_utc(spark)
    job = WindowedWordCount(spark, root or run_dir(spark, "word_count_tumbling"))
    job.run_available(stream_table(spark, base_dir, "word_lines", max_files))
    return job.counts()
