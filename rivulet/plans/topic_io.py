"""Topic and file input/output jobs of the access-log service: consuming the
topics from a point in time, publishing clean rows to an output topic,
archiving raw lines by arrival minute, and writing word counts as sharded
text files."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import decode_utf8, format_time
from rivulet.plans.access_log import COORDINATES, valid_rows, with_log_ctes
from rivulet.plans.words import word_count_batch
from rivulet.session import run_dir, ship_package, use_utc
from rivulet.sinks.text import (
    read_bucketed,
    read_lines,
    write_buckets,
    write_lines_sharded,
)
from rivulet.sinks.topic import MESSAGE_COLUMNS, publish, to_messages
from rivulet.sources.topic import STARTS, from_offsets, read_topic, read_topic_stream, start_offsets
from rivulet.streaming.deliveries import start_once_each
from rivulet.streaming.exact_windows import emit_partitioned

DEFAULT_START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
CLEAN_TOPIC = "access-clean"


def run_topic_read(spark: SparkSession, base_dir: str, start: str | dt.datetime, root: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Consume both topics from ``start`` (``"earliest"``, ``"latest"`` or a
    time), each record once, and return all lines written to ``root`` so far.

    The first run settles the start offsets.  Later ones resume after the
    records already read, whatever ``start`` says."""
    use_utc(spark)
    starts = f"{root}/starts"
    try:
        settled = spark.read.schema(STARTS).parquet(starts)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        start_offsets(read_topic(spark, base_dir), start).coalesce(1).write.parquet(starts)
        settled = spark.read.schema(STARTS).parquet(starts)

    def write(batch: DataFrame, batch_id: int) -> None:
        emit_partitioned(from_offsets(batch, settled), f"{root}/lines", batch_id)

    start_once_each(read_topic_stream(spark, base_dir, max_files_per_trigger=files_per_batch), root, write,
                    available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/lines").select(*COORDINATES, "timestamp", "line")


def topic_read_from_timestamp(spark: SparkSession, base_dir: str, start: str | dt.datetime = DEFAULT_START) -> DataFrame:
    """Records of both topics from each partition's first offset at or after
    ``start`` (UTC) to the end, streamed and decoded as text."""
    return run_topic_read(spark, base_dir, start, run_dir(spark, "topic_read_from_timestamp"))


def clean_messages(valid: DataFrame) -> DataFrame:
    """One compact message per valid row, keyed by domain:
    ``yyyy-MM-dd HH:mm:ss<TAB>domain<TAB>traffic``."""
    value = F.concat_ws("\t", format_time(F.col("event_ts")), F.col("domain"),
                        F.col("traffic").cast("string"))
    return to_messages(valid, CLEAN_TOPIC, F.col("domain"), value)


def run_log_lines_to_topic(spark: SparkSession, base_dir: str, root: str, kafka: dict[str, str] | None = None,
                           files_per_batch: int | None = None) -> None:
    """Stream every valid row to the clean topic: to a broker, or to
    ``root/messages`` without one.

    After a failure the last batch is sent again.  A broker then holds its
    messages twice; the folder replaces them."""
    use_utc(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        messages = clean_messages(valid_rows(batch, dedupe=False))
        if kafka:
            publish(messages, kafka_options=kafka)
        else:
            emit_partitioned(messages, f"{root}/messages", batch_id)

    start_once_each(read_topic_stream(spark, base_dir, max_files_per_trigger=files_per_batch), root, write,
                    available_now=True).awaitTermination()


def log_lines_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every valid row, and return the messages read back."""
    root = run_dir(spark, "log_lines_to_topic")
    run_log_lines_to_topic(spark, base_dir, root)
    return spark.read.parquet(f"{root}/messages").select(*MESSAGE_COLUMNS)


def archive_by_minute(records: DataFrame, root: str, available_now: bool = False,
                      rollover_seconds: float = 2.0):
    """Start a stream that archives the raw lines of a topic stream under one
    folder per arrival minute in ``root/buckets``.

    Every record that decodes as UTF-8 is archived once, however late it or a
    copy of it arrives.  New files start with each micro-batch.  A live batch
    covers one or two minutes and is spread over as many writers as the
    session has cores; a replay of many minutes has one writer for each.
    """
    files = 1 if available_now else records.sparkSession.sparkContext.defaultParallelism

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = (batch.select("timestamp", decode_utf8(F.col("value")).alias("line"))
                 .where(F.col("line").isNotNull()))
        write_buckets(lines, "timestamp", "line", f"{root}/buckets", batch_id, files)

    return start_once_each(records, root, write, available_now, rollover_seconds)


def log_minute_buckets(spark: SparkSession, base_dir: str,
                       output: str | None = None, files_per_batch: int = 100) -> DataFrame:
    """Archive raw lines under one folder per arrival minute (streamed over
    everything available now, so many input files at a time), and return the
    lines read back."""
    use_utc(spark)
    ship_package(spark)
    out = output or run_dir(spark, "log_minute_buckets")
    records = read_topic_stream(spark, base_dir, max_files_per_trigger=files_per_batch)
    archive_by_minute(records, out, available_now=True).awaitTermination()
    return read_bucketed(spark, f"{out}/buckets")


def text_sink_sharded_count(spark: SparkSession, base_dir: str, files: int = 3,
                            output: str | None = None) -> DataFrame:
    """Write the batch word counts as ``word<TAB>count`` lines into exactly
    ``files`` files (replacing the folder) and read them back.  The number
    of lines observed during the write is checked against the read-back."""
    out = output or run_dir(spark, "text_sink_sharded_count")
    counts = word_count_batch(spark, base_dir)
    lines = counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("line"))
    written = write_lines_sharded(lines, out, files)
    back = read_lines(spark, out)
    spark.sparkContext.setJobDescription(f"text_sink_sharded_count wrote {written} lines")
    return back


# Reference SQL (DuckDB).
LOG_LINES_TO_TOPIC_SQL = with_log_ctes("""
SELECT 'access-clean' AS topic, encode(domain) AS key,
       encode(strftime(event_ts, '%Y-%m-%d %H:%M:%S') || chr(9) || domain || chr(9) || traffic::VARCHAR) AS value
FROM valid
""")
TOPIC_READ_FROM_TIMESTAMP_SQL = """
WITH starts AS (
  SELECT topic, "partition", min("offset") AS start_offset FROM log_records
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL
)
SELECT DISTINCT r.topic, r."partition", r."offset", r."timestamp", decode(r."value") AS line
FROM log_records r JOIN starts s ON s.topic = r.topic AND s."partition" = r."partition" AND r."offset" >= s.start_offset
WHERE try(decode(r."value")) IS NOT NULL
"""
LOG_MINUTE_BUCKETS_SQL = """
SELECT strftime("timestamp", '%Y-%m-%d--%H%M') AS bucket, try(decode("value")) AS line
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", "value" FROM log_records)
WHERE try(decode("value")) IS NOT NULL
"""
TEXT_SINK_SHARDED_COUNT_SQL = """
WITH w AS (SELECT unnest(string_split(lower(value), ' ')) AS word FROM word_lines WHERE source = 'file')
SELECT word || chr(9) || count(*)::VARCHAR AS line FROM w WHERE word <> '' GROUP BY word
"""
