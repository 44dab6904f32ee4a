"""Traffic per domain per event-time minute: the flagship job and its
companions (late-row report, full-history backfill, document upserts).

The flagship counts a valid row unless it is *late*: its minute window ends
at or before the highest event time among valid rows that arrived earlier,
minus 10 seconds.  Each (window, domain) result carries ``time_ms``, the
event time of the counted row that arrived last in it, and is stored as a
document under the id ``time_ms-domain``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.lateness import mark_late, time_bucket
from rivulet.operators.windows import tumbling
from rivulet.plans.access_log import (
    ARRIVAL_ORDER,
    COORDINATES,
    load_records,
    valid_rows,
    with_log_ctes,
)
from rivulet.session import run_dir
from rivulet.sinks.documents import DocumentStore

WINDOW_SECONDS = 60
DELAY_SECONDS = 10

PER_MINUTE_COLUMNS = ["window_start", "window_end", "domain", "time_ms", "traffic"]


def with_minute(rows: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add the tumbling window (start and end) of ``event_ts``."""
    start, end = tumbling(F.col("event_ts"), seconds)
    return rows.withColumn("window_start", start).withColumn("window_end", end)


def mark_late_rows(records: DataFrame, window_seconds: int = WINDOW_SECONDS,
                   delay_seconds: int = DELAY_SECONDS,
                   bucket_seconds: float = 1.0) -> DataFrame:
    """Valid rows with their window, ``watermark`` and ``is_late``.

    Copies are dropped inside the same shuffle that groups rows by arrival
    bucket (copies share their arrival time).
    """
    rows = with_minute(valid_rows(records, dedupe=False), window_seconds)
    return mark_late(rows, "event_ts", ARRIVAL_ORDER, F.col("window_end"),
                     delay_seconds, time_bucket(F.col("arrival_ts"), bucket_seconds),
                     dedupe_keys=COORDINATES, rank_col="arrival_rank", materialize=True)


def aggregate_minutes(counted: DataFrame) -> DataFrame:
    """Sum traffic per window and domain; label with the last arrival.

    The arrival rank is one ``long``, so the aggregation stays hash-based
    (ordering by a struct of the arrival key would force a sort-based one).
    """
    last_arrival = F.max_by(F.unix_millis("event_ts"), F.col("arrival_rank"))
    return (counted.groupBy("window_start", "window_end", "domain")
            .agg(last_arrival.alias("time_ms"), F.sum("traffic").alias("traffic"))
            .select(*PER_MINUTE_COLUMNS))


def domain_traffic_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship, batch form: counted traffic per domain per minute."""
    marked = mark_late_rows(load_records(spark, base_dir))
    return aggregate_minutes(marked.where(~F.col("is_late")))


def late_rows_observed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Observation]:
    """Late rows, and an observation whose ``dropped_rows`` metric counts
    them once the rows have been computed."""
    marked = mark_late_rows(load_records(spark, base_dir))
    late = marked.where(F.col("is_late")).select(
        *COORDINATES, "event_ts", "domain", "traffic", "window_start", "watermark")
    observation = Observation("late_log_rows")
    return late.observe(observation, F.count(F.lit(1)).alias("dropped_rows")), observation


def late_log_rows_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows the flagship does not count, with the watermark that
    excluded them; their number is reported as the ``late_log_rows``
    observed metric of the query that computes them."""
    return late_rows_observed(spark, base_dir)[0]


def minute_totals(records: DataFrame) -> DataFrame:
    """Traffic and row count per domain and minute over all valid rows,
    however late they arrived."""
    rows = with_minute(valid_rows(records))
    return (rows.groupBy("window_start", "domain")
            .agg(F.sum("traffic").alias("traffic"), F.count("*").alias("rows")))


BACKFILL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("traffic", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("event_date", T.DateType()),
])


def write_backfill(totals: DataFrame, path: str) -> None:
    """Write minute totals partitioned by event date; a rerun replaces only
    the dates it recomputes."""
    (totals.withColumn("event_date", F.to_date("window_start"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date")
     .parquet(path))


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """The date-partitioned minute totals written by the backfill."""
    return (spark.read.schema(BACKFILL_SCHEMA).parquet(path)
            .select("event_date", "window_start", "domain", "traffic", "rows"))


def domain_traffic_backfill(spark: SparkSession, base_dir: str,
                            path: str | None = None) -> DataFrame:
    """Recompute minute totals from the full history into a date-partitioned
    table and return the table."""
    target = path or run_dir(spark, "domain_traffic_backfill")
    write_backfill(minute_totals(load_records(spark, base_dir)), target)
    return read_backfill(spark, target)


def to_documents(per_minute: DataFrame) -> DataFrame:
    """``doc_id = time_ms-domain`` and a JSON body ``{time, domain, traffic}``
    where ``time`` is a decimal string."""
    body = F.to_json(F.struct(F.col("time_ms").cast("string").alias("time"),
                              F.col("domain").alias("domain"),
                              F.col("traffic").alias("traffic")))
    doc_id = F.concat(F.col("time_ms").cast("string"), F.lit("-"), F.col("domain"))
    return per_minute.select(doc_id.alias("doc_id"), body.alias("body"))


def domain_traffic_documents(spark: SparkSession, base_dir: str,
                             path: str | None = None) -> DataFrame:
    """Upsert the flagship results into the document store; return its state."""
    store = DocumentStore(spark, path or run_dir(spark, "domain_traffic_documents"))
    store.upsert(to_documents(domain_traffic_per_minute(spark, base_dir)), batch_id=0)
    return store.current()


# Reference SQL (DuckDB).
MARKED_ROWS_SQL = """
, marked AS (
  SELECT *, to_timestamp(floor(epoch(event_ts) / 60) * 60) AS window_start,
         max(event_ts) OVER (ORDER BY arrival_ts, topic, "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM valid
), flagged AS (
  SELECT *, window_start + INTERVAL 60 SECOND AS window_end,
         high - INTERVAL 10 SECOND AS watermark,
         coalesce(window_start + INTERVAL 60 SECOND <= high - INTERVAL 10 SECOND, false) AS is_late
  FROM marked
)"""
DOMAIN_TRAFFIC_PER_MINUTE_SQL = with_log_ctes(MARKED_ROWS_SQL + """
SELECT window_start, window_end, domain,
       arg_max(epoch_ms(event_ts), (arrival_ts, topic, "partition", "offset")) AS time_ms,
       sum(traffic)::BIGINT AS traffic
FROM flagged WHERE NOT is_late GROUP BY window_start, window_end, domain
""")
LATE_LOG_ROWS_DROPPED_SQL = with_log_ctes(MARKED_ROWS_SQL + """
SELECT topic, "partition", "offset", event_ts, domain, traffic, window_start, watermark
FROM flagged WHERE is_late
""")
DOMAIN_TRAFFIC_BACKFILL_SQL = with_log_ctes("""
, m AS (SELECT *, to_timestamp(floor(epoch(event_ts) / 60) * 60) AS window_start FROM valid)
SELECT CAST(window_start AS DATE) AS event_date, window_start, domain,
       sum(traffic)::BIGINT AS traffic, count(*) AS rows
FROM m GROUP BY ALL
""")
DOMAIN_TRAFFIC_DOCUMENTS_SQL = with_log_ctes(MARKED_ROWS_SQL + """
, agg AS (
  SELECT domain,
         arg_max(epoch_ms(event_ts), (arrival_ts, topic, "partition", "offset")) AS time_ms,
         sum(traffic)::BIGINT AS traffic
  FROM flagged WHERE NOT is_late GROUP BY window_start, domain
)
SELECT time_ms::VARCHAR || '-' || domain AS doc_id,
       json_object('time', time_ms::VARCHAR, 'domain', domain, 'traffic', traffic)::VARCHAR AS body
FROM agg
""")
