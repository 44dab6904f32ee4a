"""The flagship stream: topic records -> valid rows -> traffic per domain
per event-time minute -> keyed document upserts.

Built on ``ExactWindowStream``: a valid row is late when its minute window
ends at or before the highest event time among valid rows that arrived
earlier, minus 10 seconds, whatever the batch cuts.  Redelivered copies of a
record are counted once.  Each closed (window, domain) result is appended to
the results table and upserted into the document store under the id
``time_ms-domain``; late rows are kept in their own table with the watermark
that excluded them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.plans.access_log import ARRIVAL_ORDER, valid_rows, with_log_ctes
from rivulet.plans.traffic import (
    DELAY_SECONDS,
    MARKED_ROWS_SQL,
    PER_MINUTE_COLUMNS,
    WINDOW_SECONDS,
    to_documents,
)
from rivulet.sinks.documents import DocumentStore
from rivulet.streaming.exact_windows import ExactWindowStream, emit_partitioned

ARRIVAL_KEY = T.StructType([
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
OPEN = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("traffic", T.LongType()),
    T.StructField("last_key", ARRIVAL_KEY),
    T.StructField("time_ms", T.LongType()),
])
LATE_COLUMNS = ["topic", "partition", "offset", "event_ts", "domain", "traffic",
                "window_start", "watermark"]
#: Batch id of the corrected documents: the last, so they win over streamed ones.
CORRECTIONS = 2 ** 62
CORRECTION_COLUMNS = ["doc_id", "window_start", "domain", "late_rows", "streamed_traffic", "traffic"]


class DomainTrafficStream(ExactWindowStream):
    """Per-minute domain traffic over a stream of topic records.

    ``root`` holds the checkpoint, the state, the results and late-row
    tables and (unless another store is given) the document store.
    """

    redelivered = True
    open_schema = OPEN

    def __init__(self, spark: SparkSession, root: str, window_seconds: int = WINDOW_SECONDS,
                 delay_seconds: int = DELAY_SECONDS, store: DocumentStore | None = None):
        super().__init__(spark, root, ["domain"], "event_ts", ARRIVAL_ORDER,
                         window_seconds, delay_seconds)
        self.store = store or DocumentStore(spark, f"{self.root}/documents")

    @property
    def results_path(self) -> str:
        return f"{self.root}/results"

    @property
    def late_path(self) -> str:
        return f"{self.root}/late"

    def rows(self, records: DataFrame) -> DataFrame:
        return valid_rows(records, dedupe=False, others=True)

    def partial(self, counted: DataFrame) -> DataFrame:
        return counted.select("window_start", "window_end", "domain", "traffic",
                              F.struct(*ARRIVAL_ORDER).alias("last_key"),
                              F.unix_millis("event_ts").alias("time_ms"))

    def merge(self, partials: DataFrame) -> DataFrame:
        return (partials.groupBy("window_start", "window_end", "domain")
                .agg(F.sum("traffic").alias("traffic"), F.max("last_key").alias("last_key"),
                     F.max_by("time_ms", "last_key").alias("time_ms")))

    def emit(self, closed: DataFrame, late: DataFrame | None, batch_id: int) -> None:
        results = closed.select(*PER_MINUTE_COLUMNS)
        emit_partitioned(results, self.results_path, batch_id)
        self.store.upsert(to_documents(results), batch_id)
        if late is not None:
            emit_partitioned(late.select(*LATE_COLUMNS, "arrival_ts"), self.late_path, batch_id)

    def results(self) -> DataFrame:
        """Every emitted (window, domain) result."""
        return self.spark.read.parquet(self.results_path).select(*PER_MINUTE_COLUMNS)

    def late_rows(self) -> DataFrame:
        """Every valid row that was not counted, with its watermark."""
        return self.spark.read.parquet(self.late_path).select(*LATE_COLUMNS)

    def corrections(self) -> DataFrame:
        """One row for each window and domain with late rows: the document to
        change, and its traffic with those rows.

        A window that was never emitted gets a new document, named after the
        late row that arrived last.
        """
        late = self.spark.read.parquet(self.late_path)
        arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
        missed = (late.groupBy("window_start", "domain")
                  .agg(F.count("*").alias("late_rows"), F.sum("traffic").alias("late_traffic"),
                       F.max_by(F.unix_millis("event_ts"), arrival).alias("late_ms")))
        streamed = self.results().select(
            "window_start", "domain", "time_ms", F.col("traffic").alias("streamed_traffic"))
        name = F.concat(F.coalesce("time_ms", "late_ms").cast("string"), F.lit("-"), F.col("domain"))
        total = F.coalesce("streamed_traffic", F.lit(0)) + F.col("late_traffic")
        return (missed.join(streamed, ["window_start", "domain"], "left")
                .withColumn("time_ms", F.coalesce("time_ms", "late_ms"))
                .select(name.alias("doc_id"), "window_start", "domain", "late_rows", "streamed_traffic",
                        total.cast("long").alias("traffic"), "time_ms"))

    def correct(self) -> DataFrame:
        """Upsert every corrected document, and return the corrections.

        They are worked out anew from the results and all late rows and replace
        the earlier ones, so a rerun changes nothing; after the stream has
        gone on, a rerun brings them up to date."""
        corrections = self.corrections()
        self.store.upsert(to_documents(corrections), CORRECTIONS)
        return corrections.select(*CORRECTION_COLUMNS)


def domain_traffic_per_minute_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic records in ``base_dir`` through the flagship job to
    their end, and return the traffic per domain and minute."""
    from rivulet.session import run_dir, use_utc
    from rivulet.sources.topic import read_topic_stream

    use_utc(spark)
    job = DomainTrafficStream(spark, root or run_dir(spark, "domain_traffic_per_minute"))
    job.run_available(read_topic_stream(spark, base_dir))
    return job.results()


def domain_traffic_documents_stream(spark: SparkSession, base_dir: str,
                                    root: str | None = None) -> DataFrame:
    """Stream the topic records in ``base_dir`` through the flagship job,
    treat the input as complete, and return the document store's state."""
    from rivulet.session import run_dir, use_utc
    from rivulet.sources.topic import read_topic_stream

    use_utc(spark)
    job = DomainTrafficStream(spark, root or run_dir(spark, "domain_traffic_stream"))
    job.run_available(read_topic_stream(spark, base_dir))
    return job.store.current()


def domain_traffic_corrections(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic records in ``base_dir`` through the flagship job, then
    add the rows that came too late to the stored documents."""
    from rivulet.session import run_dir, use_utc
    from rivulet.sources.topic import read_topic_stream

    use_utc(spark)
    job = DomainTrafficStream(spark, root or run_dir(spark, "domain_traffic_corrections"))
    job.run_available(read_topic_stream(spark, base_dir))
    return job.correct()


# Reference SQL (DuckDB).
DOMAIN_TRAFFIC_CORRECTIONS_SQL = with_log_ctes(MARKED_ROWS_SQL + """
, streamed AS (
  SELECT window_start, domain, sum(traffic)::BIGINT AS traffic,
         arg_max(epoch_ms(event_ts), (arrival_ts, topic, "partition", "offset")) AS time_ms
  FROM flagged WHERE NOT is_late GROUP BY ALL
), missed AS (
  SELECT window_start, domain, count(*) AS late_rows, sum(traffic)::BIGINT AS traffic,
         arg_max(epoch_ms(event_ts), (arrival_ts, topic, "partition", "offset")) AS time_ms
  FROM flagged WHERE is_late GROUP BY ALL
)
SELECT coalesce(s.time_ms, m.time_ms)::VARCHAR || '-' || m.domain AS doc_id, m.window_start, m.domain,
       m.late_rows, s.traffic AS streamed_traffic, (coalesce(s.traffic, 0) + m.traffic)::BIGINT AS traffic
FROM missed m LEFT JOIN streamed s ON s.window_start = m.window_start AND s.domain = m.domain
""")
