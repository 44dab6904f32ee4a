"""Decoding, parsing and cleaning of access-log topic records.

A log line has seven tab-separated fields and a trailing tab::

    tag  region  level  time  ip  domain  traffic

Records are decoded as UTF-8, trailing tabs are removed, and the line is split
on tab.  A record is rejected (quarantined) when it is not valid UTF-8, has
fewer than seven fields, or its traffic is not a 64-bit decimal integer.  A
bad time does not reject a record; its ``event_ts`` is null.  *Valid* rows are
the parsed rows with level exactly ``E`` and a usable event time.

Redelivered copies share their (topic, partition, offset) coordinates and are
kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import (
    decode_utf8,
    field,
    parse_time_strict,
    split_fields,
    strict_long,
)
from rivulet.operators.relational import keep_where
from rivulet.session import run_dir, use_utc
from rivulet.tables import read_table

COORDINATES = ["topic", "partition", "offset"]
# Total arrival order of records.
ARRIVAL_ORDER = ["arrival_ts", "topic", "partition", "offset"]
# Names of the seven log fields, in line order.
LOG_FIELDS = ["tag", "region", "level", "time", "ip", "domain", "traffic"]

PARSED_COLUMNS = ["topic", "partition", "offset", "arrival_ts", "tag", "region",
                  "level", "event_ts", "ip", "domain", "traffic"]
VALID_COLUMNS = ["topic", "partition", "offset", "arrival_ts", "event_ts",
                 "domain", "traffic"]


def usable_time(ts: Column) -> Column:
    """Event time is present and not the epoch (a placeholder for "unknown")."""
    return ts.isNotNull() & (F.unix_micros(ts) != 0)


def decode_records(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode and split every record, adding the typed fields and ``reason``
    (the first reject reason, null for a valid row).  ``carry`` names input
    columns passed through unchanged.

    The reason covers both parse rejects and cleaning rejects; parse rejects
    are ``not_utf8``, ``too_few_fields`` and ``bad_traffic``.
    """
    line = decode_utf8(F.col("value"))
    staged = records.select(
        *COORDINATES, F.col("timestamp").alias("arrival_ts"), *carry,
        line.alias("_line"))
    staged = staged.withColumn("_fields", split_fields(F.col("_line"), "\t"))
    typed = staged.select(
        *COORDINATES, "arrival_ts", *carry, "_line",
        F.size("_fields").alias("_n"),
        *[field(F.col("_fields"), i).alias(name)
          for i, name in enumerate(LOG_FIELDS) if name not in ("time", "traffic")],
        parse_time_strict(field(F.col("_fields"), 3)).alias("event_ts"),
        strict_long(field(F.col("_fields"), 6)).alias("traffic"),
    )
    reason = (F.when(F.col("_line").isNull(), "not_utf8")
              .when(F.col("_n") < 7, "too_few_fields")
              .when(F.col("traffic").isNull(), "bad_traffic")
              .when(~usable_time(F.col("event_ts")), "bad_time")
              .when(F.col("level") != "E", "not_error"))
    return typed.withColumn("reason", reason).drop("_line", "_n")


def is_parsed(reason: Column) -> Column:
    """The record passed decoding, splitting and the traffic rule."""
    return reason.isNull() | reason.isin("bad_time", "not_error")


def parse_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed access-log rows of all records that parse.

    Copies of a record are identical, so they are dropped by a hash-based
    ``distinct`` over the parsed columns.
    """
    parsed = keep_where(decode_records(records), is_parsed(F.col("reason")), PARSED_COLUMNS)
    return parsed.distinct() if dedupe else parsed


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records that do not parse, once each, with their reason."""
    rejected = keep_where(decode_records(records, carry=("value",)),
                          ~is_parsed(F.col("reason")),
                          [*COORDINATES, "arrival_ts", "reason", "value"])
    return rejected.distinct()


def valid_rows(records: DataFrame, dedupe: bool = True,
               extra: tuple[str, ...] = (), others: bool = False) -> DataFrame:
    """Valid rows: parsed, level exactly ``E``, usable event time.

    Filtering happens before de-duplication, so only valid rows are shuffled
    (copies are identical, so either both pass or neither does).

    With ``others`` every other record stays as a row that has only its
    coordinates: for streams, which keep account of all records they took.
    """
    decoded, valid, columns = decode_records(records), F.col("reason").isNull(), [*VALID_COLUMNS, *extra]
    if others:
        fields = F.struct(*[F.col(c) for c in columns if c not in COORDINATES])
        kept = (decoded.select(*COORDINATES, F.when(valid, fields).alias("_fields"))
                .select(*COORDINATES, "_fields.*"))
    else:
        kept = keep_where(decoded, valid, columns)
    return kept.distinct() if dedupe else kept


def clean_rows(parsed: DataFrame) -> DataFrame:
    """Clean already-parsed rows (for callers holding a parsed table)."""
    return (parsed.where((F.col("level") == "E") & usable_time(F.col("event_ts")))
            .select(*VALID_COLUMNS))


def load_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic records, spread over at least as many partitions as the
    session has cores (parsing is the costly step)."""
    use_utc(spark)
    return read_table(spark, base_dir, "log_records", spread=True)


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed access-log rows, one per distinct record that parses."""
    return parse_records(load_records(spark, base_dir))


def ingest_access_log(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed rows and the quarantined records (with their reason
    and raw value) in one pass, and return the typed rows.

    Records are decoded once and copies dropped once; the output is one
    table partitioned by ``status``: ``status=ok`` holds the typed rows,
    ``status=rejected`` the quarantine.
    """
    root = target or run_dir(spark, "access_log")
    decoded = decode_records(load_records(spark, base_dir), carry=("value",))
    rejected = ~is_parsed(F.col("reason"))
    out = decoded.select(
        *PARSED_COLUMNS,
        F.when(rejected, F.col("reason")).alias("reason"),
        F.when(rejected, F.col("value")).alias("value"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("ok")).alias("status"))
    (out.distinct().write.mode("overwrite").partitionBy("status").parquet(root))
    return spark.read.parquet(f"{root}/status=ok").select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined records written by ``ingest_access_log``."""
    return (spark.read.parquet(f"{root}/status=rejected")
            .select(*COORDINATES, "arrival_ts", "reason", "value"))


def clean_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows reduced to coordinates, times, domain and traffic."""
    return valid_rows(load_records(spark, base_dir))


def malformed_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per arrival hour and first reject reason."""
    records = load_records(spark, base_dir)
    # Reasons are decided per record; copies are dropped on the narrow
    # (coordinates, hour, reason) projection before counting.
    rejected = keep_where(decode_records(records), F.col("reason").isNotNull(),
                          [*COORDINATES, "arrival_ts", "reason"]).distinct()
    rejected = rejected.select(F.date_trunc("hour", "arrival_ts").alias("hour_start"), "reason")
    return rejected.groupBy("hour_start", "reason").agg(F.count("*").alias("records"))


def dedupe_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records with redelivered copies (equal in all columns) removed."""
    return load_records(spark, base_dir).distinct()


def union_log_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two topics read separately and merged, keeping every row."""
    records = load_records(spark, base_dir)
    edge = records.where(F.col("topic") == "access-edge")
    origin = records.where(F.col("topic") == "access-origin")
    return edge.unionByName(origin)


def partition_offset_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets and copies.

    Two-level aggregation: first per record (collapsing copies), then per
    partition, so one large partition never meets a distinct-count in a
    single task.
    """
    records = load_records(spark, base_dir)
    per_record = records.groupBy(*COORDINATES).agg(
        F.count("*").alias("n"), F.min("timestamp").alias("ts"))
    return (per_record.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.count("*").alias("records"),
                 F.sum("n").alias("_rows"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .select("topic", "partition", "min_offset", "max_offset", "records",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                    .alias("missing"),
                    (F.col("_rows") - F.col("records")).alias("copies"),
                    "first_ts", "last_ts"))


def first_log_rows(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` earliest-arriving valid rows (a top-k by arrival order)."""
    valid = valid_rows(load_records(spark, base_dir))
    return valid.orderBy(*ARRIVAL_ORDER).limit(n)


# Reference SQL (DuckDB) over the raw tables, shared by the log jobs' tests.
PARSED_LOG_CTE = r"""
rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "value" FROM log_records
), dec AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrival_ts,
         try(decode("value")) AS line
  FROM rec
), fields AS (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM dec
), typed AS (
  SELECT topic, "partition", "offset", arrival_ts, line, len(f) AS n,
         f[1] AS tag, f[2] AS region, f[3] AS level, f[5] AS ip, f[6] AS domain,
         CASE WHEN regexp_matches(f[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ END AS event_ts,
         CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN try_cast(f[7] AS BIGINT) END AS traffic
  FROM fields
), classified AS (
  SELECT *,
         CASE WHEN line IS NULL THEN 'not_utf8'
              WHEN n < 7 THEN 'too_few_fields'
              WHEN traffic IS NULL THEN 'bad_traffic'
              WHEN event_ts IS NULL OR event_ts = TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN 'bad_time'
              WHEN level <> 'E' THEN 'not_error' END AS reason
  FROM typed
), parsed AS (
  SELECT topic, "partition", "offset", arrival_ts, tag, region, level, event_ts, ip, domain, traffic
  FROM classified WHERE reason IS NULL OR reason IN ('bad_time', 'not_error')
), valid AS (
  SELECT topic, "partition", "offset", arrival_ts, event_ts, domain, traffic
  FROM classified WHERE reason IS NULL
)"""


def with_log_ctes(select: str) -> str:
    """Reference SQL: the shared parse CTEs followed by one query."""
    return "WITH " + PARSED_LOG_CTE.strip() + "\n" + select.strip()


PARSE_ACCESS_LOG_SQL = with_log_ctes("SELECT * FROM parsed")
CLEAN_ACCESS_LOG_SQL = with_log_ctes("SELECT * FROM valid")
MALFORMED_LINE_REPORT_SQL = with_log_ctes("""
SELECT date_trunc('hour', arrival_ts) AS hour_start, reason, count(*) AS records
FROM classified WHERE reason IS NOT NULL GROUP BY ALL
""")
DEDUPE_LOG_RECORDS_SQL = "SELECT DISTINCT * FROM log_records"
UNION_LOG_TOPICS_SQL = """
SELECT * FROM log_records WHERE topic = 'access-edge'
UNION ALL
SELECT * FROM log_records WHERE topic = 'access-origin'
"""
PARTITION_OFFSET_COVERAGE_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM log_records GROUP BY ALL
"""
FIRST_LOG_ROWS_SQL = with_log_ctes("""
SELECT * FROM valid ORDER BY arrival_ts, topic, "partition", "offset" LIMIT 100
""")
