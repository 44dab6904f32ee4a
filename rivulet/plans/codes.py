"""Device code events: parsing ``code,time_ms`` lines, and per-code 3-second
event-time windows with rows later than a 10-second bound dropped.

Lateness is exact per row: a row is late when its window ends at or before
the highest event time among rows with a smaller ``seq``, minus the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import strict_long
from rivulet.operators.lateness import mark_late, number_bucket
from rivulet.operators.relational import keep_where
from rivulet.operators.windows import tumbling
from rivulet.session import run_dir, use_utc
from rivulet.tables import read_table


WINDOW_SECONDS = 3
DELAY_SECONDS = 10
# Largest |epoch milliseconds| a timestamp can hold; the event time of a valid
# line beyond it is null, and event-time windows leave it out.
MAX_TIMESTAMP_MILLIS = 9_223_372_036_854_775
SESSION_GAP_SECONDS = 30 * 60

CODE_COLUMNS = ["seq", "arrival_ts", "code", "time_ms", "event_ts"]


def split_codes(lines: DataFrame) -> DataFrame:
    """Code lines with typed fields and a reject reason (null when valid)."""
    fields = lines.select("seq", "arrival_ts", "value",
                          F.split(F.col("value"), ",", -1).alias("_f"))
    code = F.btrim(F.get("_f", 0), F.lit(" "))
    time_ms = strict_long(F.btrim(F.get("_f", 1), F.lit(" ")))
    typed = fields.select("seq", "arrival_ts", "value", F.size("_f").alias("_n"),
                          code.alias("code"), time_ms.alias("time_ms"))
    reason = (F.when(F.col("_n") < 2, "too_few_fields")
              .when(F.col("time_ms").isNull(), "bad_time_ms"))
    event_ts = F.when(F.col("time_ms").between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS),
                      F.timestamp_millis("time_ms"))
    return typed.withColumn("reason", reason).withColumn("event_ts", event_ts).drop("_n")


def parse_codes(lines: DataFrame) -> DataFrame:
    """Typed code events of the valid lines."""
    return keep_where(split_codes(lines), F.col("reason").isNull(), CODE_COLUMNS)


def quarantine_codes(lines: DataFrame) -> DataFrame:
    """Unparsable code lines with their reason."""
    return keep_where(split_codes(lines), F.col("reason").isNotNull(),
                      ["seq", "arrival_ts", "value", "reason"])


def load_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed code events of the table in ``base_dir`` (UTC session)."""
    use_utc(spark)
    return parse_codes(read_table(spark, base_dir, "code_events"))


def parse_code_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ``code,time_ms`` lines as typed rows with their event time."""
    return load_codes(spark, base_dir)


def ingest_code_events(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write typed code events and the quarantined lines (with their
    reason); return the typed table."""
    use_utc(spark)
    root = target or run_dir(spark, "code_events")
    lines = read_table(spark, base_dir, "code_events")
    parse_codes(lines).write.mode("overwrite").parquet(f"{root}/events")
    quarantine_codes(lines).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/events").select(*CODE_COLUMNS)


def mark_late_codes(codes: DataFrame, window_seconds: int = WINDOW_SECONDS,
                    delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Code events with their window, ``watermark`` and ``is_late`` (seq order)."""
    start, end = tumbling(F.col("event_ts"), window_seconds)
    staged = codes.where("event_ts IS NOT NULL").withColumn("window_start", start).withColumn("window_end", end)
    return mark_late(staged, "event_ts", ["seq"], F.col("window_end"), delay_seconds,
                     number_bucket(F.col("seq")), materialize=True)


def code_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per code and window: counted rows, first and last event time."""
    marked = mark_late_codes(load_codes(spark, base_dir))
    return (marked.where(~F.col("is_late"))
            .groupBy("code", "window_start", "window_end")
            .agg(F.count("*").alias("rows"), F.min("event_ts").alias("first_ts"),
                 F.max("event_ts").alias("last_ts")))


def code_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dropped rows with the watermark (in epoch ms) that dropped them."""
    marked = mark_late_codes(load_codes(spark, base_dir))
    return (marked.where(F.col("is_late"))
            .select("seq", "code", "time_ms", "window_start",
                    F.unix_millis("watermark").alias("watermark_ms")))


def code_session_gaps(spark: SparkSession, base_dir: str,
                      gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each code: runs of events without a pause in event time
    longer than the gap.

    Events of one span of the gap's length always share a session, so spans
    are aggregated first and only they are put in order."""
    gap = gap_seconds * 1000
    spans = (load_codes(spark, base_dir)
             .groupBy("code", (F.col("time_ms") < 0).alias("before"), F.expr(f"time_ms div {gap}").alias("span"))
             .agg(F.min("time_ms").alias("start_ms"), F.max("time_ms").alias("end_ms"), F.count("*").alias("rows")))
    order = Window.partitionBy("code").orderBy("start_ms")
    pause = F.try_subtract("start_ms", F.lag("end_ms").over(order))  # null if too long for 64 bits
    spans = spans.withColumn("first", F.coalesce(pause > gap, F.lit(True)).cast("int"))
    return (spans.withColumn("session", F.sum("first").over(order)).groupBy("code", "session")
            .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("rows").alias("rows"))
            .select("code", "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("length_ms"), "rows"))


# Reference SQL (DuckDB).
_CODES = r"""
WITH f AS (SELECT seq, arrival_ts, string_split(value, ',') AS f FROM code_events),
c AS (
  SELECT seq, arrival_ts, trim(f[1]) AS code,
         CASE WHEN regexp_matches(trim(f[2]), '^[+-]?[0-9]+$') THEN try_cast(trim(f[2]) AS BIGINT) END AS time_ms
  FROM f WHERE len(f) >= 2
), codes AS (
  SELECT seq, arrival_ts, code, time_ms, make_timestamptz(time_ms * 1000) AS event_ts
  FROM c WHERE time_ms IS NOT NULL
)
"""
PARSE_CODE_EVENTS_SQL = _CODES + "SELECT * FROM codes"
_MARKED = """
, m AS (
  SELECT *, to_timestamp(floor(time_ms / 3000) * 3) AS window_start,
         max(time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM codes
), l AS (
  SELECT *, coalesce(epoch_ms(window_start) + 3000 <= high - 10000, false) AS is_late FROM m
)
"""
CODE_WINDOW_SUMMARY_SQL = _CODES + _MARKED + """
SELECT code, window_start, window_start + INTERVAL 3 SECOND AS window_end, count(*) AS rows,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM l WHERE NOT is_late GROUP BY code, window_start
"""
CODE_LATE_ROWS_SQL = _CODES + _MARKED + """
SELECT seq, code, time_ms, window_start, high - 10000 AS watermark_ms FROM l WHERE is_late
"""
CODE_SESSION_GAPS_SQL = _CODES + """
, g AS (
  SELECT *, coalesce(time_ms - lag(time_ms) OVER w > 1800000, true) AS first FROM codes
  WINDOW w AS (PARTITION BY code ORDER BY time_ms, seq)
), s AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY code ORDER BY time_ms, seq ROWS UNBOUNDED PRECEDING) AS session FROM g
)
SELECT code, min(time_ms) AS start_ms, max(time_ms) AS end_ms, max(time_ms) - min(time_ms) AS length_ms, count(*) AS rows
FROM s GROUP BY code, session
"""
