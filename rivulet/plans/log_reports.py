"""Reports over valid access-log rows: totals, shares, hourly and daily
breakdowns, top-k rankings, quantiles and spikes.

All are grouped aggregations with map-side partial aggregation, so the hot
domain (a large share of all rows) is reduced inside each task before any
shuffle.  Rankings use a window group limit, which Spark also applies before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.relational import top_n_per_group
from rivulet.operators.windows import shift, tumbling_start
from rivulet.plans.access_log import (
    decode_records,
    is_parsed,
    load_records,
    parse_records,
    usable_time,
    valid_rows,
    with_log_ctes,
)
from rivulet.plans.traffic import minute_totals
from rivulet.session import shared_dir


def _hour(col: str = "event_ts"):
    return F.date_trunc("hour", col)


def domain_traffic_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic and valid-row count per domain over the whole log."""
    valid = valid_rows(load_records(spark, base_dir))
    return valid.groupBy("domain").agg(F.sum("traffic").alias("traffic"),
                                       F.count("*").alias("rows"))


def error_share_per_domain_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of error-level lines among parsed lines with a usable time."""
    parsed = parse_records(load_records(spark, base_dir))
    parsed = parsed.where(usable_time(F.col("event_ts")))
    is_error = (F.col("level") == "E").cast("long")
    return (parsed.groupBy("domain", _hour().alias("hour_start"))
            .agg(F.count("*").alias("lines"), F.sum(is_error).alias("error_lines"))
            .withColumn("error_share", F.col("error_lines") / F.col("lines")))


def region_traffic_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic, rows and distinct domains per reporting region and hour."""
    valid = valid_rows(load_records(spark, base_dir), extra=("region",))
    return (valid.groupBy("region", _hour().alias("hour_start"))
            .agg(F.sum("traffic").alias("traffic"), F.count("*").alias("rows"),
                 F.count_distinct("domain").alias("domains")))


def arrival_lag_stats(spark: SparkSession, base_dir: str,
                      bound_seconds: float = 10.0) -> DataFrame:
    """How far arrival trails event time per domain."""
    valid = valid_rows(load_records(spark, base_dir))
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return (valid.withColumn("lag", lag).groupBy("domain")
            .agg(F.count("*").alias("rows"),
                 F.count(F.when(F.col("lag") > bound_seconds, 1)).alias("late_rows"),
                 F.max("lag").alias("max_lag_s"),
                 F.avg("lag").alias("mean_lag_s")))


def approx_distinct_ips_per_domain_hour(spark: SparkSession, base_dir: str,
                                        rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per domain and
    hour; ``-`` (no address) is ignored.

    The sketch is a fixed-size buffer per group, merged across tasks.  With
    a relative standard deviation of 2% about 99% of estimates fall within
    5% of the exact count; halving ``rsd`` quadruples every group's sketch.
    """
    valid = valid_rows(load_records(spark, base_dir), extra=("ip",))
    ip = F.when(F.col("ip") != "-", F.col("ip"))
    return (valid.groupBy("domain", _hour().alias("hour_start"))
            .agg(F.approx_count_distinct(ip, rsd).cast("double").alias("ips_estimate")))


def traffic_quantiles_per_domain_day(spark: SparkSession, base_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-line traffic.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged across tasks, so no group is ever sorted whole.
    """
    valid = valid_rows(load_records(spark, base_dir))
    q = F.percentile_approx("traffic", [0.5, 0.9, 0.99], accuracy)
    return (valid.groupBy("domain", F.to_date("event_ts").alias("event_date"))
            .agg(F.count("*").alias("rows"), q.alias("q"))
            .select("domain", "event_date", "rows",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def traffic_spike_minutes(spark: SparkSession, base_dir: str,
                          factor: float = 3.0, lookback_minutes: int = 60) -> DataFrame:
    """Domain minutes whose traffic exceeds ``factor`` times the domain's
    per-minute average over the preceding ``lookback_minutes``.

    The window runs over one domain's minute totals, at most one row per
    minute of the covered period, however many log rows the domain has.
    """
    totals = minute_totals(load_records(spark, base_dir))
    minute = F.unix_seconds("window_start")
    before = (Window.partitionBy("domain").orderBy(minute)
              .rangeBetween(-60 * lookback_minutes, -60))
    baseline = F.coalesce(F.sum("traffic").over(before), F.lit(0)) / F.lit(float(lookback_minutes))
    return (totals.withColumn("baseline", baseline)
            .where((F.col("baseline") > 0) & (F.col("traffic") > factor * F.col("baseline")))
            .select("domain", "window_start", "traffic", "baseline"))


def domain_traffic_hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per domain and hour, per domain, and overall, told apart by ``grain``."""
    valid = valid_rows(load_records(spark, base_dir))
    rolled = (valid.withColumn("hour_start", _hour())
              .rollup("domain", "hour_start")
              .agg(F.sum("traffic").alias("traffic"), F.count("*").alias("rows"),
                   F.grouping_id().alias("_gid")))
    grain = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2))
    return rolled.select(grain.alias("grain"), "domain", "hour_start", "traffic", "rows")


def domain_hour_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic of every domain in every hour of the covered period, zero
    where nothing arrived.

    The period bounds are a scalar subquery; each domain expands its own
    hour sequence, and the real totals are merged in by one aggregation
    (no join, no cross product of two tables).
    """
    valid = valid_rows(load_records(spark, base_dir)).withColumn("hour_start", _hour())
    # Domains x hours rows at most: checkpointed once, so the bounds, the
    # domain list and the merge all read it instead of re-scanning the log.
    shared_dir(spark)
    actual = (valid.groupBy("domain", "hour_start").agg(F.sum("traffic").alias("traffic"))
              .checkpoint(eager=True))
    bounds = actual.select(F.struct(F.min("hour_start").alias("first"),
                                    F.max("hour_start").alias("last"))).scalar()
    hours = F.sequence(bounds.getField("first"), bounds.getField("last"),
                       F.expr("INTERVAL 1 HOUR"))
    grid = (actual.select("domain").distinct()
            .select("domain", F.explode(hours).alias("hour_start"),
                    F.lit(0).cast("bigint").alias("traffic")))
    return (actual.unionByName(grid).groupBy("domain", "hour_start")
            .agg(F.sum("traffic").alias("traffic")))


def top_client_ips_per_domain(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` client addresses with the most traffic per domain."""
    valid = valid_rows(load_records(spark, base_dir), extra=("ip",))
    per_ip = (valid.where(F.col("ip") != "-").groupBy("domain", "ip")
              .agg(F.sum("traffic").alias("traffic")))
    top = top_n_per_group(per_ip, ["domain"], [F.desc("traffic"), F.asc("ip")], n)
    return top.select("domain", F.col("rank").cast("int").alias("rank"), "ip", "traffic")


def top_minutes_per_domain(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` minutes with the most traffic per domain."""
    totals = minute_totals(load_records(spark, base_dir))
    top = top_n_per_group(totals, ["domain"], [F.desc("traffic"), F.asc("window_start")], n)
    return top.select("domain", F.col("rank").cast("int").alias("rank"),
                      "window_start", "traffic")


def sample_minutes_per_domain(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Any ``n`` minute totals per domain (here: the earliest), for a look."""
    totals = minute_totals(load_records(spark, base_dir))
    return (top_n_per_group(totals, ["domain"], [F.asc("window_start")], n, rank_col=None)
            .select("domain", "window_start", "traffic"))


def domain_traffic_sliding(spark: SparkSession, base_dir: str, size_minutes: int = 10,
                           slide_minutes: int = 1) -> DataFrame:
    """Traffic and rows per domain in event-time windows of ``size_minutes``
    starting every ``slide_minutes`` (all valid rows), for smoother trends
    than tumbling minutes.

    Rows are first summed per domain and slide.  Each window is then put
    together at the earliest slide in it that has rows, from the slides that
    follow, so no task holds the ``size / slide`` times as many windows."""
    valid = valid_rows(load_records(spark, base_dir))
    per_slide = (valid.groupBy("domain",
                               tumbling_start(F.col("event_ts"), 60 * slide_minutes).alias("slide"))
                 .agg(F.sum("traffic").alias("traffic"), F.count("*").alias("rows")))
    at = F.unix_micros("slide")
    step, count = 60_000_000 * slide_minutes, round(size_minutes / slide_minutes)
    slides = Window.partitionBy("domain").orderBy(at)
    gap = at - F.lag(at).over(slides)

    def starting_before(k: int) -> Column:
        """The window that starts ``k`` slides earlier, if no row is in between."""
        covered = slides.rangeBetween(0, step * (count - 1 - k))
        return F.when(gap.isNull() | (gap > step * k), F.struct(
            shift(F.col("slide"), -60 * slide_minutes * k).alias("window_start"),
            F.sum("traffic").over(covered).alias("traffic"), F.sum("rows").over(covered).alias("rows")))

    windows = F.array_compact(F.array(*[starting_before(k) for k in range(count)]))
    return (per_slide.select("domain", windows.alias("windows"))
            .select("domain", F.explode("windows").alias("window"))
            .select("domain", "window.window_start",
                    shift(F.col("window.window_start"), 60 * size_minutes).alias("window_end"),
                    "window.traffic", "window.rows"))


def quarantine_share_per_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition and arrival hour: records, records rejected by
    parsing (not UTF-8, too few fields, bad traffic) and their share, to spot
    a broken producer."""
    records = load_records(spark, base_dir)
    decoded = decode_records(records).select(
        "topic", "partition", "offset", "arrival_ts",
        (~is_parsed(F.col("reason"))).alias("rejected")).distinct()
    return (decoded.groupBy("topic", "partition",
                            F.date_trunc("hour", "arrival_ts").alias("hour_start"))
            .agg(F.count("*").alias("records"),
                 F.count(F.when(F.col("rejected"), 1)).alias("rejected"))
            .withColumn("rejected_share", F.col("rejected") / F.col("records")))


def domain_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per domain: first and last valid event time, first arrival and number
    of valid rows, to notice new or retired tenant domains."""
    valid = valid_rows(load_records(spark, base_dir))
    return valid.groupBy("domain").agg(
        F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"),
        F.min("arrival_ts").alias("first_arrival_ts"), F.count("*").alias("rows"))


# Reference SQL (DuckDB).
DOMAIN_TRAFFIC_TOTAL_SQL = with_log_ctes("""
SELECT domain, sum(traffic)::BIGINT AS traffic, count(*) AS rows FROM valid GROUP BY domain
""")
ERROR_SHARE_PER_DOMAIN_HOUR_SQL = with_log_ctes("""
SELECT domain, date_trunc('hour', event_ts) AS hour_start, count(*) AS lines,
       count(*) FILTER (WHERE level = 'E') AS error_lines,
       (count(*) FILTER (WHERE level = 'E'))::DOUBLE / count(*) AS error_share
FROM parsed
WHERE event_ts IS NOT NULL AND event_ts <> TIMESTAMPTZ '1970-01-01 00:00:00+00'
GROUP BY ALL
""")
REGION_TRAFFIC_PER_HOUR_SQL = with_log_ctes("""
SELECT p.region, date_trunc('hour', v.event_ts) AS hour_start, sum(v.traffic)::BIGINT AS traffic,
       count(*) AS rows, count(DISTINCT v.domain) AS domains
FROM valid v JOIN parsed p USING (topic, "partition", "offset")
GROUP BY ALL
""")
ARRIVAL_LAG_STATS_SQL = with_log_ctes("""
, l AS (SELECT domain, (epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM valid)
SELECT domain, count(*) AS rows, count(*) FILTER (WHERE lag > 10) AS late_rows,
       max(lag)::DOUBLE AS max_lag_s, avg(lag)::DOUBLE AS mean_lag_s
FROM l GROUP BY domain
""")
DOMAIN_TRAFFIC_HOURLY_ROLLUP_SQL = with_log_ctes("""
SELECT (grouping(domain) + grouping(date_trunc('hour', event_ts)))::INTEGER AS grain, domain,
       date_trunc('hour', event_ts) AS hour_start, sum(traffic)::BIGINT AS traffic, count(*) AS rows
FROM valid GROUP BY ROLLUP (domain, date_trunc('hour', event_ts))
""")
DOMAIN_HOUR_GRID_SQL = with_log_ctes("""
, a AS (SELECT domain, date_trunc('hour', event_ts) AS hour_start, sum(traffic) AS traffic
        FROM valid GROUP BY ALL),
h AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM a),
d AS (SELECT DISTINCT domain FROM a)
SELECT d.domain, h.hour_start, coalesce(a.traffic, 0)::BIGINT AS traffic
FROM d CROSS JOIN h LEFT JOIN a ON a.domain = d.domain AND a.hour_start = h.hour_start
""")
TOP_CLIENT_IPS_PER_DOMAIN_SQL = with_log_ctes("""
, t AS (
  SELECT v.domain, p.ip, sum(v.traffic)::BIGINT AS traffic
  FROM valid v JOIN parsed p USING (topic, "partition", "offset")
  WHERE p.ip <> '-' GROUP BY ALL
)
SELECT domain, rank::INTEGER AS rank, ip, traffic FROM (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY traffic DESC, ip) AS rank FROM t
) WHERE rank <= 5
""")
_MINUTES = """
, m AS (
  SELECT domain, to_timestamp(floor(epoch(event_ts) / 60) * 60) AS window_start,
         sum(traffic)::BIGINT AS traffic
  FROM valid GROUP BY ALL
)"""
TOP_MINUTES_PER_DOMAIN_SQL = with_log_ctes(_MINUTES + """
SELECT domain, rank::INTEGER AS rank, window_start, traffic FROM (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY traffic DESC, window_start) AS rank FROM m
) WHERE rank <= 3
""")
TRAFFIC_SPIKE_MINUTES_SQL = with_log_ctes(_MINUTES + """
, b AS (
  SELECT m.domain, m.window_start, m.traffic,
         coalesce((SELECT sum(p.traffic) FROM m p WHERE p.domain = m.domain
                   AND p.window_start >= m.window_start - INTERVAL 60 MINUTE
                   AND p.window_start < m.window_start), 0) / 60.0 AS baseline
  FROM m
)
SELECT domain, window_start, traffic, baseline::DOUBLE AS baseline
FROM b WHERE baseline > 0 AND traffic > 3 * baseline
""")
DOMAIN_TRAFFIC_SLIDING_SQL = with_log_ctes("""
, m AS (SELECT domain, to_timestamp(floor(epoch(event_ts) / 60) * 60) AS m, traffic FROM valid),
w AS (SELECT domain, m - to_minutes(k::BIGINT) AS window_start, traffic
      FROM m, range(0, 10) AS r(k))
SELECT domain, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       sum(traffic)::BIGINT AS traffic, count(*) AS rows
FROM w GROUP BY domain, window_start
""")
QUARANTINE_SHARE_PER_PARTITION_SQL = with_log_ctes("""
SELECT topic, "partition", date_trunc('hour', arrival_ts) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE reason IN ('not_utf8', 'too_few_fields', 'bad_traffic')) AS rejected,
       (count(*) FILTER (WHERE reason IN ('not_utf8', 'too_few_fields', 'bad_traffic')))::DOUBLE
         / count(*) AS rejected_share
FROM classified GROUP BY ALL
""")
DOMAIN_FIRST_SEEN_SQL = with_log_ctes("""
SELECT domain, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       min(arrival_ts) AS first_arrival_ts, count(*) AS rows
FROM valid GROUP BY domain
""")
