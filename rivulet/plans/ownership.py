"""Who held a domain when: changes of ownership, traffic and bandwidth billed
to the user who held the domain at the time, and traffic billed to nobody.

Each domain's assignments are numbered periods, in order of their time.  A
log row falls into at most one, so joins never multiply traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.relational import broadcast_if_small, latest_per_key
from rivulet.plans.access_log import load_records, valid_rows, with_log_ctes
from rivulet.plans.log_reports import domain_traffic_total
from rivulet.plans.owners import load_owners

SLOT_SECONDS, SLOTS = 300, 288
#: Rank of the 95th percentile among a day's slots.
P95_RANK = -(-95 * SLOTS // 100)

NOBODY = ""


def ownership_periods(ownership: DataFrame) -> DataFrame:
    """``domain, period, user_id, period_start, period_end``, and the user
    before; the last period has no end."""
    order = Window.partitionBy("domain").orderBy("updated_at", "id")
    user = F.coalesce("user_id", F.lit(NOBODY))
    return ownership.select(
        "domain", F.row_number().over(order).alias("period"), user.alias("user_id"),
        F.lag(user).over(order).alias("old_user_id"), F.col("updated_at").alias("period_start"),
        F.lead("updated_at").over(order).alias("period_end"))


def owner_reassignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a domain's user, with the period that it began."""
    periods = ownership_periods(load_owners(spark, base_dir))
    return (periods.where("user_id <> old_user_id")
            .select("domain", "period", "old_user_id", F.col("user_id").alias("new_user_id"),
                    F.col("period_start").alias("changed_at")))


def with_holder(rows: DataFrame, ownership: DataFrame) -> DataFrame:
    """Add the period of each row's event time and its user: period 0 and an
    empty user while nobody held the domain."""
    periods = broadcast_if_small(ownership_periods(ownership).drop("old_user_id").withColumnRenamed("domain", "held"))
    within = ((F.col("domain") == F.col("held")) & (F.col("event_ts") >= F.col("period_start"))
              & (F.col("period_end").isNull() | (F.col("event_ts") < F.col("period_end"))))
    return (rows.join(periods, within, "left").drop("held", "period_end")
            .withColumns({"period": F.coalesce("period", F.lit(0)), "user_id": F.coalesce("user_id", F.lit(NOBODY))}))


def owner_traffic_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid traffic of each domain and ownership period."""
    held = with_holder(valid_rows(load_records(spark, base_dir)), load_owners(spark, base_dir))
    return (held.groupBy("domain", "period", "user_id", "period_start")
            .agg(F.sum("traffic").alias("traffic"), F.count("*").alias("rows")))


def owner_bandwidth_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and day, the 95th percentile and the peak of the traffic in
    five minutes over all domains held; minutes without traffic count as 0."""
    held = with_holder(valid_rows(load_records(spark, base_dir)), load_owners(spark, base_dir))
    seconds = F.unix_seconds("event_ts")
    slots = (held.groupBy("user_id", F.to_date("event_ts").alias("event_date"),
                          (seconds - F.pmod(seconds, F.lit(SLOT_SECONDS))).alias("slot"))
             .agg(F.sum("traffic").alias("traffic")))
    days = slots.groupBy("user_id", "event_date").agg(F.collect_list("traffic").alias("busy"),
                                                      F.sum("traffic").alias("traffic"))
    idle = F.array_repeat(F.lit(0).cast("long"), F.lit(SLOTS) - F.size("busy"))
    ranked = F.array_sort(F.concat("busy", idle))
    return days.select("user_id", "event_date", F.element_at(ranked, P95_RANK).alias("p95_traffic"),
                       F.element_at(ranked, SLOTS).alias("peak_traffic"), "traffic")


def unowned_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic of domains without a current user, with the user of the same
    domain in another spelling (case, blanks around it) where there is one."""
    ownership = load_owners(spark, base_dir)
    named = F.coalesce("user_id", F.lit(NOBODY)) != NOBODY
    owned = latest_per_key(ownership, ["domain"], "id", ["user_id"]).where(named).select("domain")
    same = F.lower(F.btrim("domain", F.lit(" ")))
    likely = latest_per_key(ownership.where(named).withColumn("same", same), ["same"], "id", ["user_id"])
    return (domain_traffic_total(spark, base_dir).join(owned, "domain", "left_anti")
            .withColumn("same", same).join(likely, "same", "left")
            .select("domain", F.coalesce("user_id", F.lit(NOBODY)).alias("suggested_user_id"), "traffic", "rows"))


# Reference SQL (DuckDB).
_PERIODS = """
periods AS (
  SELECT domain, updated_at, id, coalesce(user_id, '') AS user_id,
         row_number() OVER w AS period, lag(coalesce(user_id, '')) OVER w AS old_user_id
  FROM user_domain WINDOW w AS (PARTITION BY domain ORDER BY updated_at, id)
)"""
OWNER_REASSIGNMENTS_SQL = "WITH" + _PERIODS + """
SELECT domain, period::INT AS period, old_user_id, user_id AS new_user_id, updated_at AS changed_at
FROM periods WHERE user_id <> old_user_id
"""
_HELD = "," + _PERIODS + """
, numbered AS (
  SELECT v.*, (SELECT count(*) FROM periods p WHERE p.domain = v.domain AND p.updated_at <= v.event_ts) AS period
  FROM valid v
), held AS (
  SELECT n.domain, n.event_ts, n.traffic, n.period::INT AS period, coalesce(p.user_id, '') AS user_id, p.updated_at AS period_start
  FROM numbered n LEFT JOIN periods p ON p.domain = n.domain AND p.period = n.period
)"""
OWNER_TRAFFIC_BY_PERIOD_SQL = with_log_ctes(_HELD + """
SELECT domain, period, user_id, period_start, sum(traffic)::BIGINT AS traffic, count(*) AS rows FROM held GROUP BY ALL
""")
OWNER_BANDWIDTH_P95_SQL = with_log_ctes(_HELD + """
, days AS (SELECT DISTINCT user_id, date_trunc('day', event_ts) AS day FROM held)
, slots AS (
  SELECT d.user_id, d.day, s.slot, coalesce(sum(h.traffic), 0)::BIGINT AS traffic
  FROM days d CROSS JOIN range(288) s(slot)
  LEFT JOIN held h ON h.user_id = d.user_id AND date_trunc('day', h.event_ts) = d.day
                  AND floor((epoch(h.event_ts) - epoch(d.day)) / 300) = s.slot
  GROUP BY ALL
)
SELECT user_id, day::DATE AS event_date, list_sort(list(traffic))[274] AS p95_traffic,
       max(traffic) AS peak_traffic, sum(traffic)::BIGINT AS traffic
FROM slots GROUP BY user_id, day
""")
UNOWNED_TRAFFIC_SQL = with_log_ctes("""
SELECT v.domain, coalesce((SELECT arg_max(user_id, id) FROM user_domain u
                           WHERE lower(trim(u.domain)) = lower(trim(v.domain)) AND u.user_id <> ''), '') AS suggested_user_id,
       sum(traffic)::BIGINT AS traffic, count(*) AS rows
FROM valid v
WHERE v.domain NOT IN (SELECT domain FROM user_domain WHERE domain IS NOT NULL GROUP BY domain
                       HAVING coalesce(arg_max(coalesce(user_id, ''), id), '') <> '')
GROUP BY v.domain
""")
