"""The second application with ownership exports that change while it runs.

The relational database is exported in full from time to time.  Each access-log
row gets the owner that the export current at its arrival names: the last one
made at or before that moment, which replaces all earlier ones.  The choice
depends on the row alone, so neither batch cuts nor restarts change it.

The exports are read again for every micro-batch.  Only those that were current
for some row of the batch are joined; in a running stream that is one or two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.relational import broadcast_if_small, latest_per_key
from rivulet.plans.access_log import COORDINATES, valid_rows, with_log_ctes
from rivulet.session import run_dir, use_utc
from rivulet.sources.topic import read_topic_stream
from rivulet.streaming.deliveries import start_once_each
from rivulet.streaming.exact_windows import emit_partitioned
from rivulet.tables import read_table

COLUMNS = [*COORDINATES, "domain", "traffic", "snapshot_ts", "user_id"]


def with_current_owner(valid: DataFrame, exports: DataFrame) -> DataFrame:
    """Add ``snapshot_ts``, the export current at each row's ``arrival_ts``
    (null before the first), and the ``user_id`` it names for the domain,
    empty when it names none.

    Of several rows for one domain in an export the highest id counts, so log
    rows are never multiplied.
    """
    first, last = valid.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    made = exports.where(F.col("snapshot_ts") <= F.lit(last))
    # The one that was current when the first row arrived, and all after it.
    since = made.where(F.col("snapshot_ts") <= F.lit(first)).select(F.max("snapshot_ts")).scalar()
    current = made.where(since.isNull() | (F.col("snapshot_ts") >= since))
    times = [F.lit(row.snapshot_ts) for row in current.select("snapshot_ts").distinct().collect()]
    latest = F.greatest(*[F.when(time <= F.col("arrival_ts"), time) for time in times], *[F.lit(None).cast("timestamp")] * 2)
    rows = valid.withColumn("snapshot_ts", latest)
    owners = latest_per_key(current, ["snapshot_ts", "domain"], "id", ["user_id"])
    return (rows.join(broadcast_if_small(owners), ["snapshot_ts", "domain"], "left")
            .withColumn("user_id", F.coalesce("user_id", F.lit(""))).select(*COLUMNS))


def run_owner_refresh(spark: SparkSession, records: DataFrame, load_exports: Callable[[], DataFrame], root: str,
                      available_now: bool = True):
    """Start (and with ``available_now`` finish) the stream.  An export has to
    be there before rows that arrive after it are processed."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid = valid_rows(batch, dedupe=False).persist()
        emit_partitioned(with_current_owner(valid, load_exports()), f"{root}/rows", batch_id)
        valid.unpersist()

    query = start_once_each(records, root, write_batch, available_now)
    if available_now:
        query.awaitTermination()
    return query


def refreshed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row that the stream has written."""
    return spark.read.parquet(f"{root}/rows").select(*COLUMNS)


def access_log_owner_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic records in ``base_dir`` with the exports beside them."""
    use_utc(spark)
    root = root or run_dir(spark, "access_log_owner_refresh")
    run_owner_refresh(spark, read_topic_stream(spark, base_dir),
                      lambda: read_table(spark, base_dir, "owner_snapshots"), root)
    return refreshed_rows(spark, root)


# Reference SQL (DuckDB).
ACCESS_LOG_OWNER_REFRESH_SQL = with_log_ctes("""
, exports AS (SELECT DISTINCT snapshot_ts FROM owner_snapshots),
owners AS (SELECT snapshot_ts, domain, arg_max(struct_pack(u := user_id), id).u AS user_id
           FROM owner_snapshots GROUP BY ALL),
dated AS (SELECT v.*, e.snapshot_ts FROM valid v ASOF LEFT JOIN exports e ON v.arrival_ts >= e.snapshot_ts)
SELECT topic, "partition", "offset", d.domain, traffic, d.snapshot_ts, coalesce(o.user_id, '') AS user_id
FROM dated d LEFT JOIN owners o ON o.snapshot_ts = d.snapshot_ts AND o.domain = d.domain
""")
