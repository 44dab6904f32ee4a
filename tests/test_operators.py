"""Operators against brute force on generated rows with a hot group: one
arrival second or one key holding a large share of the rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rivulet.operators.lateness import mark_late, time_bucket
from rivulet.operators.relational import keep_where, latest_per_key


def _events(n=600, seed=7):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        # A third of the rows arrive in the same second (a burst).
        arrival = base + dt.timedelta(seconds=5 if i % 3 == 0 else rng.randint(0, 40))
        event = arrival - dt.timedelta(seconds=rng.choice([0, 1, 2, 15, 70, 300]))
        rows.append((arrival, "t", i % 4, i, event, rng.randint(-5, 50)))
    return rows


def _brute_late(rows, window=60, delay=10):
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3]))
    high, out = None, {}
    for r in ordered:
        start = r[4].replace(second=0, microsecond=0) if window == 60 else None
        end = start + dt.timedelta(seconds=window)
        out[r[3]] = high is not None and end <= high - dt.timedelta(seconds=delay)
        high = r[4] if high is None else max(high, r[4])
    return out


def test_lateness_with_burst_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "arrival_ts timestamp, topic string, partition int, "
                                     "offset long, event_ts timestamp, traffic long")
    start = F.date_trunc("minute", "event_ts")
    df = df.withColumn("window_end", start + F.expr("INTERVAL 60 SECONDS"))
    order = ["arrival_ts", "topic", "partition", "offset"]
    want = _brute_late(rows)
    for materialize in (True, False):
        marked = mark_late(df, "event_ts", order, F.col("window_end"), 10,
                           time_bucket(F.col("arrival_ts")), materialize=materialize,
                           rank_col="rank")
        got = {r.offset: r.is_late for r in marked.collect()}
        assert got == want
        ranks = sorted((r.arrival_ts, r.topic, r.partition, r.offset, r.rank)
                       for r in marked.collect())
        assert [r[4] for r in ranks] == list(range(len(rows)))


def test_latest_per_key_keeps_null_values(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("b", 1, "y")],
                               "k string, v long, u string")
    got = sorted(map(tuple, latest_per_key(df, ["k"], "v", ["v", "u"]).collect()))
    assert got == [("a", 2, None), ("b", 1, "y")]


def test_keep_where_equals_filter(spark):
    df = spark.range(0, 100).withColumn("even", F.col("id") % 2 == 0)
    assert sorted(r.id for r in keep_where(df, F.col("even"), ["id"]).collect()) == list(
        range(0, 100, 2))
