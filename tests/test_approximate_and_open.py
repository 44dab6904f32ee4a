"""Jobs whose result is approximate or partly open, checked against exact
brute-force answers within their stated tolerances."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from rivulet.plans import log_reports, traffic, topic_io
from rivulet.plans.access_log import load_records, valid_rows


def test_distinct_ip_estimates_within_tolerance(spark, mid_dir):
    got = {(r.domain, r.hour_start): r.ips_estimate for r in
           log_reports.approx_distinct_ips_per_domain_hour(spark, mid_dir).collect()}
    valid = valid_rows(load_records(spark, mid_dir), extra=("ip",))
    exact_df = (valid.groupBy("domain", F.date_trunc("hour", "event_ts").alias("hour_start"))
                .agg(F.count_distinct(F.when(F.col("ip") != "-", F.col("ip"))).alias("n")))
    exact = {(r.domain, r.hour_start): r.n for r in exact_df.collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items()
                if (n == 0 and got[k] == 0) or (n > 0 and abs(got[k] - n) <= 0.05 * n))
    assert all(got[k] == 0 for k, n in exact.items() if n == 0)
    assert close >= 0.95 * len(exact)


def test_quantiles_within_rank_tolerance(spark, mid_dir):
    got = log_reports.traffic_quantiles_per_domain_day(spark, mid_dir).collect()
    valid = valid_rows(load_records(spark, mid_dir))
    groups = (valid.groupBy("domain", F.to_date("event_ts").alias("event_date"))
              .agg(F.sort_array(F.collect_list("traffic")).alias("v")).collect())
    values = {(r.domain, r.event_date): r.v for r in groups}
    assert len(got) == len(values)
    for row in got:
        ordered = values[(row.domain, row.event_date)]
        n = len(ordered)
        assert row.rows == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert value in ordered[lo - 1:hi], (row, q)


def test_sample_minutes_are_real_minutes(spark, small_dir):
    got = log_reports.sample_minutes_per_domain(spark, small_dir).collect()
    totals = {(r.domain, r.window_start): r.traffic
              for r in traffic.minute_totals(load_records(spark, small_dir)).collect()}
    per_domain: dict[str, int] = {}
    for domain, _ in totals:
        per_domain[domain] = per_domain.get(domain, 0) + 1
    assert len({(r.domain, r.window_start) for r in got}) == len(got)
    assert all(totals[(r.domain, r.window_start)] == r.traffic for r in got)
    counts: dict[str, int] = {}
    for r in got:
        counts[r.domain] = counts.get(r.domain, 0) + 1
    assert counts == {d: min(2, n) for d, n in per_domain.items()}


def test_backfill_rerun_replaces_dates(spark, small_dir):
    path = tempfile.mkdtemp() + "/backfill"
    first = sorted(map(tuple, traffic.domain_traffic_backfill(spark, small_dir, path).collect()))
    second = sorted(map(tuple, traffic.domain_traffic_backfill(spark, small_dir, path).collect()))
    assert first == second
    assert len(second) == len(set(second))


def test_sharded_text_sink_counts_and_files(spark, small_dir):
    import os
    out = tempfile.mkdtemp() + "/lines"
    back = topic_io.text_sink_sharded_count(spark, small_dir, output=out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 3
    from rivulet.sinks.text import write_lines_sharded
    lines = back.select("line")
    again = tempfile.mkdtemp() + "/again"
    assert write_lines_sharded(lines, again, 3) == back.count()


def test_documents_of_flagship(spark, small_dir):
    import json
    docs = traffic.domain_traffic_documents(spark, small_dir, tempfile.mkdtemp() + "/docs")
    rows = traffic.domain_traffic_per_minute(spark, small_dir).collect()
    by_id = {r.doc_id: json.loads(r.body) for r in docs.collect()}
    assert len(by_id) == len(rows)
    for r in rows:
        body = by_id[f"{r.time_ms}-{r.domain}"]
        assert body == {"time": str(r.time_ms), "domain": r.domain, "traffic": r.traffic}


def test_ingest_writes_typed_rows_and_quarantine(spark, small_dir):
    from rivulet.plans.access_log import (
        ingest_access_log, parse_records, quarantine_records, read_quarantine)
    root = tempfile.mkdtemp() + "/ingest"
    typed = ingest_access_log(spark, small_dir, root)
    records = load_records(spark, small_dir)
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, parse_records(records).collect()))
    stored = read_quarantine(spark, root)
    assert sorted(map(tuple, stored.collect())) == sorted(
        map(tuple, quarantine_records(records).select(*stored.columns).collect()))
    assert stored.count() > 0


def test_late_rows_metric_counts_the_rows(spark, small_dir):
    late, observation = traffic.late_rows_observed(spark, small_dir)
    rows = late.collect()
    assert observation.get["dropped_rows"] == len(rows) > 0
