"""Small hand-made inputs with known results for the core operators."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rivulet.functions import split_fields, tokens
from rivulet.operators.relational import top_n_per_group
from rivulet.plans.log_reports import domain_traffic_sliding
from rivulet.plans.traffic import aggregate_minutes, mark_late_rows, to_documents
from rivulet.tables import LOG_RECORDS

UTC = dt.timezone.utc


def _records(spark, lines):
    """Topic records in arrival order, one second apart."""
    start = dt.datetime(2024, 1, 1, 1, 0, 0)
    rows = [("access-edge", 0, i, start + dt.timedelta(seconds=i), 0, None, line.encode())
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_RECORDS)


def _line(level, time, domain, traffic):
    return f"Mark\tCN\t{level}\t{time}\t10.0.0.1\t{domain}\t{traffic}\t"


# Made-up log lines for the test, in arrival order.
FLAGSHIP_LINES = [
    _line("E", "2024-01-01 00:00:50", "a", 100),   # latest time in its window
    _line("E", "2024-01-01 00:00:45", "a", 20),    # last to arrive in that window
    _line("M", "2024-01-01 00:00:55", "a", 999),   # dropped: level
    _line("E", "bad", "a", 7),                     # dropped: bad time
    _line("E", "2024-01-01 00:01:00", "a", 5),     # on the boundary: next window
    _line("E", "2024-01-01 00:00:58", "b", 3),     # out of order, within the bound
    _line("E", "1970-01-01 00:00:00", "b", 9),     # dropped: epoch 0
]


def test_flagship_on_hand_made_lines(spark):
    marked = mark_late_rows(_records(spark, FLAGSHIP_LINES))
    got = aggregate_minutes(marked.where(~F.col("is_late")))
    rows = sorted((int(r.window_start.replace(tzinfo=UTC).timestamp() * 1000), r.domain,
                   r.time_ms, r.traffic) for r in got.collect())
    assert rows == [(1704067200000, "a", 1704067245000, 120),
                    (1704067200000, "b", 1704067258000, 3),
                    (1704067260000, "a", 1704067260000, 5)]
    docs = {r.doc_id: json.loads(r.body) for r in to_documents(got).collect()}
    assert docs["1704067245000-a"] == {"time": "1704067245000", "domain": "a", "traffic": 120}


def test_row_behind_the_bound_is_late(spark):
    # Made-up lines: the third arrives 20 s behind the highest earlier time.
    lines = [_line("E", "2024-01-01 00:00:10", "a", 1),
             _line("E", "2024-01-01 00:01:30", "a", 2),
             _line("E", "2024-01-01 00:00:20", "a", 4)]
    marked = mark_late_rows(_records(spark, lines)).collect()
    late = [r.traffic for r in marked if r.is_late]
    assert late == [4]


def test_split_fields_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a,,b,,",), (",a",), ("",), (",,",)], "s string")
    got = [r[0] for r in df.select(split_fields(F.col("s"), ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], []]


def test_words_count_alike_in_any_case_and_spacing(spark):
    # Made-up lines: leading, trailing and double blanks, an empty line, other alphabets.
    lines = ["  Ünit unit", "ÜNIT  üNIT Unit ", "", " ", "x" * 3000, "unit"]
    words = spark.createDataFrame([(line,) for line in lines], "value string").select(
        F.explode(tokens(F.col("value"), " ", lower=True)).alias("w"))
    got = {r.w: r["count"] for r in words.groupBy("w").count().collect()}
    assert got == {"ünit": 3, "unit": 3, "x" * 3000: 1}


def test_top_n_with_ties_nulls_and_repeated_rows(spark):
    # Fewer rows than n, a tie at the cut, the same row many times, nulls as key and as value.
    groups = {"short": [9], "tie": [4, 2, 4, 4, 8], "same": [5] * 6, None: [3, 1, 2, 0], "nulls": [None, 7, None, 6]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v int").repartition(4)
    got = top_n_per_group(df, ["k"], [F.desc_nulls_last("v")], 3).collect()
    for key, values in groups.items():
        ranked = sorted((r["rank"], r.v) for r in got if r.k == key)
        best = sorted(values, key=lambda v: (v is None, -(v or 0)))[:3]
        assert ranked == list(enumerate(best, start=1))


# Made-up device readings for the test, one per micro-batch in this order
# (code, event time in ms).
TRACE = [61000, 72000, 60500, 72999, 73000, 62000, 61500, 200000]


def test_code_windows_follow_the_per_row_rule(spark, tmp_path):
    import pyarrow as pa

    from rivulet.plans.codes import mark_late_codes, parse_codes
    from rivulet.streaming.codes import CodeWindowStream
    from rivulet.tables import stream_table
    from tests.streaming_support import stage_chunks

    arrival = dt.datetime(2026, 3, 2)
    lines = pa.table({"seq": list(range(1, len(TRACE) + 1)),
                      "arrival_ts": [arrival + dt.timedelta(seconds=i) for i in range(len(TRACE))],
                      "value": [f"a,{ms}" for ms in TRACE]})
    marked = mark_late_codes(parse_codes(spark.createDataFrame(lines.to_pandas()))).collect()
    assert sorted(r.time_ms for r in marked if r.is_late) == [61500, 62000]

    folder = str(tmp_path / "in")
    stage_chunks(lines, folder, "code_events", len(TRACE), ["seq"])
    job = CodeWindowStream(spark, str(tmp_path / "out"))
    job.run_available(stream_table(spark, folder, "code_events", max_files_per_trigger=1))
    windows = sorted((int(r.window_start.replace(tzinfo=UTC).timestamp() * 1000), r.rows)
                     for r in job.summary().collect())
    # The window [60000, 63000) keeps 2 rows: the reading at 62000 arrives
    # when the highest earlier time is 73000, so 63000 <= 73000 - 10000.
    assert windows == [(60000, 2), (72000, 3), (198000, 1)]


def test_sliding_windows_are_made_once_from_slide_totals(spark, tmp_path):
    # Made-up lines with gaps shorter and longer than a window.
    minutes = {"a": [0, 0, 2, 3, 5, 11, 30], "b": [4]}
    lines = [_line("E", f"2024-01-01 00:{minute:02d}:30", domain, 1 + minute)
             for domain, at in minutes.items() for minute in at]
    _records(spark, lines).write.parquet(str(tmp_path / "log_records.parquet"))
    got = domain_traffic_sliding(spark, str(tmp_path), size_minutes=6, slide_minutes=2)
    first = dt.datetime(2024, 1, 1)
    want = {(domain, first + dt.timedelta(minutes=start), first + dt.timedelta(minutes=start + 6), sum(inside), len(inside))
            for domain, at in minutes.items() for start in range(-6, 32, 2)
            if (inside := [1 + minute for minute in at if start <= minute < start + 6])}
    rows = got.selectExpr("domain", "cast(window_start as timestamp_ntz)", "cast(window_end as timestamp_ntz)",
                          "traffic", "rows").collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
    # No aggregation holds the windows, of which there are many more than slides.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
