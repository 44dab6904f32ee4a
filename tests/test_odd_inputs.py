"""Values that once failed a job or changed its result."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.functions.numbers import strict_long
from rivulet.plans.codes import MAX_TIMESTAMP_MILLIS, mark_late_codes, parse_codes
from rivulet.sources.cells import scan_cells


def test_number_before_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",), (" 12",)], "s string")
    assert [r[0] for r in df.select(strict_long(F.col("s"))).collect()] == [12, None, None]


def test_extreme_event_times_are_kept_and_fail_nothing(spark):
    times = [-2 ** 63, -MAX_TIMESTAMP_MILLIS, 0, 20_000, MAX_TIMESTAMP_MILLIS, 2 ** 63 - 1]
    lines = spark.createDataFrame([(i, f"dev-01,{t}") for i, t in enumerate(times)], "seq long, value string")
    codes = parse_codes(lines.withColumn("arrival_ts", F.current_timestamp()))
    assert codes.count() == len(times)
    late = mark_late_codes(codes).select("time_ms", "is_late").collect()
    assert sorted(tuple(r) for r in late) == [(t, False) for t in times[1:-1]]


def test_cells_keep_keys_without_wanted_qualifiers_and_bad_bytes(spark):
    cells = spark.createDataFrame([("a", "o", "other", bytearray(b"1"), 1), ("b", "o", "name", bytearray(b"x\xff"), 1)],
                                  "row_key string, family string, qualifier string, value binary, version long")
    assert {r.row_key: r.name for r in scan_cells(cells, "o", ["name"]).collect()} == {"a": None, "b": "x�"}
