"""Streams built on the access log and the readings give the same result for
any batch cut and across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rivulet.plans.traffic import domain_traffic_backfill
from rivulet.streaming.flagship import DOMAIN_TRAFFIC_CORRECTIONS_SQL
from rivulet.streaming.profiles import READING_WINDOW_PROFILE_SQL, reading_window_profile
from rivulet.streaming.refresh import (
    ACCESS_LOG_OWNER_REFRESH_SQL,
)
from rivulet.streaming.sliding import DOMAIN_TRAFFIC_SLIDING_STREAM_SQL
from rivulet.tables import read_table
from tests.oracle import assert_matches
from tests.streaming_support import stage_chunks

ORDER = ["timestamp", "topic", "partition", "offset"]


def _halves(base_dir: str, name: str, order: list[str], copies: int = 0) -> tuple[pa.Table, pa.Table]:
    """A table cut in two in its order; the second part repeats some rows of the first."""
    table = pq.read_table(os.path.join(base_dir, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    half = table.num_rows // 2 + 1
    return table.slice(0, half), table.slice(half - copies)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_whole_window_functions_after_a_restart(spark, small_dir):
    def ends(rows):
        """First and last value of a window, and a row for each null-free value above 900."""
        values = rows["value"].tolist()
        return [("ends", int(values[0]), int(values[-1])), *(("high", int(v), int(v)) for v in values if v > 900)]

    staged, roots = tempfile.mkdtemp(), [tempfile.mkdtemp(), tempfile.mkdtemp()]
    for i, part in enumerate(_halves(small_dir, "keyed_readings", ["seq"])):
        stage_chunks(part, staged, "keyed_readings", 1, ["seq"], start_index=i)
        profile = reading_window_profile(spark, staged, root=roots[0])
        own = reading_window_profile(spark, staged, ends, "kind string, first long, last long", roots[1])
    assert_matches(profile, READING_WINDOW_PROFILE_SQL, small_dir)
    assert_matches(own, """
        WITH r AS (SELECT *, to_timestamp(floor(epoch(arrival_ts) / 5) * 5) AS window_start
                   FROM keyed_readings WHERE value IS NOT NULL)
        SELECT window_start, 'ends' AS kind, arg_min(value, seq)::BIGINT AS first, arg_max(value, seq)::BIGINT AS last
        FROM r GROUP BY window_start
        UNION ALL SELECT window_start, 'high', value, value FROM r WHERE value > 900""", small_dir)
