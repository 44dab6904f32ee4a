"""Streams that stop, go on and are replayed: topic reads, database appends,
summaries kept from batch to batch, and values read from saved state."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest

from rivulet.plans import topic_io
from rivulet.tables import LOG_RECORDS, read_table
from tests.oracle import assert_matches
from tests.streaming_support import stage_chunks

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
NOON = dt.datetime(2026, 3, 5, 12)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _stage(base_dir, folder, name, order, part, parts=2):
    """Put one of several equal parts of a table into a folder."""
    table = pq.read_table(os.path.join(base_dir, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    size = -(-table.num_rows // parts)
    stage_chunks(table.slice(part * size, size), folder, name, 2, order, start_index=2 * part)


def _record(partition: int, offset: int, minute: int) -> tuple:
    """A made-up record that arrives some minutes after noon."""
    return ("t", partition, offset, NOON.replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute), 0, None,
            bytearray(b"line %d \xff" % offset))


@pytest.mark.parametrize("start,first", [
    ("earliest", {(0, 0), (0, 1), (0, 2), (1, 5)}), ("latest", set()),
    # The record at offset 2 is older than the start but comes after it.
    (NOON + dt.timedelta(minutes=5), {(0, 1), (0, 2)}),
    ((NOON + dt.timedelta(hours=8, minutes=5)).replace(tzinfo=dt.timezone(dt.timedelta(hours=8))), {(0, 1), (0, 2)})])
def test_topic_is_read_from_a_start_and_goes_on(spark, start, first):
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    stored = [_record(0, 0, 0), _record(0, 1, 5), _record(0, 2, 4), _record(1, 5, 1), _record(0, 1, 5)]
    pq.write_table(spark.createDataFrame(stored, LOG_RECORDS).toArrow(), f"{folder}/log_records-1.parquet")
    got = topic_io.run_topic_read(spark, folder, start, root).collect()
    assert {(r.partition, r.offset) for r in got} == first and len(got) == len(first)
    assert all(r.line == f"line {r.offset} �" for r in got)
    # A copy, new records and a new partition arrive; the start says nothing any more.
    later = [_record(0, 2, 4), _record(0, 3, 9), _record(1, 6, 9), _record(2, 0, 1)]
    pq.write_table(spark.createDataFrame(later, LOG_RECORDS).toArrow(), f"{folder}/log_records-2.parquet")
    got = [(r.partition, r.offset) for r in topic_io.run_topic_read(spark, folder, "earliest", root).collect()]
    assert sorted(got) == sorted(first | {(0, 3), (1, 6), (2, 0)})


def test_messages_after_a_restart(spark, small_dir):
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    for part in range(2):
        _stage(small_dir, folder, "log_records", ["timestamp", "topic", "partition", "offset"], part)
        topic_io.run_log_lines_to_topic(spark, folder, root, files_per_batch=1)
    assert_matches(spark.read.parquet(f"{root}/messages").select("topic", "key", "value"),
                   topic_io.LOG_LINES_TO_TOPIC_SQL, small_dir)
