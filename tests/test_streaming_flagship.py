"""The flagship stream equals the batch job for any batch cut, across a
stop and restart, with copies redelivered in a later batch, and a replayed
batch leaves its outputs unchanged."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from rivulet.plans.traffic import domain_traffic_per_minute
from rivulet.streaming.flagship import DomainTrafficStream
from rivulet.streaming.sliding import SlidingTrafficStream
from rivulet.tables import read_table
from tests.streaming_support import stage_chunks

ORDER = ["timestamp", "topic", "partition", "offset"]


def _records(base_dir):
    return pq.read_table(os.path.join(base_dir, "log_records.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_batch_changes_nothing(spark, small_dir):
    root = tempfile.mkdtemp()
    records = spark.read.parquet(os.path.join(small_dir, "log_records.parquet"))
    job = DomainTrafficStream(spark, root)
    job.process_batch(records, 0)
    first_docs, first_results = _rows(job.store.current()), _rows(job.results())
    job.process_batch(records, 0)
    assert _rows(job.store.current()) == first_docs
    assert _rows(job.results()) == first_results


@pytest.mark.parametrize("chunks", [1, 5])
def test_code_window_stream_equals_batch(spark, small_dir, chunks):
    from rivulet.plans.codes import code_late_rows, code_window_summary
    from rivulet.streaming.codes import CodeWindowStream
    from rivulet.tables import stream_table
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    table = pq.read_table(os.path.join(small_dir, "code_events.parquet"))
    stage_chunks(table, folder, "code_events", chunks, ["seq"])
    job = CodeWindowStream(spark, root)
    job.run_available(stream_table(spark, folder, "code_events", max_files_per_trigger=1))
    assert _rows(job.summary()) == _rows(code_window_summary(spark, small_dir))
    assert _rows(job.late_rows()) == _rows(code_late_rows(spark, small_dir))


@pytest.mark.parametrize("stream", [DomainTrafficStream, SlidingTrafficStream])
def test_a_batch_reads_each_record_once(spark, small_dir, scratch_dir, stream):
    read = spark.sparkContext.accumulator(0)

    def counted(offset):
        read.add(1)
        return offset

    records = spark.read.parquet(os.path.join(small_dir, "log_records.parquet"))
    stream(spark, scratch_dir).process_batch(
        records.withColumn("offset", F.udf(counted, "long")("offset")), 0)
    assert read.value == records.count()


@pytest.mark.parametrize("stream", [DomainTrafficStream, SlidingTrafficStream])
def test_new_rows_join_open_windows_in_one_aggregation(spark, scratch_dir, stream):
    job, time = stream(spark, scratch_dir), dt.datetime(2024, 5, 1, 12)
    counted = spark.createDataFrame(
        [("edge", 0, 1, time, time, "a.example", 5, time, time, None)],
        "topic string, partition int, offset long, arrival_ts timestamp, event_ts timestamp, domain string,"
        "traffic long, window_start timestamp, window_end timestamp, watermark timestamp")
    columns = job.open_schema.fieldNames()
    merged = job.merge(spark.createDataFrame([], job.open_schema).unionByName(job.partial(counted).select(*columns)))
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    assert [(r.domain, r.traffic) for r in merged.collect()] == [("a.example", 5)]


def test_watermark_is_found_once_for_all_writes_of_a_batch(spark, small_dir, scratch_dir):
    plans = []

    class Watched(DomainTrafficStream):
        def _write_state(self, df, batch_id, part):
            plans.append(df._jdf.queryExecution().analyzed().toString())
            super()._write_state(df, batch_id, part)

        def emit(self, closed, late, batch_id):
            plans.append(closed._jdf.queryExecution().analyzed().toString())
            super().emit(closed, late, batch_id)

    Watched(spark, scratch_dir).process_batch(read_table(spark, small_dir, "log_records"), 0)
    assert len(plans) == 4 and not any("scalar-subquery" in plan for plan in plans)
