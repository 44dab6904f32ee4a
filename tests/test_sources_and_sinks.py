"""Collection and sequence sources, console preview, text round trips."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rivulet.sinks.console import preview
from rivulet.sinks.text import read_lines, write_lines_sharded
from rivulet.sources.sequence import from_rows, parallel_sequence_stream, split_sequence
from rivulet.sources.text import read_text_tree


def test_parallel_counters_emit_each_number_per_instance(spark):
    got = split_sequence(spark.range(0, 30).withColumnRenamed("id", "value"), 3).collect()
    per_instance = {}
    for r in got:
        per_instance.setdefault(r.instance, []).append(r.value)
    assert {k: sorted(v) for k, v in per_instance.items()} == {i: list(range(1, 11)) for i in range(3)}


def test_parallel_sequence_stream_runs(spark):
    stream = parallel_sequence_stream(spark, instances=3, rows_per_batch=4)
    query = (stream.writeStream.format("memory").queryName("counters")
             .trigger(availableNow=True).start())
    query.awaitTermination(60)
    query.stop()
    rows = spark.sql("SELECT instance, value FROM counters").collect()
    assert rows and all(1 <= r.value for r in rows)


def test_from_rows_and_preview(spark, capsys):
    # More rows than are shown, and a null.
    preview(from_rows(spark, [(None, "row-0"), *((i, f"row-{i}") for i in range(1, 9))], "n int, label string"), 5)
    shown = capsys.readouterr().out
    assert "NULL" in shown and "row-4" in shown and "row-5" not in shown


def test_sharded_text_round_trip_keeps_every_line(spark):
    lines = spark.range(0, 100).select(F.concat(F.lit("line "), F.col("id").cast("string"))
                                       .alias("line"))
    out = tempfile.mkdtemp() + "/t"
    assert write_lines_sharded(lines, out, 3) == 100
    assert sorted(r.line for r in read_lines(spark, out).collect()) == sorted(
        f"line {i}" for i in range(100))
    # Overwrite replaces the earlier content.
    assert write_lines_sharded(lines.limit(10), out, 3) == 10
    assert read_lines(spark, out).count() == 10


def test_gzip_text_read_by_extension(spark):
    out = tempfile.mkdtemp() + "/gz"
    spark.range(0, 50).select(F.col("id").cast("string").alias("value")).write.option(
        "compression", "gzip").text(out)
    assert sorted(int(r.value) for r in read_text_tree(spark, out).collect()) == list(range(50))


def test_cells_round_trip(spark, tmp_path):
    from rivulet.sinks.cells import to_cells, write_cells
    from rivulet.sources.cells import scan_cells
    # Made-up students for the test; the second version of row 1 wins.
    students = spark.createDataFrame([("1", "Ann", 20, 10), ("2", "Bo", 30, 10), ("1", "Ann", 21, 20)],
                                     "id string, name string, age int, v long")
    cells = to_cells(students, F.col("id"), "o", {"name": F.col("name"),
                                                   "age": F.col("age").cast("string")}, F.col("v"))
    path = str(tmp_path / "cells")
    write_cells(cells, path)
    got = sorted(map(tuple, scan_cells(spark.read.parquet(path), "o", ["name", "age"]).collect()))
    assert got == [("1", "Ann", "21"), ("2", "Bo", "30")]


def test_union_all_keeps_duplicates(spark):
    from rivulet.operators.relational import union_all
    a = spark.createDataFrame([(1,), (2,)], "x int")
    assert sorted(r.x for r in union_all(a, a, a).collect()) == [1, 1, 1, 2, 2, 2]


def test_clean_rows_of_a_parsed_table(spark, small_dir):
    from rivulet.plans.access_log import clean_rows, load_records, parse_records, valid_rows
    records = load_records(spark, small_dir)
    got = sorted(map(tuple, clean_rows(parse_records(records)).collect()))
    assert got == sorted(map(tuple, valid_rows(records).collect()))


def test_streaming_publish_and_console(spark, tmp_path):
    from rivulet.sinks.console import console_stream
    from rivulet.sinks.topic import publish_stream, to_messages
    from rivulet.tables import stream_table
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = stream_table(spark, data, "word_lines")
    messages = to_messages(lines, "words", F.col("source"), F.col("value"))
    query = publish_stream(messages, str(tmp_path / "ckpt"), path=str(tmp_path / "topic"))
    query.processAllAvailable()
    query.stop()
    published = spark.read.parquet(str(tmp_path / "topic"))
    assert published.count() == spark.read.parquet(os.path.join(data, "word_lines.parquet")).count()
    # The console sink prints from the JVM; check that it consumed the rows.
    shown = console_stream(lines.select("value"), rows=2)
    shown.processAllAvailable()
    consumed = sum(p["numInputRows"] for p in shown.recentProgress)
    shown.stop()
    assert consumed == published.count()


def test_messages_are_utf8_key_and_value(spark):
    from rivulet.sinks.topic import to_messages
    df = spark.createDataFrame([("café.example", "line")], "d string, v string")
    row = to_messages(df, "out", F.col("d"), F.col("v")).first()
    assert (row.topic, bytes(row.key), bytes(row.value)) == ("out", "café.example".encode(), b"line")


def test_text_line_stream_reads_arriving_files(spark, tmp_path):
    from rivulet.sources.text import stream_text_lines
    folder = tmp_path / "lines"
    folder.mkdir()
    # Two lines alike, one empty, and no line break at the end.
    (folder / "a.txt").write_text("7;on\n\n7;on\n")
    query = (stream_text_lines(spark, str(folder), max_files_per_trigger=1).writeStream
             .format("memory").queryName("arriving_lines")
             .option("checkpointLocation", str(tmp_path / "ckpt")).start())
    query.processAllAvailable()
    (folder / "b.txt").write_text("8;off")
    query.processAllAvailable()
    query.stop()
    got = sorted(r.value for r in spark.sql("SELECT value FROM arriving_lines").collect())
    assert got == ["", "7;on", "7;on", "8;off"]
