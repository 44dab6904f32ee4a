"""User-code jobs checked against the same logic written with built-in
column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.operators import extend
from rivulet.plans import extensions, readings
from rivulet.plans.access_log import load_records, parse_records
from rivulet.tables import read_table


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_user_function_apply_matches_expressions(spark, small_dir):
    got = extensions.user_function_apply(spark, small_dir)
    parsed = parse_records(load_records(spark, small_dir)).where(F.col("level") == "E")
    labels = F.split("domain", r"\.")
    site = F.concat_ws(".", F.slice(labels, -2, 2))
    cls = (F.when(F.col("traffic") < 1000, "small")
           .when(F.col("traffic") < 1_000_000, "medium").otherwise("large"))
    want = parsed.select("topic", "partition", "offset", site.alias("site"), "domain",
                         "traffic", cls.alias("traffic_class"))
    assert rows(got) == rows(want)


def test_flat_map_emits_nothing_for_empty_lines(spark):
    # Made-up lines for the test: one empty, one with two tokens.
    lines = spark.createDataFrame([(1, "file", ""), (2, "socket", "a,,B")],
                                  "line_id long, source string, value string")
    from rivulet.operators.extend import flat_map
    got = flat_map(lines, extensions.words_of_line, extensions.FLAT_MAP_SCHEMA)
    assert rows(got) == [(2, 1, "a"), (2, 2, "b")]


def test_resource_opened_once_per_partition(spark):
    from rivulet.operators.extend import map_partitions
    df = spark.range(0, 1000, numPartitions=4).withColumnRenamed("id", "x")

    def process(resource, batch):
        resource["rows"] += len(batch)
        return batch.assign(opened=resource["id"])

    opened = []

    def open_resource():
        import uuid
        return {"id": uuid.uuid4().hex, "rows": 0}

    got = map_partitions(df, open_resource, process, lambda r: opened.append(r),
                         "x long, opened string")
    per_partition = got.groupBy(F.spark_partition_id().alias("p")).agg(
        F.count_distinct("opened").alias("n")).collect()
    assert all(r.n == 1 for r in per_partition)
    assert got.select("opened").distinct().count() == 4


def test_user_window_fold_matches_brute_force(spark, small_dir):
    got = extensions.user_window_fold(spark, small_dir)
    df = read_table(spark, small_dir, "keyed_readings").toPandas()
    df["window_start"] = df["arrival_ts"].dt.floor("5s")
    want = []
    for (key, start), grp in df.sort_values("arrival_ts", kind="stable").groupby(
            ["key", "window_start"]):
        acc = None
        for v in grp["value"].dropna().astype(int):
            acc = v if acc is None else extensions.larger_magnitude(acc, v)
        want.append((key, start.to_pydatetime().replace(tzinfo=None), acc))
    got_rows = sorted((r.key, r.window_start, r.folded) for r in got.collect())
    assert got_rows == sorted(want, key=lambda r: (r[0], r[1]))


def test_custom_stream_source_delivers_table(spark, small_dir):
    got = extensions.custom_stream_source(spark, small_dir, partitions=3)
    want = read_table(spark, small_dir, "keyed_readings")
    assert rows(got) == rows(want)


@pytest.mark.parametrize("branch,other", [("even", "odd"), ("odd", "even")])
def test_branches_partition_non_null_readings(spark, small_dir, branch, other):
    from rivulet.operators.relational import select_route
    tagged = readings.route_readings(read_table(spark, small_dir, "keyed_readings"))
    one = select_route(tagged, branch).count()
    two = select_route(tagged, other).count()
    non_null = read_table(spark, small_dir, "keyed_readings").where("value IS NOT NULL").count()
    assert one + two == non_null


def test_ship_file_refuses_oversized_files(spark, tmp_path):
    from rivulet.operators.extend import ship_file
    big = tmp_path / "lookup.tsv"
    big.write_text("a\tb\n" * 100)
    with pytest.raises(ValueError):
        ship_file(spark, str(big), max_bytes=10)


def test_folder_is_shipped_as_one_file(spark, scratch_dir):
    # Made-up folder: two parts, the first without a last line break, and a marker file.
    for name, text in [("part-0", "a\tone"), ("part-1", "b\ttwo\n"), ("_SUCCESS", "")]:
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    shipped = extend.ship_file(spark, f"file://{scratch_dir}")
    with open(extend.SparkFiles.get(shipped), encoding="utf-8") as file:
        assert file.read().split() == ["a", "one", "b", "two"]


@pytest.mark.parametrize("max_bytes", [1000, 0])
def test_file_lookup_shipped_or_joined(spark, scratch_dir, max_bytes):
    # Made-up file: a value with a tab, an empty value, a line without a tab, an empty line.
    with open(f"{scratch_dir}/owners.txt", "w", encoding="utf-8") as file:
        file.write("a\tone\tmore\nb\t\nc\n\nd\tfour\n")
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "z"), (6, None)], "n int, k string")
    got = extend.lookup_file(df, "k", f"{scratch_dir}/owners.txt", "owner", "nobody", max_bytes)
    assert got.columns == ["n", "k", "owner"]
    assert {r.n: r.owner for r in got.collect()} == {1: "one\tmore", 2: "one\tmore", 3: "", 4: "", 5: "nobody", 6: "nobody"}
