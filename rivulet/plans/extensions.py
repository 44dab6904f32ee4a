"""Jobs that run user code through the extension points: a row function,
predicate and key selector over the access log; a flat map over text lines;
a per-partition resource over student lines; a window fold over readings;
a user-defined stream source and a user-defined row sink."""

from __future__ import annotations

import re

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.extend import (
    filter_with,
    flat_map,
    fold_windows,
    key_by,
    map_partitions,
    row_function,
)
from rivulet.plans.access_log import load_records, parse_records
from rivulet.plans.students import parse_students
from rivulet.session import run_dir, ship_package, use_utc
from rivulet.streaming import custom
from rivulet.streaming.custom import RowSink, TableStreamSource
from rivulet.tables import KEYED_READINGS, read_table, stream_table, table_path

# Traffic classes of the example row function: upper bounds (exclusive).
TRAFFIC_CLASSES = [(1_000, "small"), (1_000_000, "medium")]


def traffic_class(traffic: pd.Series) -> pd.Series:
    """Example user row function: bucket per-line traffic into classes."""
    out = pd.Series("large", index=traffic.index, dtype=object)
    for bound, name in reversed(TRAFFIC_CLASSES):
        out[traffic < bound] = name
    return out


def is_error_level(level: pd.Series) -> pd.Series:
    """Example user predicate: error-level lines."""
    return level == "E"


def site_of(domain: pd.Series) -> pd.Series:
    """Example user key selector: the last two labels of the domain."""
    return domain.str.split(".").str[-2:].str.join(".")


def user_function_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply a user row function, predicate and key selector to the parsed
    access log."""
    ship_package(spark)
    parsed = parse_records(load_records(spark, base_dir))
    kept = filter_with(parsed, is_error_level, "level")
    keyed = key_by(kept, site_of, "domain", key_col="site")
    classify = row_function(traffic_class, "string")
    return keyed.select("topic", "partition", "offset", "site", "domain", "traffic",
                        classify(F.col("traffic")).alias("traffic_class"))


FLAT_MAP_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("word", T.StringType()),
])


def words_of_line(row: dict):
    """Example user flat map: the lower-cased words of a line, with their
    positions; an empty line emits nothing."""
    sep = "," if row["source"] == "socket" else " "
    tokens = [t for t in row["value"].split(sep) if t]
    for position, token in enumerate(tokens, start=1):
        yield row["line_id"], position, token.lower()


def user_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the example user flat map over every text line."""
    ship_package(spark)
    lines = read_table(spark, base_dir, "word_lines").select("line_id", "source", "value")
    return flat_map(lines, words_of_line, FLAT_MAP_SCHEMA)


class StudentParser:
    """Example per-partition resource: compiled patterns and a row counter,
    standing in for a connection opened once per partition."""

    def __init__(self):
        self.blanks = re.compile(" +")
        self.integer = re.compile(r"[+-]?[0-9]+\Z")
        self.rows = 0

    def close(self) -> None:
        self.rows = -1


RESOURCE_SCHEMA = "line_id bigint, id bigint, name string, age int, parser_rows bigint"
INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def parse_with(parser: StudentParser, batch: pd.DataFrame) -> pd.DataFrame:
    """Valid ``id name age`` lines: exactly three blank-separated tokens,
    a 64-bit id and a 32-bit age."""
    rows = []
    for line_id, value in zip(batch["line_id"], batch["value"]):
        parser.rows += 1
        tokens = parser.blanks.split(value.strip(" "))
        if len(tokens) != 3:
            continue
        sid, name, age = tokens
        if not (parser.integer.match(sid) and parser.integer.match(age)):
            continue
        sid_v, age_v = int(sid), int(age)
        if INT64[0] <= sid_v <= INT64[1] and INT32[0] <= age_v <= INT32[1]:
            rows.append((line_id, sid_v, name, age_v, parser.rows))
    return pd.DataFrame(rows, columns=["line_id", "id", "name", "age", "parser_rows"])


def per_partition_resource_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse student lines with a parser opened once per partition."""
    ship_package(spark)
    lines = read_table(spark, base_dir, "student_lines").select("line_id", "value")
    return map_partitions(lines, StudentParser, parse_with, StudentParser.close, RESOURCE_SCHEMA)


def larger_magnitude(a: int, b: int) -> int:
    """Example user fold: keep the reading with the larger magnitude (the
    later one on a tie)."""
    return a if abs(a) > abs(b) else b


def user_window_fold(spark: SparkSession, base_dir: str, seconds: int = 5) -> DataFrame:
    """Fold each key's readings per processing-time window with a user
    function."""
    use_utc(spark)
    ship_package(spark)
    readings = read_table(spark, base_dir, "keyed_readings")
    return fold_windows(readings, ["key"], "arrival_ts", seconds, "value",
                        larger_magnitude, result_type="bigint", then_by=("seq",))


def custom_stream_source(spark: SparkSession, base_dir: str, partitions: int = 4,
                         output: str | None = None) -> DataFrame:
    """Stream the readings table through the user-defined parallel source
    and return everything it delivered."""
    ship_package(spark)
    # The source's planning process may not have this package installed;
    # its classes travel by value instead.
    cloudpickle.register_pickle_by_value(custom)
    spark.dataSource.register(TableStreamSource)
    out = output or run_dir(spark, "custom_stream_source")
    stream = (spark.readStream.format("table_stream").schema(KEYED_READINGS)
              .option("path", table_path(base_dir, "keyed_readings"))
              .option("partitions", str(partitions)).load())
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start(f"{out}/rows"))
    query.awaitTermination()
    return spark.read.schema(KEYED_READINGS).parquet(f"{out}/rows")


SINK_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])


def custom_row_sink(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Deliver parsed student lines to the user-defined row sink, then read
    what it stored."""
    ship_package(spark)
    out = output or run_dir(spark, "custom_row_sink")
    folder = f"{out}/rows"
    students = parse_students(stream_table(spark, base_dir, "student_lines"))
    query = (students.select("line_id", "id", "name", "age").writeStream
             .foreach(RowSink(folder))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SINK_SCHEMA).json(folder)
