"""Explicit schemas of the service's raw tables, and a reader for them.

Nothing is inferred from data: every table is read with its declared schema,
so a column that changes type fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Access-log messages in the layout of a message-topic record.
LOG_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Domain ownership rows from the relational database.
USER_DOMAIN = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Full exports of the ownership table; rows of one export share its time.
OWNER_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("domain", T.StringType()),
])

# Lines of person CSV files as stored.
PEOPLE_CSV = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Text lines of the socket and file feeds.
WORD_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Student records sent as "id name age" text lines.
STUDENT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Wide-column student table, one row per cell version.
STUDENT_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("version", T.LongType()),
])

# Device code readings as "code,time_ms" text lines.
CODE_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Integer readings per key.
KEYED_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("key", T.LongType()),
    T.StructField("value", T.IntegerType()),
])

SCHEMAS = {
    "log_records": LOG_RECORDS,
    "user_domain": USER_DOMAIN,
    "owner_snapshots": OWNER_SNAPSHOTS,
    "people_csv": PEOPLE_CSV,
    "word_lines": WORD_LINES,
    "student_lines": STUDENT_LINES,
    "student_cells": STUDENT_CELLS,
    "code_events": CODE_EVENTS,
    "keyed_readings": KEYED_READINGS,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of one table in ``base_dir``: a Parquet file or a folder of them."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema.

    With ``spread``, a scan that yields fewer splits than the session has
    cores (a small table in few row groups) is round-robin repartitioned
    so per-row work uses every core; a large table already yields enough
    splits and is left alone, so no shuffle is added at scale.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread_over_cores(df) if spread else df


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin repartition ``df`` when it has fewer partitions than the
    session has cores, so costly per-row work uses all of them; a large
    input already has enough partitions and is returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_arrived(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """What has arrived so far of a table that ``stream_arriving`` reads."""
    try:
        return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # An empty table if only its files are missing, an error if the folder is.
        return spark.read.schema(schema).option("pathGlobFilter", f"{name}*.parquet").parquet(base_dir)


def stream_arriving(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table whose files arrive in ``base_dir``.

    Everything named like the table (``name.parquet`` or ``name-*.parquet``)
    belongs to it: single files, and folders with the part files of one write.
    """
    # The pattern below would wait for a missing folder; this fails.
    read_arrived(spark, base_dir, name, schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of ``base_dir`` as a stream with its declared schema."""
    return stream_arriving(spark, base_dir, name, SCHEMAS[name], max_files_per_trigger)
