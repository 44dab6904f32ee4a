"""Rows from literals, and counting sequences as streams.

``from_rows`` builds a small DataFrame with an explicit schema.  The
sequence streams count 1, 2, 3, ... at a fixed rate: ``sequence_stream`` as
one counter, ``parallel_sequence_stream`` as ``instances`` independent
counters that each emit every number once (so each number appears
``instances`` times), on Spark's rate sources.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of literal rows with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def sequence_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """1, 2, 3, ... at ``rows_per_second`` (column ``value``)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(F.col("timestamp"), (F.col("value") + 1).alias("value"))


def parallel_sequence_stream(spark: SparkSession, instances: int,
                             rows_per_batch: int = 1) -> DataFrame:
    """``instances`` counters, each emitting 1, 2, 3, ...; ``instance``
    tells them apart.  Built on the micro-batch rate source, whose values
    are split into ``instances`` interleaved runs."""
    rate = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rows_per_batch * instances)
            .option("numPartitions", instances).load())
    return rate.select(
        F.pmod(F.col("value"), F.lit(instances)).cast("int").alias("instance"),
        (F.floor(F.col("value") / instances) + 1).alias("value"),
        F.col("timestamp"))


def split_sequence(values: DataFrame, instances: int) -> DataFrame:
    """The batch form of the parallel counters over a ``value`` range
    starting at 0: instance and number of each value."""
    return values.select(
        F.pmod(F.col("value"), F.lit(instances)).cast("int").alias("instance"),
        (F.floor(F.col("value") / instances) + 1).alias("value"))
