"""Reading a corpus and keeping intermediate tables on shared storage."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_dir, ship_package
from rivulet.tables import table_path

#: A word of plain text: anything but a space or the ASCII controls tab to
#: carriage return.
WORD = r"[^\x20\x09-\x0D]+"


#: Most rows and bytes that Spark hands to a Python task at once.  Texts are
#: long, and Spark's defaults would take much memory on both sides.
BATCH_ROWS, BATCH_BYTES = 2000, 16 << 20


def small_batches(spark: SparkSession) -> None:
    """Let Spark send texts to Python tasks in batches of bounded memory."""
    for setting, most in [("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS),
                          ("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)]:
        if not 0 < int(re.sub("[bB]$", "", spark.conf.get(setting))) <= most:
            spark.conf.set(setting, most)


def corpus(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """One table of a corpus folder."""
    ship_package(spark)
    return spark.read.parquet(table_path(base_dir, name))


#: Whether Spark deletes the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the shared storage and read it back.

    This cuts the lineage: what follows survives the loss of an executor
    without computing ``df`` again, later plans know its true size, and the
    shuffle files behind it go at once.
    """
    spark = df.sparkSession
    path = run_dir(spark, "llm", name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, True)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
