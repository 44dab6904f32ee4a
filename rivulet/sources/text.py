"""Plain and gzip text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_tree(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Lines of every text file under ``path``.

    With ``recursive`` the whole folder tree is read; otherwise only files
    directly in ``path``.  Files named ``*.gz`` are decompressed by their
    extension (one task per gzip file, since gzip cannot be split).
    """
    return spark.read.option("recursiveFileLookup", recursive).text(path)


def stream_text_lines(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of text lines (column ``value``) from files arriving
    in ``path``; each new file's lines enter the next micro-batch.  The
    checkpointed file log means a restart does not read a file twice."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
