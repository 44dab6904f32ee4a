"""Text outputs: sharded line files with an observed row counter, and the
batches of a stream archived into time-bucketed folders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_lines_sharded(lines: DataFrame, path: str, files: int,
                        line_col: str = "line") -> int:
    """Overwrite ``path`` with the lines spread over exactly ``files`` files
    (when there are at least that many lines); returns the number of lines
    counted by an observation during the write."""
    observed = Observation("lines_written")
    counted = lines.select(line_col).observe(observed, F.count(F.lit(1)).alias("lines"))
    counted.repartition(files).write.mode("overwrite").text(path)
    return int(observed.get["lines"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


BUCKET_FORMAT = "yyyy-MM-dd--HHmm"


def write_buckets(lines: DataFrame, ts_col: str, line_col: str, path: str, batch_id: int,
                  files_per_bucket: int = 1) -> int:
    """Write the lines of one micro-batch under ``path/bucket=<minute>``, and
    return their number.

    The minute comes from ``ts_col`` formatted ``yyyy-MM-dd--HHmm`` (UTC
    session).  Lines are dealt to writers by minute and, within it, to
    ``files_per_bucket`` files by a hash.  A file is named after its batch, so
    a replay of the batch replaces it, and appears once it is complete.
    """
    spread = F.pmod(F.xxhash64("value"), F.lit(files_per_bucket))
    dealt = (lines.select(F.date_format(ts_col, BUCKET_FORMAT).alias("bucket"), F.col(line_col).alias("value"))
             .withColumn("file", F.format_string(f"bucket=%s/batch-{int(batch_id):09d}-%03d.txt", "bucket", spread))
             .select("file", "value").repartition("file").sortWithinPartitions("file"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
        attempt = TaskContext.get().taskAttemptId()
        name = out = None
        written = 0

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(f"{root}/{hidden(name)}", f"{root}/{name}")

        def hidden(name: str) -> str:
            folder, file = name.split("/")
            return f"{folder}/.{file}-{attempt}"

        for batch in batches:
            files = batch["file"].dictionary_encode()
            bounds = np.flatnonzero(np.diff(files.indices.to_numpy(), prepend=-1, append=-1))
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                if batch["file"][a].as_py() != name:
                    finish()
                    name = batch["file"][a].as_py()
                    store.create_dir(f"{root}/{name.split('/')[0]}", recursive=True)
                    out = store.open_output_stream(f"{root}/{hidden(name)}", compression=None)
                out.write("".join(f"{line}\n" for line in batch["value"].slice(a, b - a).to_pylist()).encode())
            written += batch.num_rows
        finish()
        yield pa.RecordBatch.from_pydict({"lines": [written]})

    return dealt.mapInArrow(write, "lines long").agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]


BUCKETED_TEXT = T.StructType([T.StructField("value", T.StringType()),
                              T.StructField("bucket", T.StringType())])


LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Lines read back from the bucket folders, with their bucket."""
    # By default each folder is listed by a task of its own.
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, 4 * spark.sparkContext.defaultParallelism)
    try:
        lines = spark.read.schema(BUCKETED_TEXT).text(path)
    finally:
        spark.conf.set(LISTING, before)
    return lines.select("bucket", F.col("value").alias("line"))
