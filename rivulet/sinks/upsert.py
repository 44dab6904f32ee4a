"""A keyed table with idempotent upserts, kept as Parquet.

Every write is tagged with the id of the micro-batch that produced it and
lands in that batch's partition, replacing an earlier write of the same
batch, so a replayed batch leaves the table unchanged.  Reading takes, per
key, the row with the highest version (a column of the rows, or the batch
id).  Compaction of old partitions is left to the table's owner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.relational import latest_per_key


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 schema: T.StructType, version: str | None = None):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.version = version

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        (rows.select(*self.schema.fieldNames()).coalesce(cores)
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}"))

    def history(self) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(full).parquet(self.path)

    def current(self) -> DataFrame:
        """One row per key: the latest version."""
        version = self.version or "batch_id"
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        order = F.struct(F.col(version), F.col("batch_id")).alias("_order")
        ranked = self.history().withColumn("_order", order)
        return latest_per_key(ranked, self.keys, "_order", values).select(*self.schema.fieldNames())
