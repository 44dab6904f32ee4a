"""A keyed document store kept as Parquet, with idempotent upserts.

Each write lands in its own ``batch_id`` partition and replaces that
partition if the same batch is written again, so a replayed micro-batch
leaves the store unchanged.  The current state holds, per ``doc_id``, the
body from the highest batch that wrote it.  A bulk HTTP writer for a search
index can replace this class behind the same ``upsert`` call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivulet.sinks.upsert import UpsertTable

DOC_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
])


class DocumentStore(UpsertTable):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["doc_id"], DOC_SCHEMA)

    def upsert(self, docs: DataFrame, batch_id: int) -> None:
        """Write ``doc_id, body`` rows as batch ``batch_id`` (replacing any
        earlier write of that batch)."""
        super().upsert(docs, batch_id)
