"""Publishing rows as messages to a topic.

``to_messages`` shapes rows as ``topic, key, value`` (bytes).  ``publish``
writes them with Spark's Kafka writer when broker options are given, and
otherwise appends them as Parquet files in the message layout.  Both are
at-least-once: a replayed micro-batch may repeat messages, and readers
that need each message once de-duplicate on their own key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "key", "value"]


def to_messages(rows: DataFrame, topic: str, key: Column, value: Column) -> DataFrame:
    """Rows as topic messages: topic name, UTF-8 key and value bytes."""
    return rows.select(F.lit(topic).alias("topic"),
                       F.encode(key, "UTF-8").alias("key"),
                       F.encode(value, "UTF-8").alias("value"))


def publish(messages: DataFrame, path: str | None = None,
            kafka_options: dict[str, str] | None = None) -> None:
    """Append messages to a broker (``kafka_options``) or a message folder."""
    if kafka_options:
        messages.select(*MESSAGE_COLUMNS).write.format("kafka").options(**kafka_options).save()
    else:
        messages.select(*MESSAGE_COLUMNS).write.mode("append").parquet(path)


def publish_stream(messages: DataFrame, checkpoint: str, path: str | None = None,
                   kafka_options: dict[str, str] | None = None):
    """Start a streaming publisher; returns the running query."""
    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        publish(batch, path, kafka_options)

    return (messages.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).start())
