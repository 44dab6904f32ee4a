"""A user's whole-window function over a stream, called once for each window.

Some results need all values of a window together: a median, or the largest
step from one value to the next.  The stream keeps a window's rows until the
window closes, then hands them to the function once, in order.  Time is the
rows' arrival, so a window closes as soon as a later row has arrived.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import run_dir, ship_package, use_utc
from rivulet.streaming.exact_windows import ExactWindowStream, emit_partitioned
from rivulet.tables import KEYED_READINGS, stream_table

WINDOW_SECONDS = 5

#: Gets all rows of a window and gives the rows of its result.
WindowFunction = Callable[[pd.DataFrame], Iterable[tuple]]


def whole_windows(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut batches of rows sorted by ``keys`` into one frame for each of them."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        changes = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(changes)
        for a, b in zip(starts, starts[1:]):
            yield rows.iloc[a:b]
        held = rows.iloc[starts[-1]:] if len(starts) else None
    if held is not None:
        yield held


class WholeWindowStream(ExactWindowStream):
    """Calls ``function`` with the rows of each window, as a data frame in the
    order of ``order``; the tuples that it returns go to a table.

    ``result`` is the schema of these tuples; ``window_start`` is put before
    them.  With ``keys``, each key's rows form a window of their own.
    ``schema`` is that of the input; rows with a null in ``value`` are left
    out.  A window's rows are held in one task, so choose its length or keys
    such that they fit.
    """

    def __init__(self, spark: SparkSession, root: str, function: WindowFunction,
                 result: str, schema: T.StructType, time: str, order: Sequence[str], value: str,
                 seconds: float = WINDOW_SECONDS, keys: Sequence[str] = ()):
        self.open_schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                                         T.StructField("window_end", T.TimestampType()), *schema.fields])
        super().__init__(spark, root, keys, time, [time, *order], seconds, 0)
        self.function, self.value, self.order = function, value, list(order)
        self.result = T.StructType([T.StructField("window_start", T.TimestampType()),
                                    *T.StructType.fromDDL(result).fields])

    def rows(self, records: DataFrame) -> DataFrame:
        return records.where(F.col(self.value).isNotNull())

    def partial(self, counted: DataFrame) -> DataFrame:
        return counted

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials

    def emit(self, closed: DataFrame, late: DataFrame | None, batch_id: int) -> None:
        function, names = self.function, self.result.fieldNames()
        keys = ["window_start", *self.keys]

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            out = []
            for rows in whole_windows(batches, keys):
                out += [(rows["window_start"].iloc[0], *found) for found in function(rows)]
                if len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=names)
                    out = []
            yield pd.DataFrame(out, columns=names)

        dealt = closed.repartition(*keys).sortWithinPartitions(*keys, *self.order)
        emit_partitioned(dealt.mapInPandas(call, self.result), f"{self.root}/results", batch_id)

    def returned(self) -> DataFrame:
        """Everything that the function has returned."""
        return self.spark.read.schema(self.result).parquet(f"{self.root}/results").select(
            *self.result.fieldNames())


def median_and_step(rows: pd.DataFrame) -> list[tuple]:
    """Number of values, their median, and the largest difference between two
    that follow each other."""
    values = rows["value"].to_numpy().astype(np.int64)
    return [(len(values), float(np.median(values)), int(np.abs(np.diff(values)).max(initial=0)))]


def reading_window_profile(spark: SparkSession, base_dir: str,
                           function: WindowFunction = median_and_step,
                           result: str = "rows long, median double, largest_step long",
                           root: str | None = None) -> DataFrame:
    """Apply a whole-window function to every 5 seconds of the reading stream."""
    use_utc(spark)
    ship_package(spark)
    job = WholeWindowStream(spark, root or run_dir(spark, "reading_window_profile"), function, result,
                            KEYED_READINGS, "arrival_ts", ["seq"], "value")
    job.run_available(stream_table(spark, base_dir, "keyed_readings"))
    return job.returned()


# Reference SQL (DuckDB).
READING_WINDOW_PROFILE_SQL = """
WITH steps AS (
  SELECT to_timestamp(floor(epoch(arrival_ts) / 5) * 5) AS window_start, value::BIGINT AS value,
         abs(value::BIGINT - lag(value::BIGINT) OVER (PARTITION BY floor(epoch(arrival_ts) / 5) ORDER BY seq)) AS step
  FROM keyed_readings WHERE value IS NOT NULL
)
SELECT window_start, count(*) AS rows, median(value)::DOUBLE AS median,
       coalesce(max(step), 0)::BIGINT AS largest_step
FROM steps GROUP BY window_start
"""
