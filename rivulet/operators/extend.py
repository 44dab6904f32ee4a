"""Extension points for user code: row functions, predicates and key
selectors; flat maps; per-partition resources; window folds; files shipped
to every worker.

User code runs in Python workers on Arrow batches (pandas UDFs,
``mapInPandas``, ``applyInPandas``), never row by row through the JVM.
Built-in column expressions remain the fast path; these are for logic they
cannot express.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.windows import tumbling


def row_function(fn: Callable[..., pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """Wrap a vectorized user function ``fn(*series) -> series`` as a
    column function."""
    return F.pandas_udf(fn, returnType=return_type)


def filter_with(df: DataFrame, predicate: Callable[..., pd.Series], *cols: str) -> DataFrame:
    """Keep rows for which the user predicate returns true."""
    test = F.pandas_udf(predicate, returnType=T.BooleanType())
    return df.where(test(*[F.col(c) for c in cols]))


def key_by(df: DataFrame, selector: Callable[..., pd.Series], *cols: str,
           key_col: str = "key", key_type: T.DataType | str = "string") -> DataFrame:
    """Add ``key_col`` computed by a user key selector."""
    select = F.pandas_udf(selector, returnType=key_type)
    return df.withColumn(key_col, select(*[F.col(c) for c in cols]))


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]],
             schema: T.StructType) -> DataFrame:
    """Let user code emit zero or more rows per input row.

    ``fn`` receives each row as a dict and yields output tuples; rows move
    between the JVM and Python in Arrow batches.
    """
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [r for row in batch.to_dict("records") for r in fn(row)]
            yield pd.DataFrame.from_records(out, columns=names)

    return df.mapInPandas(run, schema)


def map_partitions(df: DataFrame, open_resource: Callable[[], object],
                   process: Callable[[object, pd.DataFrame], pd.DataFrame],
                   close_resource: Callable[[object], None],
                   schema: T.StructType | str) -> DataFrame:
    """Transform each partition with a resource acquired once for the
    partition (a connection, a model, a parser), released even on error."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield process(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


def fold_windows(df: DataFrame, keys: list[str], ts_col: str, seconds: float,
                 value_col: str, fold: Callable[[object, object], object],
                 result_type: str = "bigint", then_by: tuple[str, ...] = ()) -> DataFrame:
    """Apply a user's pairwise fold to the non-null values of each key and
    tumbling window, in order of ``ts_col`` and, where that is equal, of the
    columns ``then_by``.

    Rows are hash-partitioned by (key, window) and sorted within each
    partition, then folded batch by batch in Python; a group that spans two
    Arrow batches carries its accumulator over, so no group is ever
    materialised whole and a hot key is spread over its windows.
    """
    start, end = tumbling(F.col(ts_col), seconds)
    group_cols = [*keys, "window_start", "window_end"]
    staged = (df.withColumn("window_start", start).withColumn("window_end", end)
              .select(*group_cols, ts_col, *then_by, value_col)
              .repartition(*keys, "window_start")
              .sortWithinPartitions(*keys, "window_start", ts_col, *then_by))
    types = dict(df.dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in keys]
                       + ["window_start timestamp", "window_end timestamp",
                          f"folded {result_type}"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, out = None, None, []
        for batch in batches:
            group_rows = zip(*[batch[c] for c in group_cols], batch[value_col])
            for *group, value in group_rows:
                group = tuple(group)
                if group != current:
                    if current is not None:
                        out.append((*current, acc))
                    current, acc = group, None
                if value is None or pd.isna(value):
                    continue
                acc = value if acc is None else fold(acc, value)
            if out:
                yield pd.DataFrame(out, columns=[*group_cols, "folded"])
                out = []
        if current is not None:
            yield pd.DataFrame([(*current, acc)], columns=[*group_cols, "folded"])

    return staged.mapInPandas(run, schema)


_SHIPPED: dict[str, dict[str, str]] = {}


# Largest file or folder sent to every worker (bytes).
SHIP_MAX_BYTES = 512 * 1024 * 1024


def shipped_size(path: str) -> int:
    """Total bytes of a file or folder (local path or file system URI)."""
    from pyarrow import fs as pafs

    filesystem, base = (pafs.FileSystem.from_uri(path) if "://" in path
                        else (pafs.LocalFileSystem(), path))
    info = filesystem.get_file_info(base)
    if info.type == pafs.FileType.File:
        return info.size
    entries = filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
    return sum(e.size or 0 for e in entries if e.type == pafs.FileType.File)


def _as_one_file(folder: str) -> str:
    """Join the text files of a local folder into one new file."""
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)
    joined = os.path.join(tempfile.mkdtemp(prefix="rivulet-ship-"), f"{uuid.uuid4().hex}.txt")
    with open(joined, "wb") as out:
        for info in sorted(filesystem.get_file_info(pafs.FileSelector(base)), key=lambda f: f.path):
            if info.type == pafs.FileType.File and not info.base_name.startswith((".", "_")):
                with filesystem.open_input_stream(info.path) as part:
                    shutil.copyfileobj(part, out)
                out.write(b"\n")
    return joined


def ship_file(spark: SparkSession, path: str, max_bytes: int = SHIP_MAX_BYTES) -> str:
    """Send a text file or a folder of them (local path or a shared file system
    URI) to every worker, after checking its size against ``max_bytes`` (a copy
    lands on every executor); returns its name there."""
    size = shipped_size(path)
    if size > max_bytes:
        raise ValueError(f"{path} holds {size} bytes, more than {max_bytes} to ship to "
                         "every worker; join it as a table instead")
    if os.path.isdir(path.removeprefix("file://")):
        # Clusters refuse local folders.
        path = _as_one_file(path)
    spark.sparkContext.addFile(path, recursive=True)
    return path.rstrip("/").rsplit("/", 1)[-1]


def _load_tab_file(name: str) -> dict[str, str]:
    """Read a shipped ``key<TAB>value`` file or folder once per worker."""
    if name not in _SHIPPED:
        local = SparkFiles.get(name)
        files = ([os.path.join(local, f) for f in sorted(os.listdir(local))
                  if not f.startswith((".", "_"))] if os.path.isdir(local) else [local])
        table: dict[str, str] = {}
        for file in files:
            with open(file, encoding="utf-8") as fh:
                for line in fh:
                    line = line.rstrip("\n")
                    if not line:
                        continue
                    key, _, value = line.partition("\t")
                    table[key] = value
        _SHIPPED[name] = table
    return _SHIPPED[name]


def lookup_shipped(df: DataFrame, key_col: str, shipped_name: str, out_col: str,
                   default: str = "") -> DataFrame:
    """Add ``out_col`` looked up by ``key_col`` in a shipped tab file."""
    out_schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _load_tab_file(shipped_name)
        for batch in batches:
            batch[out_col] = batch[key_col].map(table).fillna(default)
            yield batch

    return df.mapInPandas(run, out_schema)


def lookup_file(df: DataFrame, key_col: str, path: str, out_col: str, default: str = "",
                max_bytes: int = SHIP_MAX_BYTES) -> DataFrame:
    """Add ``out_col`` looked up by ``key_col`` in a ``key<TAB>value`` file or
    folder with unique keys.  Up to ``max_bytes`` it is shipped to every worker;
    a larger one is read in parallel and joined."""
    if shipped_size(path) <= max_bytes:
        return lookup_shipped(df, key_col, ship_file(df.sparkSession, path, max_bytes), out_col, default)
    parts = F.split("value", "\t", 2)
    table = (df.sparkSession.read.text(path).where("value <> ''")
             .select(F.get(parts, F.lit(0)).alias(key_col), F.coalesce(F.get(parts, F.lit(1)), F.lit("")).alias(out_col)))
    return df.join(table, key_col, "left").select(*df.columns, F.coalesce(out_col, F.lit(default)).alias(out_col))
