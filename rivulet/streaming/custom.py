"""A user-defined parallel stream source and a user-defined row sink.

``TableStreamSource`` serves a Parquet table (a file, or a folder of them) as a
stream in ranges of row positions.  Its lifecycle maps onto the Python data source API: the reader
is created (open), ``latestOffset``/``partitions``/``read`` produce data
(run), ``stop`` ends it (cancel) and ``commit`` releases what a finished
batch held (close).  Each micro-batch is split into partitions read in
parallel by the executors, each opening the files that its range lies in and
reading only its own row groups' slice.

``RowSink`` is a ``foreach`` writer with ``open``/``process``/``close``:
each (partition, epoch) writes one JSON-lines file whose name is derived
from both, so a replayed epoch rewrites the same file instead of adding
rows.
"""

from __future__ import annotations

import json
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a local path or a URI (hdfs://, s3://, ...)."""
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def _table_files(uri: str) -> list[tuple[str, int]]:
    """The table's files and their numbers of rows.  Later files come last, so
    rows keep their positions when a folder gets new files."""
    filesystem, path = _filesystem(uri)
    found = [filesystem.get_file_info(path)]
    if found[0].type == pafs.FileType.Directory:
        found = [f for f in filesystem.get_file_info(pafs.FileSelector(path))
                 if f.type == pafs.FileType.File and not f.base_name.startswith(("_", "."))]
    found.sort(key=lambda f: (f.mtime_ns or 0, f.path))
    return [(f.path, pq.read_metadata(f.path, filesystem=filesystem).num_rows) for f in found]


class RangePartition(InputPartition):
    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start = start
        self.end = end


class TableStreamReader(DataSourceStreamReader):
    def __init__(self, path: str, schema: StructType, partitions: int):
        self.path = path
        self.schema = schema
        self.num_partitions = partitions
        self.files = _table_files(path)
        self.total = sum(rows for _, rows in self.files)
        self.stopped = False

    def initialOffset(self) -> dict:
        return {"row": 0}

    def latestOffset(self) -> dict:
        return {"row": self.total}

    def partitions(self, start: dict, end: dict):
        lo, hi = start["row"], end["row"]
        step = max(1, -(-(hi - lo) // self.num_partitions))
        return [RangePartition(s, min(s + step, hi)) for s in range(lo, hi, step)]

    def read(self, partition: RangePartition):
        """The partition's rows as Arrow record batches, read row group by
        row group (only the groups overlapping the partition's range)."""
        names = self.schema.fieldNames()
        filesystem, _ = _filesystem(self.path)
        position = 0
        for path, rows in self.files:
            if position + rows <= partition.start or position >= partition.end:
                position += rows
                continue
            source = pq.ParquetFile(filesystem.open_input_file(path))
            for group in range(source.num_row_groups):
                size = source.metadata.row_group(group).num_rows
                first, last = position, position + size
                position = last
                if last <= partition.start or first >= partition.end:
                    continue
                table = source.read_row_group(group, columns=names)
                lo = max(partition.start, first) - first
                hi = min(partition.end, last) - first
                yield from table.slice(lo, hi - lo).to_batches()

    def commit(self, end: dict) -> None:
        """Nothing is held between batches; offsets live in the checkpoint."""

    def stop(self) -> None:
        self.stopped = True


class TableStreamSource(DataSource):
    """``spark.readStream.format("table_stream").schema(s).option("path", p)``."""

    @classmethod
    def name(cls) -> str:
        return "table_stream"

    def schema(self):
        raise ValueError("table_stream needs an explicit schema")

    def streamReader(self, schema: StructType) -> TableStreamReader:
        return TableStreamReader(self.options["path"], schema,
                                 int(self.options.get("partitions", "4")))


class RowSink:
    """A ``foreach`` writer appending rows as JSON lines under ``folder``
    (a local path or a URI of a file system shared by the executors)."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.handle = None
        self.tmp = None
        self.final = None
        self.filesystem = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.filesystem, base = _filesystem(self.folder)
        self.filesystem.create_dir(base, recursive=True)
        self.final = f"{base}/epoch-{epoch_id:09d}-part-{partition_id:05d}.jsonl"
        self.tmp = self.final + ".inprogress"
        self.handle = self.filesystem.open_output_stream(self.tmp)
        return True

    def process(self, row) -> None:
        self.handle.write((json.dumps(row.asDict(), default=str) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self.handle is not None:
            self.handle.close()
            if error is None:
                self.filesystem.move(self.tmp, self.final)
            else:
                self.filesystem.delete_file(self.tmp)
