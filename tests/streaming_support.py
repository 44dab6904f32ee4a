"""Helpers for streaming tests: stage a table as ordered Parquet files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def stage_chunks(table: pa.Table, folder: str, name: str, chunks: int,
                 sort_by: list[str], extra_last: pa.Table | None = None,
                 start_index: int = 0, first_mtime: int = 1_700_000_000) -> list[str]:
    """Write ``table`` sorted by ``sort_by`` as ``chunks`` files named
    ``name-NNNN.parquet`` with rising modification times (the order a file
    stream reads them in).  ``extra_last`` rows are appended to the last
    file."""
    os.makedirs(folder, exist_ok=True)
    ordered = table.sort_by([(c, "ascending") for c in sort_by])
    size = -(-ordered.num_rows // chunks)
    paths = []
    for i in range(chunks):
        part = ordered.slice(i * size, size)
        if extra_last is not None and i == chunks - 1:
            part = pa.concat_tables([part, extra_last.select(part.column_names).cast(part.schema)])
        path = os.path.join(folder, f"{name}-{start_index + i:04d}.parquet")
        pq.write_table(part, path)
        stamp = first_mtime + 10 * (start_index + i)
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths
