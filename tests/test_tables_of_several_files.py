"""Tables that are folders of part files, as Spark writes them, and jobs that
stream them."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from rivulet.plans import extensions, traffic
from rivulet.tables import read_table

PARTS = 3


@pytest.fixture(scope="module")
def parted_dir(small_dir, tmp_path_factory):
    """The small tables, each a folder of several files."""
    root = tmp_path_factory.mktemp("parted")
    for name in os.listdir(small_dir):
        if name.endswith(".parquet"):
            table = pq.read_table(os.path.join(small_dir, name))
            step = -(-max(table.num_rows, 1) // PARTS)
            (root / name).mkdir()
            for part in range(PARTS):
                pq.write_table(table.slice(part * step, step), root / name / f"part-{part}.parquet")
    return str(root)


def test_stream_source_reads_several_files(spark, small_dir, parted_dir):
    want = read_table(spark, small_dir, "keyed_readings")
    got = extensions.custom_stream_source(spark, parted_dir, partitions=4)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
