"""Intermediate tables on shared storage."""

from __future__ import annotations

import time

from rivulet.llm.storage import saved


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}


def test_saving_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = saved(spark.range(10_000).selectExpr("id % 100 AS k").groupBy("k").count(), "counts")
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert table.count() == 100
