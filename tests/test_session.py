"""Stored tables leave no shuffle files behind."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from postsift.session import SHUFFLE_CLEANUP, materialize


def _shuffle_files(spark) -> set[Path]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_storing_a_table_removes_what_was_shuffled_for_it(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    stored = materialize(spark.range(10_000).groupBy((F.col("id") % 1000).alias("k")).count())
    end = time.time() + 20  # Spark removes them in the background
    while _shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert stored.agg(F.sum("count")).first()[0] == 10_000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
