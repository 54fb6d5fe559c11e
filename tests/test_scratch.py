"""Intermediate results on shared storage."""

import time

from lexicount.sources.scratch import stored


def test_stored_rows_leave_no_shuffle_files(spark):
    blocks = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().size()
    before = blocks()
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    kept = stored(counts, "counts")
    for _ in range(50):
        if blocks() <= before:
            break
        time.sleep(0.1)
    assert blocks() <= before
    assert sorted(kept.collect()) == sorted(counts.collect())
