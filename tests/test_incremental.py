"""The stored count table: upserts, reruns and the one-shot law."""

import os

from pyspark.sql import functions as F

from lexicount.plans import incremental, word_counts
from lexicount.sinks.count_table import read_count_table, read_ledger, upsert_file_counts


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_id long, line string")


def test_upsert_inserts_and_increases(spark, scratch):
    root = os.path.join(scratch, "table")
    assert upsert_file_counts(spark, root, _lines(spark, [(1, "a b"), (1, "a")])) == 1
    assert upsert_file_counts(spark, root, _lines(spark, [(2, "a c"), (3, None)])) == 2
    got = {r.word: r.cnt for r in read_count_table(spark, root).collect()}
    assert got == {"a": 3, "b": 1, "c": 1}
    assert sorted(r.file_id for r in read_ledger(spark, root).collect()) == [1, 2, 3]


def test_rerun_takes_each_file_once(spark, scratch):
    root = os.path.join(scratch, "table")
    batch = _lines(spark, [(1, "x y"), (2, "y")])
    upsert_file_counts(spark, root, batch)
    assert upsert_file_counts(spark, root, batch) == 0
    both = _lines(spark, [(1, "x y"), (2, "y"), (3, "z")])
    assert upsert_file_counts(spark, root, both) == 1
    got = {r.word: r.cnt for r in read_count_table(spark, root).collect()}
    assert got == {"x": 1, "y": 2, "z": 1}


def test_empty_table_reads_empty(spark, scratch):
    assert read_count_table(spark, os.path.join(scratch, "none")).count() == 0


def test_incremental_equals_one_shot(spark, sf01, scratch):
    got = {r.word: r.cnt for r in incremental.incremental_word_count(spark, sf01, table_root=os.path.join(scratch, "t")).collect()}
    files = spark.read.parquet(f"{sf01}/corpus_files.parquet").where(
        F.col("landed_at") < F.lit(incremental.SECOND_CUTOFF)
    )
    lines = spark.read.parquet(f"{sf01}/text_lines.parquet").join(files.select("file_id"), "file_id", "left_semi")
    from lexicount.operators.counting import count_words

    want = {r.word: r.cnt for r in count_words(lines, "line").collect()}
    assert got == want
    assert sum(want.values()) <= sum(r.cnt for r in word_counts.word_count(spark, sf01).collect())


def test_files_without_lines_are_recorded(spark, scratch):
    root = os.path.join(scratch, "table")
    files = spark.createDataFrame([(1,), (2,)], "file_id long")
    assert upsert_file_counts(spark, root, _lines(spark, [(1, "a")]), files=files) == 2
    assert sorted(r.file_id for r in read_ledger(spark, root).collect()) == [1, 2]
    assert upsert_file_counts(spark, root, _lines(spark, [(1, "a"), (2, "late")]), files=files) == 0
