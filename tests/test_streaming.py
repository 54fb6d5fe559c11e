"""Streaming counts end equal to batch counts and survive a restart."""

import os

import pandas as pd
from pyspark.sql import functions as F

from lexicount.operators.counting import count_words
from lexicount.streaming.late_files import dropped_files, late_file_decisions, read_daily_counts, stream_daily_counts
from lexicount.streaming.word_counts import read_word_counts, stream_word_counts

# Lines made up for the test, with a null, an empty line and odd separators.
LINES = [
    "red fish blue fish",
    "a\tb\r\nc",
    None,
    "",
    "red fish blue fish",
    "ΟΔΟΣ x\u000by",
    "\ufeffa b",
]


def _write_arrival(spark, folder, index, rows):
    path = os.path.join(folder, f"arrival-{index:03d}.parquet")
    spark.createDataFrame(pd.DataFrame({"line": rows}), "line string").coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + index
    for dirpath, _, names in os.walk(path):
        for n in names:
            os.utime(os.path.join(dirpath, n), (stamp, stamp))


def test_stream_resumes_without_loss_or_recount(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    table = os.path.join(scratch, "table")
    checkpoint = os.path.join(scratch, "checkpoint")
    _write_arrival(spark, source, 0, LINES[:3])
    _write_arrival(spark, source, 1, LINES[3:4])

    def run():
        stream = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
        stream_word_counts(stream, table, checkpoint)

    run()
    _write_arrival(spark, source, 2, LINES[4:])
    run()
    run()
    got = {r.word: r.cnt for r in read_word_counts(spark, table).collect()}
    batch = spark.createDataFrame(pd.DataFrame({"line": LINES}), "line string")
    assert got == {r.word: r.cnt for r in count_words(batch, "line").collect()}


def test_late_files_are_dropped(spark, scratch):
    day = 86_400
    listing = spark.createDataFrame(
        [
            (1, "a.txt", 10 * day, 10 * day + 60),  # first arrival: no watermark
            (2, "b.txt", 12 * day, 12 * day + 60),
            (3, "c.txt", 9 * day, 13 * day),  # day 9 ends before day 12 - 48h = day 10: late
            (4, "d.txt", 10 * day + 5, 13 * day + 5),  # day 10 ends at day 11 > day 10: kept
            (5, "_e", 20 * day, 14 * day),  # hidden, but moves the watermark to day 18
            (6, "f.txt", 16 * day, 15 * day),  # day 16 ends at day 17 <= day 18: late
        ],
        "file_id long, name string, modified long, landed long",
    ).select(
        "file_id", "name",
        F.timestamp_seconds("modified").alias("modified_at"),
        F.timestamp_seconds("landed").alias("landed_at"),
    )
    decisions = late_file_decisions(listing)
    late = {r.file_id: r.late for r in decisions.collect()}
    assert late == {1: False, 2: False, 3: True, 4: False, 5: False, 6: True}

    lines = spark.createDataFrame(
        [(1, "w w"), (2, "w"), (3, "lost"), (4, "w v"), (6, "lost")], "file_id long, line string"
    )
    dropped = dropped_files(decisions).first()
    assert (dropped.files, dropped.dropped) == (6, 2)
    lines.write.parquet(os.path.join(scratch, "lines"))
    arriving = spark.readStream.schema(lines.schema).parquet(os.path.join(scratch, "lines"))
    table = os.path.join(scratch, "daily")
    stream_daily_counts(decisions, arriving, table, os.path.join(scratch, "ck2"))
    rows = read_daily_counts(spark, table).select(
        (F.unix_seconds("window_start") / day).cast("long").alias("day"), "word", "cnt"
    )
    got = {(r.day, r.word): r.cnt for r in rows.collect()}
    assert got == {(10, "w"): 3, (10, "v"): 1, (12, "w"): 1}


def test_late_decisions_follow_the_landing_order(spark):
    """Many files in the same hours, some at the same moment, against a walk through them in order."""
    rows = [(i, (i * 7919) % 900_000, 500_000 + (i * 104_729) % 20_000 // 50 * 50) for i in range(400)]
    listing = spark.createDataFrame(rows, "file_id long, modified long, landed long").select(
        "file_id", F.timestamp_seconds("modified").alias("modified_at"), F.timestamp_seconds("landed").alias("landed_at")
    )
    want = {}
    for file_id, modified, landed in rows:
        earlier = [m for _, m, other in rows if other < landed]
        want[file_id] = bool(earlier) and (modified // 86_400 + 1) * 86_400 <= max(earlier) - 48 * 3600
    assert {r.file_id: r.late for r in late_file_decisions(listing).collect()} == want


def test_empty_stream_reads_empty(spark, scratch):
    source = os.path.join(scratch, "empty")
    os.makedirs(source)
    table = os.path.join(scratch, "table")
    stream = spark.readStream.schema("line string").parquet(source)
    stream_word_counts(stream, table, os.path.join(scratch, "checkpoint"))
    assert read_word_counts(spark, table).count() == 0


def test_streamed_rejects_are_quarantined_once(spark, scratch):
    from lexicount.streaming.word_counts import stream_output_rejects

    rows = [(1, "part-r-00000", 1, "a\t1"), (1, "part-r-00000", 2, "b\t-2"), (1, "part-r-00000", 2, "b\t-2"),
            (2, "part-r-00000", 1, "noTab")]
    source = os.path.join(scratch, "outputs")
    spark.createDataFrame(rows, "run_id long, part_file string, line_no long, line string").repartition(2).write.parquet(source)
    stream = spark.readStream.schema("run_id long, part_file string, line_no long, line string").parquet(source)
    quarantine = os.path.join(scratch, "quarantine")
    stream_output_rejects(stream, quarantine, os.path.join(scratch, "ck"))
    got = sorted((r.run_id, r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert got == [(1, 2, "negative_count"), (2, 1, "no_tab")]
