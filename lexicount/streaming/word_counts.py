"""Structured Streaming word counts: partial counts appended batch by batch.

Each micro-batch tokenizes the lines that arrived, adds up equal words inside
every task, and appends the partial counts to a table, whose sums are the
running totals.  A stopped query resumes from its checkpoint: every arrived
file is taken exactly once, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.count_lines import line_word, parsed_count, reject_reason
from lexicount.operators.tokens import tokenize, word_pairs
from lexicount.streaming.count_sink import read_stream_counts, start_count_stream, state_partitions


def arriving_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Streaming ``word, cnt``: each plain-mode token of the lines that arrive, as a count of one."""
    return word_pairs(tokenize(lines, column))


def stream_word_counts(
    lines: DataFrame, table_root: str, checkpoint: str, column: str = "line"
):
    """Add the words of a streaming frame to the counts at ``table_root`` until caught up."""
    query = start_count_stream(arriving_words(lines, column), table_root, checkpoint)
    query.awaitTermination()
    return query


def read_word_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The current ``word, cnt`` totals a word-count stream has written."""
    return read_stream_counts(spark, table_root, "word string, cnt bigint")


def arriving_output_counts(outputs: DataFrame) -> DataFrame:
    """Streaming ``run_id, word, cnt`` of well-formed stored count lines.

    A line re-delivered with the same (run, part file, line number) is
    dropped by streaming deduplication, whose state remembers every line
    key across batches and restarts.
    """
    unique = outputs.dropDuplicates(["run_id", "part_file", "line_no"])
    return unique.select("run_id", line_word("line").alias("word"), parsed_count("line").alias("cnt")).where(
        F.col("cnt").isNotNull()
    )


def stream_output_totals(outputs: DataFrame, table_root: str, checkpoint: str, partitions: int | None = None):
    query = start_count_stream(arriving_output_counts(outputs), table_root, checkpoint, partitions=partitions)
    query.awaitTermination()
    return query


def output_rejects(outputs: DataFrame) -> DataFrame:
    """Streaming ``run_id, part_file, line_no, line, reason`` of malformed stored lines, each once."""
    unique = outputs.dropDuplicates(["run_id", "part_file", "line_no"])
    return unique.select("run_id", "part_file", "line_no", "line", reject_reason("line").alias("reason")).where(
        F.col("reason").isNotNull()
    )


def stream_output_rejects(
    outputs: DataFrame, quarantine_path: str, checkpoint: str, partitions: int | None = None
):
    """Append malformed lines to a Parquet quarantine table (exactly once) until caught up."""
    writer = (
        output_rejects(outputs)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with state_partitions(outputs.sparkSession, partitions):
        query = writer.start()
    query.awaitTermination()
    return query


def merged_committed_totals(spark: SparkSession, table_root: str, job_runs: DataFrame) -> DataFrame:
    """``word, cnt`` over the streamed totals of runs whose final state is ``SUCCEEDED``."""
    totals = read_stream_counts(spark, table_root, "run_id bigint, word string, cnt bigint")
    committed = job_runs.where(F.col("state") == "SUCCEEDED").select("run_id")
    return (
        totals.join(committed, "run_id", "left_semi")
        .groupBy("word")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )
