"""A table of partial counts that a stream appends to.

Every micro-batch is counted within its tasks, and the partial counts are
appended by Spark's own Parquet sink, which commits each batch exactly once.
The current count of a key is the sum of its partial counts, taken on read.
A stream thus keeps no state for its words, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexicount.operators.counting import sum_counts
from lexicount.sources.text_files import path_exists


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start streams inside this block with ``partitions`` state partitions.

    A stream copies the session's settings when it starts and keeps the
    number of state partitions of its first run for good, so the setting is
    only changed while the stream starts.
    """
    if partitions is None:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def partial_counts(pairs: DataFrame) -> DataFrame:
    """``pairs`` (keys, then ``cnt``) with equal keys of one record batch added up."""
    names = pairs.columns
    keys = [c for c in names if c != "cnt"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(keys).aggregate([("cnt", "sum")])
            yield from sums.select([*keys, "cnt_sum"]).rename_columns([*keys, "cnt"]).select(names).to_batches()

    return pairs.mapInArrow(add, pairs.schema)


def start_count_stream(
    pairs: DataFrame, root: str, checkpoint: str, available_now: bool = True, partitions: int | None = None
):
    """Start appending a stream of ``pairs`` (keys, then ``cnt``) to the table at ``root``.

    With ``available_now`` the query processes everything present and stops.
    ``partitions`` sets the number of state partitions of a new stream that
    removes repeated rows (default: ``spark.sql.shuffle.partitions``).
    """
    writer = (
        partial_counts(pairs).writeStream.outputMode("append").format("parquet")
        .option("path", root).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_partitions(pairs.sparkSession, partitions):
        return writer.start()


def read_stream_counts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current count of each key of the table at ``root``; ``schema`` lists the keys and ``cnt``."""
    empty = spark.createDataFrame([], schema)
    parts = spark.read.schema(empty.schema).parquet(root) if path_exists(spark, root) else empty
    return sum_counts(parts, by=[c for c in empty.columns if c not in ("word", "cnt")])


def compact_stream_counts(spark: SparkSession, root: str, schema: str, target: str) -> None:
    """Write the current counts to a new table at ``target``.

    Run it between runs of a stream, then read ``target`` together with what
    the stream appends from then on to a new ``root``.
    """
    read_stream_counts(spark, root, schema).write.mode("errorifexists").parquet(target)
