"""Ordering word counts the way sorted part files hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_counts(counts: DataFrame, num_partitions: int | None = 1, by_range: bool = False) -> DataFrame:
    """Place each word in one partition and order every partition by the word.

    Spark compares strings by their UTF-8 bytes (the default binary
    collation), which is code point order.  By default words are placed by
    hash, like a hash partitioner; with ``by_range`` the partitions hold
    consecutive word ranges, so their concatenation is one total order and a
    large vocabulary can be sorted by many tasks instead of one.  Without
    ``num_partitions`` words are placed by range into the default number of
    shuffle partitions.
    """
    if num_partitions is None:
        placed = counts.repartitionByRange("word")
    elif by_range:
        placed = counts.repartitionByRange(num_partitions, "word")
    else:
        placed = counts.repartition(num_partitions, "word")
    return placed.sortWithinPartitions("word")
