"""Approximate word statistics from compact, mergeable summaries.

Every summary here is built with partial aggregation: each task folds its
tokens into a fixed-size summary, and only summaries cross the network.
Memory per task is bounded by the summary size, never by the vocabulary.

* Distinct words: a HyperLogLog sketch (``hll_sketch_agg`` with 2^14
  registers, relative standard error about 0.8%).
* Heavy hitters: a frequent-items sketch (``approx_top_k``) proposes a
  bounded candidate list, whose counts are then taken exactly in a second
  pass that only tracks those candidates.
* Per-word frequency: a count-min sketch, ``depth`` rows of ``width``
  counters.  A word's estimate is the least of its ``depth`` counters, which
  never undercounts and overcounts by more than ``e / width`` of all tokens
  with probability below ``exp(-depth)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
#: Items that Spark lets a frequent-items sketch track.
MOST_TRACKED = 1_000_000


def approx_distinct(column: F.Column | str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct values, from a HyperLogLog sketch of ``2**lg_k`` registers."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_distinct_words(tokens: DataFrame, lg_k: int = HLL_LG_K, word_col: str = "word") -> DataFrame:
    """One row, ``approx_distinct``: estimated distinct words."""
    return tokens.agg(approx_distinct(word_col, lg_k).alias("approx_distinct"))


def heavy_hitters(tokens: DataFrame, phi: float = 0.001, word_col: str = "word") -> DataFrame:
    """Words holding at least ``phi`` of all tokens, with their counts.

    Returns ``word, est_cnt``.  ``phi`` is 0.000016 or more.  The frequent-items
    sketch tracks ``8 * 2/phi`` items, so its count error (a few tokens in
    every ``8 * 2/phi``) stays below ``phi`` of all tokens; fewer than ``2/phi`` words can then reach an
    estimate near the threshold, and the sketch's top ``2/phi`` words hold
    every word above it.  The candidates' counts are taken exactly in a
    second pass, broadcasting the candidate list, whose size is bounded by
    ``2/phi`` whatever the data size.
    """
    k = int(math.ceil(2.0 / phi))
    if 8 * k > MOST_TRACKED:
        raise ValueError(f"phi must be at least {16 / MOST_TRACKED}")
    tracked = min(max(64 * k, 10000), MOST_TRACKED)
    summary = tokens.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k({word_col}, {k}, {tracked})").alias("top"),
    )
    candidates = summary.select("n", F.explode("top.item").alias("word"))
    exact = (
        tokens.select(F.col(word_col).alias("word"))
        .join(F.broadcast(candidates), "word")
        .groupBy("word", "n")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return exact.where(F.col("cnt") >= F.lit(phi) * F.col("n")).select(
        "word", F.col("cnt").cast("double").alias("est_cnt")
    )


def count_min_cells(word: F.Column, depth: int, width: int) -> F.Column:
    """The ``depth`` counter indices of ``word``, one per sketch row."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(depth - 1)),
        lambda i: i * F.lit(width) + F.pmod(F.xxhash64(word, i), F.lit(width)),
    )


def count_min_estimates(
    tokens: DataFrame, epsilon: float = 0.0001, delta: float = 0.001, word_col: str = "word"
) -> DataFrame:
    """``word, est_cnt`` for every distinct word, from a count-min sketch.

    ``width`` is the power of two at least ``e / epsilon`` and ``depth`` is
    ``ln(1 / delta)`` rounded up, so an estimate exceeds the true count by
    more than ``epsilon`` of all tokens with probability at most ``delta``.
    The sketch has ``depth * width`` counters and is broadcast to look up
    the vocabulary.
    """
    width = 1 << math.ceil(math.log2(math.e / epsilon))
    depth = math.ceil(math.log(1.0 / delta))
    # Each word is counted once and its count added to its cells.
    words = tokens.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("seen"))
    probes = words.select("word", "seen", F.explode(count_min_cells(F.col("word"), depth, width)).alias("cell"))
    sketch = probes.groupBy("cell").agg(F.sum("seen").alias("counter"))
    return (
        probes.join(F.broadcast(sketch), "cell")
        .groupBy("word")
        .agg(F.min("counter").cast("long").alias("est_cnt"))
    )
