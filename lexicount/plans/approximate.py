"""Approximate corpus statistics: vocabulary size, heavy hitters, word frequencies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import fold_case
from lexicount.operators.counting import counted_units, folded_units, unit_words
from lexicount.operators.sketches import approx_distinct, approx_distinct_words, count_min_estimates, heavy_hitters
from lexicount.operators.tokens import tokenize
from lexicount.plans.word_counts import DEFAULT_SKIP_FILES, corpus_lines, corpus_patterns
from lexicount.sources.scratch import stored


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, skip_files=DEFAULT_SKIP_FILES) -> DataFrame:
    """``mode, approx_distinct`` for the four counting modes, from HyperLogLog sketches.

    Each estimate has a relative standard error of about 0.8%.

    Plain and folded estimates share one pass over the plain tokens (a
    folded token is the lowercased plain token).  Patterns are deleted from
    the distinct words of the text, or longer units where one may match
    across words.
    """
    patterns = corpus_patterns(spark, tables_dir, skip_files)
    lines = corpus_lines(spark, tables_dir)
    units = stored(counted_units(lines, "line", True, patterns, any_case=True), "vocabulary")
    plain = tokenize(lines, "line").agg(
        approx_distinct("word").alias("plain"),
        approx_distinct(fold_case("word")).alias("folded"),
    )
    both = plain.select(
        F.inline(
            F.array(
                F.struct(F.lit("plain").alias("mode"), F.col("plain").alias("approx_distinct")),
                F.struct(F.lit("folded").alias("mode"), F.col("folded").alias("approx_distinct")),
            )
        )
    )
    skip = approx_distinct_words(unit_words(units, "line", patterns))
    folded_skip = approx_distinct_words(unit_words(folded_units(units, "line"), "line", patterns))
    parts = [
        both,
        skip.select(F.lit("skip").alias("mode"), "approx_distinct"),
        folded_skip.select(F.lit("folded_skip").alias("mode"), "approx_distinct"),
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """``word, est_cnt`` of plain-mode words holding at least ``phi`` of all tokens."""
    return heavy_hitters(tokenize(corpus_lines(spark, tables_dir), "line"), phi)


def approx_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, est_cnt`` for every plain-mode word from a count-min sketch (never under)."""
    return count_min_estimates(tokenize(corpus_lines(spark, tables_dir), "line"))
