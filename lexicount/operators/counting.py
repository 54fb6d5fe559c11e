"""Counting words: grouped sums and token totals.

Grouping is hash aggregation in two phases: every task first sums its own
rows per key (the combiner), then the partial sums are shuffled by key and
summed again.  Frequent words therefore cost one partial row per task, not
one row per occurrence, which is what keeps a word holding a large share of
all tokens from overloading one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import fold_case, line_pieces, maybe_fold
from lexicount.functions.units import can_cut, text_units
from lexicount.operators.lines import strip_patterns
from lexicount.operators.tokens import tokenize, words


def sum_counts(pairs: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Sum weighted (word, cnt) pairs per word (and ``by`` keys) as 64-bit integers.

    It is both combiner and reducer: summing partial sums of any split of the
    pairs gives the same result.
    """
    keys = [*by, "word"]
    return pairs.groupBy(*keys).agg(F.sum(F.col("cnt").cast("long")).alias("cnt"))


def count_tokens(tokens: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Occurrences per distinct word (and ``by`` keys) of a token frame."""
    keys = [*by, "word"]
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def counted_units(
    df: DataFrame,
    column: str,
    case_sensitive: bool,
    patterns,
    by: tuple[str, ...] | list[str] = (),
    any_case: bool = False,
) -> DataFrame:
    """``(*by, column, copies)``: every distinct text from which ``patterns`` have to be deleted, once with its number.

    These are single words, wherever no pattern can match across words (see
    ``text_units``), or else whole line pieces. With ``any_case`` they can be
    lowercased before ``patterns`` are deleted, with the same words as the
    lowercased text.
    """
    pieces = df.select(*by, F.explode(line_pieces(maybe_fold(column, case_sensitive))).alias(column))
    if all(can_cut(p) for p in patterns):
        pieces = pieces.select(*by, F.explode(text_units(column, patterns, any_case)).alias(column))
    return pieces.groupBy(*by, column).agg(F.count(F.lit(1)).alias("copies"))


def unit_words(units: DataFrame, column: str, patterns, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """``(*by, word, cnt)`` of ``counted_units`` after deleting ``patterns``; a word may have several rows, whose ``cnt`` add up."""
    stripped = strip_patterns(units, column, patterns)
    return tokenize(stripped, column, keep=[*by, "copies"]).select(*by, "word", F.col("copies").alias("cnt"))


def folded_units(units: DataFrame, column: str) -> DataFrame:
    """``counted_units`` (made for ``any_case``) in lowercase, equal ones together."""
    return units.groupBy(fold_case(column).alias(column)).agg(F.sum("copies").alias("copies"))


def weighted_words(
    df: DataFrame,
    column: str,
    case_sensitive: bool,
    patterns,
    by: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """``(*by, word, cnt)`` after deleting ``patterns``; a word may have several rows, whose ``cnt`` add up."""
    return unit_words(counted_units(df, column, case_sensitive, patterns, by), column, patterns, by)


def count_words(
    df: DataFrame,
    column: str,
    case_sensitive: bool = True,
    patterns=(),
    by: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Word counts of a text column in one of the four counting modes.

    Returns ``(*by, word, cnt)``; ``by`` columns of ``df`` become grouping
    keys, so per-file or per-folder counts come out of the same plan.
    Patterns are deleted from distinct words, not from every line.
    """
    if patterns:
        return sum_counts(weighted_words(df, column, case_sensitive, patterns, by), by=by)
    return count_tokens(words(df, column, case_sensitive, patterns, keep=by), by=by)


def total_words(tokens: DataFrame) -> DataFrame:
    """One row, ``input_words``: the number of tokens (0 when there are none)."""
    return tokens.agg(F.count(F.lit(1)).alias("input_words"))
