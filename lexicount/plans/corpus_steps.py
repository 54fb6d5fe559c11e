"""Each step of the counting job on its own, over the corpus lines.

These expose the intermediate results a run computes, in the order it
computes them: line pieces, folded lines, lines after pattern deletion,
tokens, (word, 1) pairs, the token total, sorted counts and written counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators.counting import total_words as total_of
from lexicount.operators.lines import fold_case as fold_lines
from lexicount.operators.lines import split_lines as split_frame
from lexicount.operators.lines import strip_patterns as strip_frame
from lexicount.operators.sorting import sort_counts as sort_frame
from lexicount.operators.tokens import tokenize as tokenize_frame
from lexicount.operators.tokens import word_pairs as pairs_of
from lexicount.operators.tokens import words
from lexicount.plans.word_counts import DEFAULT_SKIP_FILES, corpus_lines, corpus_patterns, word_count
from lexicount.sinks.count_files import read_counts, write_counts as write_frame
from lexicount.sources.scratch import fresh_path


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, byte_offset, piece, line``: every line piece of every stored line."""
    return split_frame(corpus_lines(spark, tables_dir), "line", keep=["file_id", "byte_offset"])


def fold_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, byte_offset, line``: every stored line lowercased as folded mode does."""
    return fold_lines(corpus_lines(spark, tables_dir).select("file_id", "byte_offset", "line"))


def strip_patterns(spark: SparkSession, tables_dir: str, skip_files=DEFAULT_SKIP_FILES) -> DataFrame:
    """``file_id, byte_offset, piece, line``: every line piece after pattern deletion."""
    patterns = corpus_patterns(spark, tables_dir, skip_files)
    pieces = split_frame(corpus_lines(spark, tables_dir), "line", keep=["file_id", "byte_offset"])
    return strip_frame(pieces, "line", patterns)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, byte_offset, position, word``: every token of every stored line."""
    return tokenize_frame(
        corpus_lines(spark, tables_dir), "line", keep=["file_id", "byte_offset"], position_col="position"
    )


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: a (word, 1) pair for every token occurrence."""
    return pairs_of(tokenize_frame(corpus_lines(spark, tables_dir), "line"))


def total_words(
    spark: SparkSession, tables_dir: str, case_sensitive: bool = False, skip_files=DEFAULT_SKIP_FILES
) -> DataFrame:
    """``input_words``: tokens emitted after folding and pattern deletion."""
    patterns = corpus_patterns(spark, tables_dir, skip_files)
    return total_of(words(corpus_lines(spark, tables_dir), "line", case_sensitive, patterns))


def sort_counts(spark: SparkSession, tables_dir: str, num_partitions: int = 1) -> DataFrame:
    """Plain counts placed in ``num_partitions`` partitions, each ordered by word."""
    return sort_frame(word_count(spark, tables_dir), num_partitions)


def write_counts(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write plain counts as part files to a fresh folder and read them back."""
    target = path or fresh_path(spark, "word-counts")
    write_frame(word_count(spark, tables_dir), target)
    return read_counts(spark, target)


# Line pieces, tokens, and the token total after folding, in DuckDB SQL over ``text_lines``.
SPLIT_LINES_SQL = r"""
WITH split AS (
  SELECT file_id, byte_offset, regexp_split_to_array(line, '\r\n|\r|\n') AS parts
  FROM text_lines WHERE line IS NOT NULL
)
SELECT file_id, byte_offset, unnest(range(0, len(parts)))::BIGINT AS piece, unnest(parts) AS line
FROM split
"""

TOKENIZE_SQL = r"""
WITH split AS (
  SELECT file_id, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks
  FROM text_lines WHERE line IS NOT NULL
)
SELECT file_id, byte_offset, unnest(range(0, len(toks)))::BIGINT AS position, unnest(toks) AS word
FROM split
"""

WORD_PAIRS_SQL = r"""
SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word, 1::BIGINT AS cnt FROM text_lines
"""

SORTED_COUNTS_SQL = r"""
WITH tokens AS (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
)
SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word
"""
