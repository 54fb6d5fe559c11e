"""Word counts of the lake's corpus lines in the four counting modes.

The corpus is the ``text_lines`` table: one row per stored line of a corpus
file, possibly holding embedded line breaks, possibly null.  Every row counts,
repeated rows included.  The modes:

* plain: tokens as written;
* folded: each line lowercased first;
* skip: the patterns of the named pattern files deleted from each line piece;
* folded skip: lowercased, then patterns deleted (patterns themselves are
  not lowercased).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicount.operators.counting import count_words
from lexicount.sources.patterns import load_patterns
from lexicount.sources.tables import read_table, spread

# The skip files a standard run uses, in the order they are applied.
DEFAULT_SKIP_FILES = (
    "links.txt",
    "markup.txt",
    "numbers.txt",
    "punctuation.txt",
    "unicode.txt",
    "frequent.txt",
    "junk_ids.txt",
)


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``text_lines`` spread over the cluster (see ``spread``)."""
    return spread(read_table(spark, tables_dir, "text_lines"), "file_id", "byte_offset")


def corpus_patterns(spark: SparkSession, tables_dir: str, skip_files) -> list[str]:
    """The validated pattern list of the named files of ``pattern_files``."""
    if not skip_files:
        return []
    return load_patterns(read_table(spark, tables_dir, "pattern_files"), skip_files)


def word_count(
    spark: SparkSession, tables_dir: str, case_sensitive: bool = True, skip_files=()
) -> DataFrame:
    """``(word, cnt)`` over every corpus line in the chosen mode."""
    patterns = corpus_patterns(spark, tables_dir, skip_files)
    return count_words(corpus_lines(spark, tables_dir), "line", case_sensitive, patterns)


def word_count_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded mode: lowercase every line, then count."""
    return word_count(spark, tables_dir, case_sensitive=False)


def word_count_skip(spark: SparkSession, tables_dir: str, skip_files=DEFAULT_SKIP_FILES) -> DataFrame:
    """Skip mode: delete the skip files' patterns in order, case kept, then count."""
    return word_count(spark, tables_dir, case_sensitive=True, skip_files=skip_files)


def word_count_folded_skip(
    spark: SparkSession, tables_dir: str, skip_files=DEFAULT_SKIP_FILES
) -> DataFrame:
    """Folded skip mode: lowercase, delete the skip files' patterns, then count."""
    return word_count(spark, tables_dir, case_sensitive=False, skip_files=skip_files)


# Plain word count of the corpus lines, in DuckDB SQL over a ``text_lines`` view.
WORD_COUNT_SQL = r"""
WITH tokens AS (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
)
SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word
"""
