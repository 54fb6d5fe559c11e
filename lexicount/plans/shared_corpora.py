"""Word counts of the shared text tables: documents, conversations, pages, benchmark.

Each count takes one text column, every row of it whatever the other columns
hold, in any of the four modes.  The skip mode here uses a fixed list that
deletes sentence punctuation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicount.operators.counting import count_words
from lexicount.sources.tables import read_table, spread

# Skip patterns of the shared corpora, applied in this order: period, comma,
# exclamation mark, question mark.
PUNCTUATION_PATTERNS = (r"\.", r"\,", r"\!", r"\?")


def _count(spark, tables_dir, table, key, column, case_sensitive, skip) -> DataFrame:
    df = spread(read_table(spark, tables_dir, table).select(key, column), key)
    patterns = PUNCTUATION_PATTERNS if skip else ()
    return count_words(df, column, case_sensitive, patterns)


def documents_word_count(
    spark: SparkSession, tables_dir: str, case_sensitive: bool = True, skip: bool = False
) -> DataFrame:
    """Words of ``documents.text``."""
    return _count(spark, tables_dir, "documents", "doc_id", "text", case_sensitive, skip)


def conversations_word_count(
    spark: SparkSession, tables_dir: str, case_sensitive: bool = True, skip: bool = False
) -> DataFrame:
    """Words of ``conversations.text``, every turn of every role."""
    return _count(spark, tables_dir, "conversations", "conv_id", "text", case_sensitive, skip)


def pages_word_count(
    spark: SparkSession, tables_dir: str, case_sensitive: bool = True, skip: bool = False
) -> DataFrame:
    """Words of ``pages.html`` as stored; markup is text like any other."""
    return _count(spark, tables_dir, "pages", "page_id", "html", case_sensitive, skip)


def benchmark_word_count(
    spark: SparkSession, tables_dir: str, case_sensitive: bool = True, skip: bool = False
) -> DataFrame:
    """Words of ``benchmark.text``."""
    return _count(spark, tables_dir, "benchmark", "item_id", "text", case_sensitive, skip)


def _tokens_sql(table: str, column: str) -> str:
    return rf"""
WITH lines AS (
  SELECT unnest(regexp_split_to_array({column}, '\r\n|\r|\n')) AS line FROM {table}
),
tokens AS (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines
)
SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word
"""


# Plain word counts of each shared table, in DuckDB SQL over views named as the tables.
DOCUMENTS_WORD_COUNT_SQL = _tokens_sql("documents", "text")
CONVERSATIONS_WORD_COUNT_SQL = _tokens_sql("conversations", "text")
PAGES_WORD_COUNT_SQL = _tokens_sql("pages", "html")
BENCHMARK_WORD_COUNT_SQL = _tokens_sql("benchmark", "text")
