"""Keeping a stored word-count table current as files land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.sinks.count_table import read_count_table, upsert_file_counts
from lexicount.sources.scratch import fresh_path
from lexicount.sources.tables import read_table, spread

FIRST_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
SECOND_CUTOFF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def files_landed(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """``file_id`` of listed files with ``start <= landed_at < end`` (no bound if None)."""
    files = read_table(spark, tables_dir, "corpus_files")
    if start is not None:
        files = files.where(F.col("landed_at") >= F.lit(start))
    if end is not None:
        files = files.where(F.col("landed_at") < F.lit(end))
    return files.select("file_id")


def incremental_word_count(
    spark: SparkSession,
    tables_dir: str,
    first_cutoff=FIRST_CUTOFF,
    second_cutoff=SECOND_CUTOFF,
    table_root: str | None = None,
) -> DataFrame:
    """Build the table from files landed before the first cutoff, then upsert the
    files landed up to the second; return the table's ``word, cnt`` rows."""
    root = table_root or fresh_path(spark, "word-count-table")
    lines = spread(read_table(spark, tables_dir, "text_lines"), "file_id", "byte_offset").select("file_id", "line")
    for start, end in ((None, first_cutoff), (first_cutoff, second_cutoff)):
        files = files_landed(spark, tables_dir, start, end)
        upsert_file_counts(spark, root, lines.join(files, "file_id", "left_semi"), files=files)
    return read_count_table(spark, root)


# One-shot plain counts of every listed file landed before the second cutoff, in DuckDB SQL.
INCREMENTAL_WORD_COUNT_SQL = r"""
WITH lines AS (
  SELECT t.line FROM text_lines t
  WHERE t.file_id IN (SELECT file_id FROM corpus_files WHERE landed_at < TIMESTAMPTZ '2027-01-01 00:00:00+00')
),
tokens AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines)
SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word
"""
