"""Reports over the corpus: counters, per-file and per-folder counts, vocabulary, checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import fold_case, line_piece_count, token_count
from lexicount.operators.counting import count_words, counted_units, folded_units, sum_counts, unit_words
from lexicount.plans.word_counts import DEFAULT_SKIP_FILES, corpus_lines, corpus_patterns
from lexicount.sources.scratch import fresh_path, stored
from lexicount.sources.tables import read_table


def visible(name_col: str = "name") -> F.Column:
    """File names that readers do not skip (not starting with ``_`` or ``.``)."""
    col = F.col(name_col)
    return ~(col.startswith("_") | col.startswith("."))


def _counter_rows(**values: F.Column) -> list[F.Column]:
    return [F.struct(F.lit(k).alias("counter"), v.cast("long").alias("value")) for k, v in values.items()]


def job_counters(
    spark: SparkSession, tables_dir: str, case_sensitive: bool = True, skip_files=()
) -> DataFrame:
    """The counters a run reports: ``input_lines``, ``input_words``, ``output_words``.

    ``input_lines`` counts line pieces of non-null lines; ``input_words``
    the tokens after folding and deletion; ``output_words`` the distinct
    words written.
    """
    patterns = corpus_patterns(spark, tables_dir, skip_files)
    lines = corpus_lines(spark, tables_dir)
    counts = count_words(lines, "line", case_sensitive, patterns)
    lines_part = lines.agg(
        F.coalesce(F.sum(line_piece_count("line")), F.lit(0)).alias("input_lines")
    ).select(F.inline(F.array(*_counter_rows(input_lines=F.col("input_lines")))))
    words_part = counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("input_words"),
        F.count(F.lit(1)).alias("output_words"),
    ).select(
        F.inline(
            F.array(*_counter_rows(input_words=F.col("input_words"), output_words=F.col("output_words")))
        )
    )
    return lines_part.unionByName(words_part)


def total_words_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file id: ``input_lines`` (line pieces) and ``input_words`` (plain tokens)."""
    lines = corpus_lines(spark, tables_dir)
    return lines.groupBy("file_id").agg(
        F.sum(line_piece_count("line")).cast("long").alias("input_lines"),
        F.sum(token_count("line")).cast("long").alias("input_words"),
    )


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain counts per file id: ``file_id, word, cnt``."""
    return count_words(corpus_lines(spark, tables_dir), "line", by=["file_id"])


def word_count_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain counts per folder of the listed, visible files: ``folder, word, cnt``.

    Words are first counted per file, so the join with the file listing
    carries one row per (file, word) instead of one per line; the listing
    side holds one small row per file.
    """
    listing = read_table(spark, tables_dir, "corpus_files").where(visible()).select("file_id", "folder")
    per_file = count_words(corpus_lines(spark, tables_dir), "line", by=["file_id"])
    return sum_counts(per_file.join(listing, "file_id"), by=["folder"])


DAY_MICROS = 86_400_000_000


def utc_day(ts: F.Column) -> F.Column:
    """The UTC midnight starting the day of ``ts``, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / DAY_MICROS) * DAY_MICROS)


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain counts per UTC day of file write time (``modified_at``): ``day, word, cnt``.

    Covers every visible listed file, late or not; the batch view of the
    daily counts that the late-file stream keeps.  Words are counted per
    file first, so the join with the listing carries one row per (file, word).
    """
    listing = (
        read_table(spark, tables_dir, "corpus_files")
        .where(visible())
        .select("file_id", utc_day(F.col("modified_at")).alias("day"))
    )
    per_file = count_words(corpus_lines(spark, tables_dir), "line", by=["file_id"])
    return sum_counts(per_file.join(listing, "file_id"), by=["day"])


def word_count_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain counts at three levels in one table: ``level, folder, day, word, cnt``.

    ``level`` is ``day`` (a folder's files written on one UTC day), ``folder``
    (all days of a folder) or ``corpus``; ``day`` and ``folder`` are null where
    a row covers all of them.  Text is counted once: the higher levels add up
    the counts of files, never their words again.
    """
    listing = (
        read_table(spark, tables_dir, "corpus_files")
        .where(visible())
        .select("file_id", "folder", utc_day(F.col("modified_at")).alias("day"))
    )
    per_file = count_words(corpus_lines(spark, tables_dir), "line", by=["file_id"])
    daily = sum_counts(per_file.join(listing, "file_id"), by=["folder", "day"])
    summed = daily.groupingSets([["word", "folder", "day"], ["word", "folder"], ["word"]], "word", "folder", "day").agg(
        F.sum("cnt").alias("cnt"), (F.grouping("folder") + F.grouping("day")).alias("covers")
    )
    level = F.element_at(F.array(*[F.lit(name) for name in ("day", "folder", "corpus")]), F.col("covers") + 1)
    return summed.select(level.alias("level"), "folder", "day", "word", "cnt")


def vocabulary_size(spark: SparkSession, tables_dir: str, skip_files=DEFAULT_SKIP_FILES) -> DataFrame:
    """Exact distinct words and token totals of the four modes.

    Folded counts are derived from the plain ones: lowercasing a word gives
    the same token as lowercasing its line (delimiters neither change nor
    carry case context), so folded mode is a re-grouping of the plain
    vocabulary instead of another pass over the text.  The text is read once:
    all four modes start from its distinct words, or longer units where a
    pattern may match across words.
    """
    patterns = corpus_patterns(spark, tables_dir, skip_files)
    units = stored(counted_units(corpus_lines(spark, tables_dir), "line", True, patterns, any_case=True), "vocabulary")
    plain = sum_counts(unit_words(units, "line", ()))
    folded = sum_counts(plain.select(fold_case("word").alias("word"), "cnt"))
    skip = sum_counts(unit_words(units, "line", patterns))
    folded_skip = sum_counts(unit_words(folded_units(units, "line"), "line", patterns))

    def summary(mode: str, counts: DataFrame) -> DataFrame:
        return counts.agg(
            F.lit(mode).alias("mode"),
            F.count(F.lit(1)).alias("distinct_words"),
            F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("total_words"),
        )

    parts = [summary("plain", plain), summary("folded", folded), summary("skip", skip),
             summary("folded_skip", folded_skip)]
    return reduce(DataFrame.unionByName, parts)


def top_words(
    spark: SparkSession, tables_dir: str, k: int = 100, case_sensitive: bool = False, skip_files=()
) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, cnt``; ties by word's UTF-8 bytes."""
    patterns = corpus_patterns(spark, tables_dir, skip_files)
    counts = count_words(corpus_lines(spark, tables_dir), "line", case_sensitive, patterns)
    top = counts.orderBy(F.col("cnt").desc(), F.col("word")).limit(k)
    order = Window.orderBy(F.col("cnt").desc(), F.col("word"))
    return top.select(F.row_number().over(order).cast("long").alias("rank"), "word", "cnt")


CORPUS_CHECKS = (
    "orphan_rows",
    "repeated_rows",
    "null_lines",
    "hidden_rows",
    "empty_files",
    "late_files",
    "skewed_files",
)


def corpus_offenders(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The offending records of each corpus check, by check name."""
    lines = read_table(spark, tables_dir, "text_lines")
    files = read_table(spark, tables_dir, "corpus_files")
    ids = files.select("file_id")
    hidden_ids = files.where(~visible()).select("file_id")
    late = F.col("landed_at") > F.col("modified_at") + F.expr("INTERVAL 24 HOURS")
    # Repeats are found from the keys alone (16 bytes a row cross the network,
    # not the text); only the few repeated keys then fetch their line.  A
    # record holds the row once with the number of extra copies.
    key = ["file_id", "byte_offset"]
    copies = lines.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    repeated = (
        lines.join(copies, key)
        .dropDuplicates(key)
        .select(*key, "line", (F.col("copies") - 1).alias("extra_copies"))
    )
    return {
        "orphan_rows": lines.join(ids, "file_id", "left_anti"),
        "repeated_rows": repeated,
        "null_lines": lines.where(F.col("line").isNull()),
        "hidden_rows": lines.join(hidden_ids, "file_id", "left_semi"),
        "empty_files": files.where(visible()).join(lines.select("file_id").distinct(), "file_id", "left_anti"),
        "late_files": files.where(late),
        "skewed_files": files.where(F.col("landed_at") < F.col("modified_at")),
    }


def validate_corpus(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Count offenders of each check; offending records go to ``quarantine_dir/<check>``.

    The counts are read back from the quarantine tables, so each check's
    records are computed once.  Repeated rows are recorded by key with their
    number of extra copies, since the copies are identical.
    """
    target = quarantine_dir or fresh_path(spark, "corpus-quarantine")
    offenders = corpus_offenders(spark, tables_dir)
    for check in CORPUS_CHECKS:
        offenders[check].write.mode("errorifexists").parquet(f"{target}/{check}")
    counts = [
        spark.read.parquet(f"{target}/{check}").agg(
            F.lit(check).alias("check"),
            (F.coalesce(F.sum("extra_copies"), F.lit(0)) if check == "repeated_rows" else F.count(F.lit(1)))
            .cast("long")
            .alias("offenders"),
        )
        for check in CORPUS_CHECKS
    ]
    return reduce(DataFrame.unionByName, counts)


# The seven corpus checks, in DuckDB SQL over ``text_lines`` and ``corpus_files`` views.
VALIDATE_CORPUS_SQL = r"""
SELECT 'orphan_rows' AS "check", count(*)::BIGINT AS offenders FROM text_lines t
  WHERE NOT EXISTS (SELECT 1 FROM corpus_files f WHERE f.file_id = t.file_id)
UNION ALL
SELECT 'repeated_rows', (count(*) - count(DISTINCT (file_id, byte_offset)))::BIGINT FROM text_lines
UNION ALL
SELECT 'null_lines', count(*)::BIGINT FROM text_lines WHERE line IS NULL
UNION ALL
SELECT 'hidden_rows', count(*)::BIGINT FROM text_lines t JOIN corpus_files f ON f.file_id = t.file_id
  WHERE f.name LIKE '\_%' ESCAPE '\' OR f.name LIKE '.%'
UNION ALL
SELECT 'empty_files', count(*)::BIGINT FROM corpus_files f
  WHERE NOT (f.name LIKE '\_%' ESCAPE '\' OR f.name LIKE '.%')
    AND NOT EXISTS (SELECT 1 FROM text_lines t WHERE t.file_id = f.file_id)
UNION ALL
SELECT 'late_files', count(*)::BIGINT FROM corpus_files WHERE landed_at > modified_at + INTERVAL 24 HOURS
UNION ALL
SELECT 'skewed_files', count(*)::BIGINT FROM corpus_files WHERE landed_at < modified_at
"""

# Per-file line and token counters, in DuckDB SQL over ``text_lines``.
TOTAL_WORDS_BY_FILE_SQL = r"""
SELECT file_id,
       sum(coalesce(len(regexp_split_to_array(line, '\r\n|\r|\n')), 0))::BIGINT AS input_lines,
       sum(coalesce(len(regexp_extract_all(line, '[^ \t\n\r\f]+')), 0))::BIGINT AS input_words
FROM text_lines GROUP BY file_id
"""

# Plain counts per file, in DuckDB SQL over ``text_lines``.
WORD_COUNT_BY_FILE_SQL = r"""
WITH tokens AS (
  SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
)
SELECT file_id, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY file_id, word
"""

# Plain counts per folder of visible listed files, in DuckDB SQL.
WORD_COUNT_BY_FOLDER_SQL = r"""
WITH tokens AS (
  SELECT f.folder, unnest(regexp_extract_all(t.line, '[^ \t\n\r\f]+')) AS word
  FROM text_lines t JOIN corpus_files f ON f.file_id = t.file_id
  WHERE NOT (f.name LIKE '\_%' ESCAPE '\' OR f.name LIKE '.%')
)
SELECT folder, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY folder, word
"""

# Counts of each level by a query of its own, in DuckDB SQL.
WORD_COUNT_ROLLUP_SQL = r"""
WITH tokens AS (
  SELECT f.folder, date_trunc('day', f.modified_at) AS day, unnest(regexp_extract_all(t.line, '[^ \t\n\r\f]+')) AS word
  FROM text_lines t JOIN corpus_files f ON f.file_id = t.file_id
  WHERE NOT (f.name LIKE '\_%' ESCAPE '\' OR f.name LIKE '.%')
)
SELECT 'day' AS level, folder, day, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY folder, day, word
UNION ALL
SELECT 'folder', folder, NULL, word, count(*)::BIGINT FROM tokens GROUP BY folder, word
UNION ALL
SELECT 'corpus', NULL, NULL, word, count(*)::BIGINT FROM tokens GROUP BY word
"""

# Plain counts per UTC day of write time of visible listed files, in DuckDB SQL.
WORD_COUNT_BY_DAY_SQL = r"""
WITH tokens AS (
  SELECT date_trunc('day', f.modified_at) AS day, unnest(regexp_extract_all(t.line, '[^ \t\n\r\f]+')) AS word
  FROM text_lines t JOIN corpus_files f ON f.file_id = t.file_id
  WHERE NOT (f.name LIKE '\_%' ESCAPE '\' OR f.name LIKE '.%')
)
SELECT day, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY day, word
"""
