"""What the texts are about: bursts of words over time, central words of a file, and vocabularies that folders share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.text import fold_case
from lexicount.operators.bursts import find_bursts
from lexicount.operators.counting import count_words, sum_counts
from lexicount.operators.lines import split_lines, strip_patterns
from lexicount.operators.tokens import words
from lexicount.operators.word_graph import neighbour_links, rank_words
from lexicount.plans.corpus_reports import DAY_MICROS, visible
from lexicount.plans.word_counts import corpus_lines, corpus_patterns
from lexicount.sources.scratch import fresh_path, stored
from lexicount.sources.tables import read_table

#: Sketches keep 2**13 hashes, which puts the error of an overlap near 0.006 (one standard deviation).
OVERLAP_LG_K = 13


def word_bursts(spark: SparkSession, tables_dir: str, rise: float = 2.0, price: float = 1.0) -> DataFrame:
    """``word, first_day, last_day, cnt, weight``: when lowercased words were suddenly frequent, by the UTC day files were written."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("modified_at") / DAY_MICROS).cast("int"))
    listing = read_table(spark, tables_dir, "corpus_files").where(visible()).select("file_id", day.alias("day"))
    per_file = count_words(corpus_lines(spark, tables_dir), "line", False, by=["file_id"])
    return find_bursts(stored(sum_counts(per_file.join(listing, "file_id"), by=["day"]), "daily-word-counts"), rise, price)


def keyword_rank(spark: SparkSession, tables_dir: str, skip_files=("punctuation.txt", "frequent.txt")) -> DataFrame:
    """``file_id, word, score``: how central each lowercased word is to its file, once frequent words are deleted."""
    folded = corpus_lines(spark, tables_dir).select("file_id", fold_case("line").alias("line"))
    pieces = strip_patterns(split_lines(folded, "line", ["file_id"], None), "line", corpus_patterns(spark, tables_dir, skip_files))
    return rank_words(neighbour_links(pieces, "line", "file_id"), "file_id")


def write_folder_vocabularies(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write one small summary of the lowercased words of every folder to ``path``: ``folder, words``.

    Words are summed up per file before files meet their folders, so no text is shuffled.
    """
    listing = read_table(spark, tables_dir, "corpus_files").where(visible()).select("file_id", "folder")
    tokens = words(corpus_lines(spark, tables_dir), "line", False, keep=["file_id"])
    per_file = tokens.groupBy("file_id").agg(F.theta_sketch_agg("word", OVERLAP_LG_K).alias("words"))
    per_file.join(listing, "file_id").groupBy("folder").agg(F.theta_union_agg("words", OVERLAP_LG_K).alias("words")).write.parquet(path)


def folder_vocabulary_overlap(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """``folder, other_folder, overlap``: estimated share of the words of either folder that both hold, for every two folders.

    Compares the summaries at ``summaries``, or ones written for the purpose.
    """
    if summaries is None:
        summaries = fresh_path(spark, "folder-vocabularies")
        write_folder_vocabularies(spark, tables_dir, summaries)
    one = spark.read.parquet(summaries)
    other = one.select(F.col("folder").alias("other_folder"), F.col("words").alias("other_words"))
    common = F.theta_sketch_estimate(F.theta_intersection("words", "other_words"))
    either = F.theta_sketch_estimate(F.theta_union("words", "other_words", OVERLAP_LG_K))
    return one.join(other, F.col("folder") < F.col("other_folder")).select("folder", "other_folder", F.least(common / either, F.lit(1.0)).alias("overlap"))


def _exact_word_pattern(word: str) -> F.Column:
    """A regular expression that matches the whole token ``word`` and nothing else; all but letters and digits are written as code points."""
    char = lambda c: F.when(c.rlike(r"^[\p{L}\p{N}]$"), c).otherwise(F.concat(F.lit(r"\x{"), F.hex(F.ascii(c)), F.lit("}")))
    return F.concat(F.lit(r"(?<![^ \t\n\r\f])"), F.array_join(F.transform(F.split(word, ""), char), ""), F.lit(r"(?![^ \t\n\r\f])"))


def build_skip_file(spark: SparkSession, tables_dir: str, share: float = 0.5, path: str | None = None) -> DataFrame:
    """``word, files, pattern`` of the lowercased words found in at least ``share`` of all files that hold any word.

    The patterns are also written as a skip file, one a line, in the new
    folder ``path``. Folded counts with that file lack these words only.
    """
    listing = read_table(spark, tables_dir, "corpus_files").where(visible()).select("file_id")
    held = words(corpus_lines(spark, tables_dir), "line", False, keep=["file_id"]).distinct().join(listing, "file_id", "left_semi")
    held = stored(held, "words-of-files")
    least = share * held.select("file_id").distinct().count()
    common = held.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") >= least)
    common = stored(common.withColumn("pattern", _exact_word_pattern("word")), "common-words")
    # Few rows: a word in that share of the files is counted that often, so there are at most 1/share times a file's mean vocabulary.
    common.select("pattern").coalesce(1).write.text(path or fresh_path(spark, "skip-file"))
    return common
