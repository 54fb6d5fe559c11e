"""What words say about the text: those that mark a folder, and those that stand together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import fold_case, line_pieces, token_array
from lexicount.operators.counting import count_words, sum_counts
from lexicount.plans.corpus_reports import visible
from lexicount.plans.word_counts import corpus_lines, corpus_patterns
from lexicount.sources.scratch import stored
from lexicount.sources.tables import read_table


def distinctive_words_by_folder(
    spark: SparkSession, tables_dir: str, k: int = 20, case_sensitive: bool = False, skip_files=("punctuation.txt",)
) -> DataFrame:
    """The ``k`` words that set each folder apart: ``folder, rank, word, cnt, score``.

    The score is the word's count in the folder times the logarithm of all
    folders over those that hold the word, so a word found everywhere scores
    0. Ties go by the word's UTF-8 bytes. Only visible listed files count.
    """
    patterns = corpus_patterns(spark, tables_dir, skip_files)
    listing = read_table(spark, tables_dir, "corpus_files").where(visible()).select("file_id", "folder")
    per_file = count_words(corpus_lines(spark, tables_dir), "line", case_sensitive, patterns, by=["file_id"])
    counts = stored(sum_counts(per_file.join(listing, "file_id"), by=["folder"]), "folder-word-counts")

    folders = counts.select("folder").distinct().count()
    spread_over = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    scored = counts.join(spread_over, "word").withColumn("score", F.round(F.col("cnt") * F.log(F.lit(float(folders)) / F.col("n")), 6))
    order = Window.partitionBy("folder").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("folder", F.col("rank").cast("long").alias("rank"), "word", "cnt", "score")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of neighbouring words of a lowercased line: ``first_word, second_word, cnt, lift``.

    ``lift`` compares the pair's count with what chance would give from how
    often its words open and close pairs; above 1 they attract each other.
    """
    pieces = corpus_lines(spark, tables_dir).select(F.explode(line_pieces(fold_case("line"))).alias("piece"))
    tokens = pieces.select(token_array("piece").alias("t")).where(F.size("t") > 1)
    neighbours = F.arrays_zip(F.slice("t", F.lit(1), F.size("t") - 1).alias("first_word"), F.slice("t", F.lit(2), F.size("t") - 1).alias("second_word"))
    pairs = tokens.select(F.inline(neighbours).alias("first_word", "second_word"))
    counts = stored(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt")), "word-pair-counts")

    total = float(counts.agg(F.sum("cnt")).first()[0] or 0)
    firsts = counts.groupBy("first_word").agg(F.sum("cnt").alias("f"))
    seconds = counts.groupBy("second_word").agg(F.sum("cnt").alias("s"))
    lift = F.col("cnt") * F.lit(total) / (F.col("f").cast("double") * F.col("s"))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select("first_word", "second_word", "cnt", lift.alias("lift"))
