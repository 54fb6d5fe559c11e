"""A stored index of words and their places, and phrase search in it.

The index is a Parquet table with one row per word and place, sorted by word.
A search for a few words reads only the row groups that hold them, however
large the text is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import fold_case
from lexicount.operators.lines import split_lines, strip_patterns
from lexicount.operators.tokens import tokenize


#: Bytes of text whose words one task sorts into the index, and places that one task compares in a search.
TASK_BYTES, TASK_PLACES = 16 * 1024 * 1024, 2_000_000


def _tasks(size: int, most: int, spark: SparkSession) -> int:
    """So many tasks that each has about ``most`` of ``size``. Words compress so well that their size on disk is no guide."""
    return max(-(-size // most), spark.sparkContext.defaultParallelism)


def indexed_words(df: DataFrame, column: str, patterns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep``, ``piece``, ``position`` and ``word`` of every word, lowercased and without what ``patterns`` match."""
    folded = df.select(*keep, fold_case(column).alias(column))
    pieces = strip_patterns(split_lines(folded, column, keep), column, patterns)
    return tokenize(pieces, column, [*keep, "piece"], "position")


def write_phrase_index(lines: DataFrame, column: str, key: Sequence[str], patterns: Sequence[str], path: str) -> None:
    """Write the index of ``lines[column]`` to ``path``.

    ``key`` columns name a line; lines with equal keys are copies and count
    once. ``patterns`` are deleted from the text, and from phrases searched
    later. Places are part of the range by which words are dealt out, so a
    word found everywhere is written by many tasks.
    """
    places = indexed_words(lines, column, patterns, key)
    order = ["word", *key, "piece", "position"]
    spark = lines.sparkSession
    size = lines.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0]
    places.repartitionByRange(_tasks(size, TASK_BYTES, spark), *order[:-2]).dropDuplicates(order).sortWithinPartitions(*order).select(*order).write.parquet(f"{path}/places")
    spark.createDataFrame(list(enumerate(patterns)), "position long, pattern string").coalesce(1).write.parquet(f"{path}/patterns")


def index_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """``word, cnt`` of a stored index."""
    return spark.read.parquet(f"{path}/places").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def normal_phrases(spark: SparkSession, path: str, phrases: Sequence[str]) -> list[list[str]]:
    """The distinct word lists that ``phrases`` become under the rules of the stored index; each line of a phrase is one of its own."""
    patterns = [r.pattern for r in spark.read.parquet(f"{path}/patterns").orderBy("position").collect()]
    given = spark.createDataFrame(list(enumerate(phrases)), "number long, phrase string")
    found: dict[tuple[int, int], list[str]] = {}
    for r in sorted(indexed_words(given, "phrase", patterns, ["number"]).collect()):  # as many rows as words were asked for
        found.setdefault((r.number, r.piece), []).append(r.word)
    return list({" ".join(words): words for words in found.values()}.values())


def find_phrases(spark: SparkSession, path: str, phrases: Sequence[str]) -> DataFrame:
    """``phrase``, the indexed key columns, ``piece`` and ``position`` of every place where one of ``phrases`` stands.

    Only places of the phrases' own words are read. They are brought together
    by line piece, where neighbours in position spell the phrase.
    """
    wanted = normal_phrases(spark, path, phrases)
    places = spark.read.parquet(f"{path}/places")
    piece = [c for c in places.columns if c not in ("word", "position")]
    asked = spark.createDataFrame([(" ".join(words),) for words in wanted], "phrase string")
    lengths = sorted({len(words) for words in wanted})
    if not lengths:
        return places.select(F.lit("").alias("phrase"), *piece, "position").limit(0)
    own = places.where(F.col("word").isin(sorted({w for words in wanted for w in words})))
    own = own.repartition(_tasks(own.count(), TASK_PLACES, spark), *piece)
    ahead = F.collect_list(F.struct("position", "word")).over(Window.partitionBy(*piece).orderBy("position").rowsBetween(0, lengths[-1] - 1))
    unbroken = [
        F.when(F.get("ahead", F.lit(n - 1))["position"] == F.col("position") + (n - 1), F.concat_ws(" ", F.slice("ahead", 1, n)["word"])) for n in lengths
    ]
    runs = own.withColumn("ahead", ahead).select(F.explode(F.array(*unbroken)).alias("phrase"), *piece, "position").where("phrase IS NOT NULL")
    return runs.join(asked, "phrase", "left_semi")
