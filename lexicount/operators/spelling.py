"""Pairs of words that a few edits turn into each other.

Comparing all words with all others would be hopeless, so words meet by keys
that any such pair must share. Short words share what is left after deleting
a few letters. A longer word is cut into one part more than there are edits:
at least one part then stands unchanged in the other word, almost in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least characters of a part by which longer words meet.
PART = 3


def _shortened(word: Column, edits: int) -> Column:
    """The word and everything that deleting up to ``edits`` characters leaves of it."""
    one_less = lambda w: F.when(F.length(w) > 0, F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, F.length(w))))).otherwise(F.array().cast("array<string>"))
    found = F.array(word)
    for _ in range(edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, one_less))))
    return found


def _part(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a part of a word of ``length`` characters."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    return start, F.floor(length * (number + 1) / (edits + 1)).cast("int") - start


def _parts(edits: int) -> Column:
    """A word's own parts: ``(length, number, part)``."""
    keys = []
    for number in range(edits + 1):
        start, size = _part(F.col("length"), number, edits)
        keys.append(F.struct(F.col("length").alias("of"), F.lit(number).alias("number"), F.substring("word", start + 1, size).alias("part")))
    return F.array(*keys)


def _places(edits: int) -> Column:
    """What stands where a part of an equally long or shorter word could be found in this one."""
    keys = []
    for less in range(edits + 1):
        of = F.col("length") - less
        for number in range(edits + 1):
            start, size = _part(of, number, edits)
            for shift in range(-edits, edits + 1):
                at = start + shift
                inside = (at >= 0) & (at + size <= F.col("length"))
                keys.append(F.when(inside, F.struct(of.alias("of"), F.lit(number).alias("number"), F.substring("word", at + 1, size).alias("part"))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def similar_words(counts: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different words at most ``max_edits`` insertions, deletions or replacements of a character apart.

    ``counts`` holds ``word`` and ``cnt``, each word once. Returns ``word`` and
    ``cnt`` of the more frequent word (of two equals, the smaller by UTF-8
    bytes), ``variant`` and ``variant_cnt`` of the other one, and ``edits``.
    """
    border = PART * (max_edits + 1)  # words from this length on have parts of PART characters or more
    words = counts.select("word", "cnt", F.length("word").alias("length"))
    other = lambda df: df.select(F.col("word").alias("word2"), F.col("cnt").alias("cnt2"), F.col("length").alias("length2"), "key")
    keyed = words.where(F.col("length") < border + max_edits).withColumn("key", F.explode(_shortened(F.col("word"), max_edits)))
    short = keyed.join(other(keyed), "key").where((F.col("word") < F.col("word2")) & (F.least("length", "length2") < border))
    long = words.where(F.col("length") >= border)
    parts, places = long.withColumn("key", F.explode(_parts(max_edits))), long.withColumn("key", F.explode(_places(max_edits)))
    same_length_once = (F.col("length") < F.col("length2")) | (F.col("word") < F.col("word2"))
    near = lambda df: df.select("word", "cnt", "word2", "cnt2", F.levenshtein("word", "word2", max_edits).cast("long").alias("edits")).where("edits > 0")
    pairs = near(short).unionByName(near(parts.join(other(places), "key").where(same_length_once))).distinct()
    first = (F.col("cnt") > F.col("cnt2")) | ((F.col("cnt") == F.col("cnt2")) & (F.col("word") < F.col("word2")))
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return pairs.select(pick("word", "word2").alias("word"), pick("cnt", "cnt2").alias("cnt"), pick("word2", "word").alias("variant"), pick("cnt2", "cnt").alias("variant_cnt"), "edits")
