"""Count-line parsing, sorted part files and the count-file sink."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from lexicount.operators.counting import sum_counts
from lexicount.operators.sorting import sort_counts

# Stored count lines, well formed and malformed, made up for the test.
LINES = [
    ("a\t1", None, 1),
    ("a\t007", None, 7),
    ("noTab", "no_tab", None),
    ("a\t1\t2", "extra_tab", None),
    ("\t5", "empty_word", None),
    ("w\t-3", "negative_count", None),
    ("w\t9223372036854775807", None, 9223372036854775807),
    ("w\t9223372036854775808", "overflow", None),
    ("w\t", "bad_count", None),
    ("w\t+3", "bad_count", None),
    ("w\t 3", "bad_count", None),
    ("w\t3\r", "bad_count", None),
    ("w\t3x", "bad_count", None),
    ("w\t٣", "bad_count", None),
    ("", "no_tab", None),
]


def test_sum_counts_is_64_bit_and_mergeable(spark):
    pairs = spark.createDataFrame([("a", 2147483647), ("a", 1), ("b", 2)], "word string, cnt long")
    assert {r.word: r.cnt for r in sum_counts(pairs).collect()} == {"a": 2147483648, "b": 2}
    halves = sum_counts(pairs.where("cnt > 1")).unionByName(sum_counts(pairs.where("cnt <= 1")))
    assert {r.word: r.cnt for r in sum_counts(halves).collect()} == {"a": 2147483648, "b": 2}


def _part_rows(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    out = []
    for p in parts:
        with open(p, encoding="utf-8", newline="") as f:
            out.append(f.read().split("\n")[:-1])
    return out


WORDS = ["a", "Z", "é", "～", "😀", "10", "2", "\"q\"", "a,b", "c\\d", "x\u000by", "n b"]


def test_sort_order_is_utf8_bytes(spark):
    counts = spark.createDataFrame([(w, 1) for w in WORDS], "word string, cnt long")
    got = [r.word for r in sort_counts(counts, 1).collect()]
    assert got == sorted(WORDS, key=lambda w: w.encode("utf-8"))


def test_count_total_law(spark, sf001):
    from lexicount.plans import corpus_steps, word_counts

    counts = word_counts.word_count(spark, sf001)
    total = corpus_steps.total_words(spark, sf001, case_sensitive=True, skip_files=())
    assert counts.agg(F.sum("cnt")).collect()[0][0] == total.collect()[0].input_words
