"""Property tests: generated texts counted by Spark and by a plain Python model."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexicount.operators.counting import count_words, sum_counts

# Letters with special lowercase rules, the five delimiters, characters that
# look like delimiters but are not, punctuation and a byte-order mark.
ALPHABET = "aAbBzZΣσςİiéÉ \t\n\r\f\u000b ﻿.,!?-_#"
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), max_size=12)
LITERALS = st.lists(st.text(alphabet="abAB.,-", min_size=1, max_size=3), max_size=4)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _model(texts, case_sensitive=True, literals=()):
    counts = Counter()
    for text in texts:
        if text is None:
            continue
        if not case_sensitive:
            text = text.lower()
        for piece in re.split("\r\n|\r|\n", text):
            for literal in dict.fromkeys(literals):
                piece = piece.replace(literal, "")
            counts.update(w for w in re.split("[ \t\n\r\f]+", piece) if w)
    return dict(counts)


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, line string")


@SETTINGS
@given(texts=TEXTS, case_sensitive=st.booleans(), literals=LITERALS)
def test_counts_match_model(spark, texts, case_sensitive, literals):
    patterns = [re.sub(r"([.,\-])", r"\\\1", s) for s in dict.fromkeys(literals)]
    got = {r.word: r.cnt for r in count_words(_frame(spark, texts), "line", case_sensitive, patterns).collect()}
    assert got == _model(texts, case_sensitive, literals)


@SETTINGS
@given(texts=TEXTS, parts=st.integers(min_value=1, max_value=5))
def test_repartitioning_and_halves_change_nothing(spark, texts, parts):
    df = _frame(spark, texts)
    whole = {r.word: r.cnt for r in count_words(df, "line").collect()}
    spread = {r.word: r.cnt for r in count_words(df.repartition(parts), "line").collect()}
    half = len(texts) // 2
    halves = count_words(df.where(F.col("id") < half), "line").unionByName(
        count_words(df.where(F.col("id") >= half), "line")
    )
    merged = {r.word: r.cnt for r in sum_counts(halves).collect()}
    assert whole == spread == merged
