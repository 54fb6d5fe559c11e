"""Deleting patterns from distinct words against deleting them from whole lines."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexicount.functions.text import line_pieces, maybe_fold
from lexicount.functions.units import can_cut, crossed_delimiters
from lexicount.operators.counting import count_tokens, count_words, counted_units, folded_units, sum_counts, unit_words
from lexicount.operators.lines import strip_patterns
from lexicount.operators.tokens import tokenize
from lexicount.plans import approximate, corpus_reports

LISTS = [
    [r"\bthe\b", "the ", r"\.", "st"],
    [r"\.", "the ", "he ", "a"],
    ["<[^>]*>", r"https?://[^ \t]*", "the ", "[0-9]+([.,][0-9]+)*"],
    ["a b", "t", "^a", "e$", "# the"],
    [r"\s+", "the"],
    ["t ", "x", "t "],
]


def words_after(text, patterns, deleted=None):
    for piece in re.split("\r\n|\r|\n", text):
        for p in patterns:
            if deleted is not None:
                deleted[p] += len("".join(m[0] for m in re.finditer(p, piece)))
            piece = re.sub(p, "", piece)
        yield from re.findall("[^ \t\n\r\f]+", piece)


def made_up_lines():
    r = random.Random(5)
    parts = ["the", "bathe", "t.he", "The", "th", "e", "a", "b", "st", "x", "<", ">", "#", "http://a.b", "12,3", ".", "xt", "he", " ", " ", "  ", "\t", "\f", "\n"]
    return ["".join(r.choice(parts) + r.choice(["", " ", " "]) for _ in range(r.randrange(12))) for _ in range(600)]


@pytest.mark.parametrize("patterns", LISTS)
def test_words_are_those_of_whole_lines(spark, patterns):
    lines = made_up_lines()
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    for case_sensitive in (True, False):
        want = Counter(w for x in lines for w in words_after(x if case_sensitive else x.lower(), patterns))
        assert {r.word: r.cnt for r in count_words(df, "line", case_sensitive, patterns).collect()} == want


def test_patterns_run_once_for_a_repeated_word(spark):
    df = spark.createDataFrame([(f"tea the bathe{'.' * (i % 2)} {i % 7} stone",) for i in range(500)], "line string")
    assert counted_units(df, "line", True, [r"\.", "[0-9]+", r"\bstone\b"]).count() == 12
    assert counted_units(df, "line", True, [r"\.", "the ", "<[^>]*>"]).count() < 30


def test_patterns_that_may_cross_words():
    within = [r"\bthe\b", r"\.", "&[a-z]+;", "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+", r"\p{M}", r"(?:a|b)+?", r"[^\s]+"]
    assert [crossed_delimiters(p) for p in within] == [""] * len(within)
    assert [crossed_delimiters(p) for p in ["the ", r"x[^ \t]*", "<[^>]*>", ".", "^a", r"[^\\t]", r"\s", "(?i)a"]] == [" ", "\f", *[" \t\f"] * 6]
    assert can_cut("<[^>]*>") and not can_cut(r"\s+") and not can_cut("(?=a)")


@pytest.mark.parametrize("patterns", [*LISTS, ["i̇ x", "ς ", "K "]])
def test_one_set_of_units_serves_both_cases(spark, patterns):
    lines = [*made_up_lines(), *(x.upper() for x in made_up_lines()), "İ x ΟΔΟΣ a K b K c", "ος ΑΣ. THE END t h e"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    units = counted_units(df, "line", True, patterns, any_case=True)
    for given, case_sensitive in ((units, True), (folded_units(units, "line"), False)):
        got = {r.word: r.cnt for r in sum_counts(unit_words(given, "line", patterns)).collect()}
        whole = strip_patterns(df.select(F.explode(line_pieces(maybe_fold("line", case_sensitive))).alias("line")), "line", patterns)
        assert got == {r.word: r.cnt for r in count_tokens(tokenize(whole, "line")).collect()}


@pytest.mark.parametrize("report, passes", [(corpus_reports.vocabulary_size, 0), (approximate.approx_vocabulary_size, 1)])
def test_vocabulary_reports_delete_patterns_from_stored_words(spark, sf001, report, passes):
    plan = report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("text_lines.parquet") == passes
