"""Small hand-built cases for the counting pipeline: folding, deletion, tokens."""

import pytest
from pyspark.sql import functions as F

from lexicount.operators.counting import count_words, total_words
from lexicount.operators.tokens import words

CASES = [
    ("basic", ["red fish", "blue fish"], True, [], {"red": 1, "blue": 1, "fish": 2}),
    ("duplicate_lines", ["a a", "a a"], True, [], {"a": 4}),
    ("case_and_punctuation_kept", ["Sea sea sea, SEA!"], True, [],
     {"Sea": 1, "sea": 1, "sea,": 1, "SEA!": 1}),
    ("fold", ["Sea sea sea, SEA!"], False, [], {"sea": 2, "sea,": 1, "sea!": 1}),
    ("fold_and_skip", ["Sea sea sea, SEA!"], False, [",", "!"], {"sea": 4}),
    ("fold_runs_before_skip", ["Sea Sky"], False, ["Sea", "sky"], {"sea": 1}),
    ("skip_hits_substrings", ["to stop tomato"], True, ["to"], {"sp": 1, "ma": 1}),
    ("skip_joins_neighbours", ["a,b ab"], True, [","], {"ab": 2}),
    ("skip_is_regex", ["a.b c"], True, ["."], {}),
    ("skip_not_trimmed", ["a b", "c"], True, [" "], {"ab": 1, "c": 1}),
    ("skip_has_no_comments", ["#a b"], True, ["#a"], {"b": 1}),
    ("empty_pattern", ["a b"], True, [""], {"a": 1, "b": 1}),
    ("anchors_are_per_line", ["xa\nxb\r\nxc\rxd"], True, ["^x"], {"a": 1, "b": 1, "c": 1, "d": 1}),
    ("skip_never_joins_lines", ["a b\nc"], True, ["\\s"], {"ab": 1, "c": 1}),
    ("delimiters", ["  a\tb\fc  a "], True, [], {"a": 2, "b": 1, "c": 1}),
    ("non_delimiters", ["a\u000bb c d"], True, [], {"a\u000bb": 1, "c d": 1}),
    ("bom_is_a_token_character", ["﻿a a"], True, [], {"﻿a": 1, "a": 1}),
    ("blank_lines", ["", " \t"], True, [], {}),
    ("no_lines", [], True, [], {}),
    ("order_ab_first", ["abc"], True, ["ab", "bc"], {"c": 1}),
    ("order_bc_first", ["abc"], True, ["bc", "ab"], {"a": 1}),
    ("deletion_creates_match", ["abc"], True, ["b", "ac"], {}),
    ("literal_deletion_creates_match", ["ZX-ZX-12ab"], True, ["ZX-12", "ZX-ab"], {}),
    ("escaped_literal", ["a.b?c"], True, ["\\.", "\\?"], {"abc": 1}),
    ("unicode_fold", ["ÉTÉ été ΟΔΟΣ İ"], False, [], {"été": 2, "οδος": 1, "i̇": 1}),
    ("final_sigma_before_punctuation", ["ΟΔΟΣ. ΣΑ"], False, [], {"οδος.": 1, "σα": 1}),
    ("null_text", [None, "a"], True, [], {"a": 1}),
    ("null_text_with_patterns", [None, "a b"], True, ["b"], {"a": 1}),
]


def _frame(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id long, line string")


@pytest.mark.parametrize("name,lines,case_sensitive,skip,expected", CASES, ids=[c[0] for c in CASES])
def test_counts(spark, name, lines, case_sensitive, skip, expected):
    df = _frame(spark, lines)
    got = {r.word: r.cnt for r in count_words(df, "line", case_sensitive, skip).collect()}
    assert got == expected
    total = total_words(words(df, "line", case_sensitive, skip)).collect()[0].input_words
    assert total == sum(expected.values())


def test_duplicate_pattern_runs_once(spark):
    from lexicount.sources.patterns import collect_patterns, ordered_patterns

    contents = spark.createDataFrame([(0, "ab\nab\n")], "file_rank int, content string")
    patterns = collect_patterns(ordered_patterns(contents))
    assert patterns == ["ab"]
    got = {r.word: r.cnt for r in count_words(_frame(spark, ["aabb"]), "line", True, patterns).collect()}
    assert got == {"ab": 1}


def test_counts_schema(spark):
    out = count_words(_frame(spark, ["a"]), "line")
    assert out.schema.simpleString() == "struct<word:string,cnt:bigint>"


def test_invalid_pattern_raises(spark):
    with pytest.raises(Exception):
        count_words(_frame(spark, ["a(b"]), "line", True, ["("]).collect()


def test_many_patterns_do_not_overflow(spark):
    # 1,200 regex patterns and 1,200 literal patterns, each matching nothing but one word.
    regexes = [f"\\bw{i}\\b" for i in range(1200)]
    literals = [f"lit{i:04d}" for i in range(1200)]
    df = _frame(spark, ["w5 w1199 keep lit0007 x", "w12 plain"])
    got = {r.word: r.cnt for r in count_words(df, "line", True, regexes + literals).collect()}
    assert got == {"keep": 1, "x": 1, "plain": 1}
