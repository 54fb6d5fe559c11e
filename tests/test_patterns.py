"""Pattern files, pattern planning and pattern reports."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lexicount.functions.patterns import (
    STEP_TYPE,
    LiteralStep,
    NeedleRegexStep,
    RegexStep,
    WordSetStep,
    apply_stages,
    delete_by_steps,
    literal_text,
    plan_steps,
    required_literal,
    step_rows,
)
from lexicount.operators.counting import count_words
from lexicount.plans import pattern_reports, word_counts
from lexicount.sources.patterns import (
    PatternFileError,
    collect_patterns,
    load_patterns,
    patterns_from_table,
    read_skip_patterns,
)


def test_literal_text():
    assert literal_text("ZX-0123") == "ZX-0123"
    assert literal_text("\\.") == "."
    assert literal_text("\\\\") == "\\"
    assert literal_text("a.b") is None
    assert literal_text("\\bword\\b") is None
    assert literal_text("#a") == "#a"


def test_required_literal():
    assert required_literal("\\bword\\b") == "word"
    assert required_literal("^x") == "x"
    assert required_literal("a$") == "a"
    assert required_literal("https?://[^ ]*") == "http"
    assert required_literal("<[^>]*>") == "<"
    assert required_literal("\\b\\w+\\b") is None
    assert required_literal("^") is None
    assert required_literal("a|b") is None
    assert required_literal("ab*") == "a"
    assert required_literal("a{2}") is None
    assert required_literal("[a-z]+@[a-z]+") == "@"
    assert required_literal("[0-9]+([.,][0-9]+)*") is None
    assert required_literal("\\p{M}") is None


GUARD_PATTERNS = [
    "\\bcat\\b", "https?://[^ ]*", "<[^>]*>", "ab*c", "do?g", "\\[[0-9]+\\]", "^a", "o$", "xy+",
    "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+", "\\s+:\\s*", "\\w+\\.com", "[0-9]{2,3}kg",
]
# Made-up lines with links, markup and near misses of each pattern.
GUARD_LINES = [
    "a cat <b>x</b> http://e.x/y https://z", "acbc abbbc dg dog [12] [x]", "o", "xxy xy catcat", "a",
    "mail jo.e@ex.com or x@y : ok  :b", "12kg 1234kg 5kg site.com", "plain words only",
]


def test_required_literal_is_in_every_match(spark):
    df = spark.createDataFrame([(s,) for s in GUARD_LINES], "line string")
    for pattern in GUARD_PATTERNS:
        needle = required_literal(pattern)
        assert needle is not None
        matches = [m for r in df.select(F.regexp_extract_all("line", F.lit(pattern), 0).alias("m")).collect() for m in r.m]
        assert matches, pattern
        assert all(needle in m for m in matches), pattern


def test_plan_steps_kinds():
    steps = plan_steps(["", "ZX-1", "ZX-2", "\\bw\\b", "\\bv\\b", "\\bx-y\\b", "[0-9]+", "a", "\\bz\\b"])
    assert [type(s) for s in steps] == [LiteralStep, WordSetStep, NeedleRegexStep, RegexStep, LiteralStep, WordSetStep]
    assert steps[0].literals == ("ZX-1", "ZX-2")
    assert steps[1].words == ("w", "v")


def _brute_force(df, column, patterns):
    """Apply every pattern with one regexp_replace each, in order, no planning."""
    valid = [p for p in patterns]
    arr = F.array(*[F.lit(p) for p in valid]) if valid else F.array().cast("array<string>")
    return df.select(
        F.aggregate(arr, F.col(column), lambda acc, p: F.regexp_replace(acc, p, F.lit(""))).alias(column)
    )


PATTERN_LISTS = [
    ["ZX-12", "ZX-ab", "ZX-", "\\bcat\\b", "dog", "\\s+", "^a", "o$"],
    ["https?://[^ \\t]*", "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+", "<[^>]*>", "&[a-z]+;", "[0-9]+([.,][0-9]+)*", "#[0-9]+"],
    [f"id{i:03d}x" for i in range(60)] + ["\\bid\\b", "[0-9]+", "d0"],
    ["\\bthe\\b", "\\ba\\b", "\\.", ",", "!", "é", "​", "\\p{M}"],
    [f"\\bw{i}\\b" for i in range(30)] + [f"w{i}" for i in range(30)],
    ["\\bab\\b", "\\babc\\b", "\\bw1\\b", "\\bw2\\b", "\\bé\\b", "\\bγζψς\\b", "\\b_x\\b", "\\be\\b"],
]

# Made-up lines exercising deletion joins, anchors, accents and combining marks.
LINES = [
    "ZX-ZX-12ab cat dog dogma the a.",
    "id001x id002xid003x id0 d0d0 12345",
    "a cat\tsat, on the mat! é é x​y",
    "w1 w2w3 w29 w30 ow1",
    "see https://ex.com/a?b=1 or mail a.b@c.org &amp; <i>x</i> #12 3.5,7",
    "ab abc abcd w1w2 w1_w2 w1-w2 -w1- w2.w1 _x _x_ é e\u0301 e\u0301w1 w1\u0301 γζψς γζψςα ab-abc",
    "w1 w1 w2\tw2 abc,ab;e e_ 2e e2",
    "",
    "o",
    None,
]


@pytest.mark.parametrize("patterns", PATTERN_LISTS)
def test_stages_equal_brute_force(spark, patterns):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = [r.line for r in apply_stages(df, "line", patterns).collect()]
    want = [r.line for r in _brute_force(df, "line", patterns).collect()]
    assert got == want


def test_read_skip_patterns_from_files(spark, scratch):
    a = os.path.join(scratch, "b.txt")
    b = os.path.join(scratch, "a.txt")
    with open(a, "w", newline="") as f:
        f.write("b\n\na\nb\n")
    with open(b, "w", newline="") as f:
        f.write("a\r\nc\r\n")
    rows = read_skip_patterns(spark, [a, b]).orderBy("position").collect()
    assert [(r.position, r.pattern) for r in rows] == [(0, "b"), (1, ""), (2, "a"), (3, "c")]


def test_read_skip_patterns_rejects_hidden_and_missing(spark, scratch):
    hidden = os.path.join(scratch, "_x.txt")
    with open(hidden, "w") as f:
        f.write("a\n")
    with pytest.raises(PatternFileError):
        read_skip_patterns(spark, [hidden])
    with pytest.raises(Exception):
        read_skip_patterns(spark, [os.path.join(scratch, "missing.txt")]).collect()


def _pattern_table(spark, files):
    return spark.createDataFrame(list(files.items()), "name string, content string")


def test_patterns_from_table_order_and_errors(spark):
    table = _pattern_table(spark, {"a.txt": "x\r\ny\n", "b.txt": "y\nz", "bad.txt": "(\n", "_h.txt": "q\n"})
    rows = patterns_from_table(table, ["b.txt", "a.txt", "b.txt"]).orderBy("position").collect()
    assert [r.pattern for r in rows] == ["y", "z", "x"]
    assert [r.position for r in rows] == [0, 1, 2]
    with pytest.raises(PatternFileError):
        patterns_from_table(table, ["nope.txt"])
    with pytest.raises(PatternFileError):
        patterns_from_table(table, ["_h.txt"])
    with pytest.raises(PatternFileError):
        load_patterns(table, ["bad.txt"])


def test_empty_and_final_terminator(spark):
    table = _pattern_table(spark, {"e.txt": "", "t.txt": "a\n\n", "u.txt": "a\rb"})
    assert collect_patterns(patterns_from_table(table, ["e.txt"])) == []
    assert collect_patterns(patterns_from_table(table, ["t.txt"])) == ["a", ""]
    assert collect_patterns(patterns_from_table(table, ["u.txt"])) == ["a", "b"]


def test_validate_patterns(spark, sf001):
    rows = pattern_reports.validate_patterns(spark, sf001).collect()
    broken = {r.pattern: r.valid for r in rows if r.name == "broken.txt"}
    assert broken["(unclosed"] is False
    assert broken["[a-"] is False
    assert broken["\\."] is True
    assert all(r.line_no >= 1 for r in rows)


def test_pattern_deletions_agree_with_skip_counts(spark, sf001):
    files = ["markup.txt", "punctuation.txt", "frequent.txt", "junk_ids.txt"]
    report = pattern_reports.pattern_deletions(spark, sf001, files).collect()
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    patterns = load_patterns(spark.read.parquet(f"{sf001}/pattern_files.parquet"), files)
    pieces = lines.select(F.explode(F.split("line", "\r\n|\r|\n", -1)).alias("line"))
    before = pieces.select(F.sum(F.length("line"))).collect()[0][0]
    after = _brute_force(pieces, "line", patterns).select(F.sum(F.length("line"))).collect()[0][0]
    assert sum(r.chars_deleted for r in report) == before - after
    assert [r.position for r in sorted(report, key=lambda r: r.position)] == list(range(len(report)))
    for r in report:
        assert r.matches <= r.chars_deleted
        assert (r.matches == 0) == (r.chars_deleted == 0)


def test_hash_order_is_a_permutation(spark, sf001):
    files = list(word_counts.DEFAULT_SKIP_FILES)
    ordered = patterns_from_table(spark.read.parquet(f"{sf001}/pattern_files.parquet"), files)
    plain = collect_patterns(ordered)
    hashed = pattern_reports.hash_set_order(ordered)
    assert sorted(plain) == sorted(hashed)


def test_hash_order_matches_java_hash_set_for_small_sets(spark):
    # java.util.HashSet of "a", "b", "c" iterates in slot order of their hashes 97, 98, 99.
    table = _pattern_table(spark, {"p.txt": "c\nb\na\n"})
    assert pattern_reports.hash_set_order(patterns_from_table(table, ["p.txt"])) == ["a", "b", "c"]


def test_driver_and_spark_orders_agree(spark, sf001):
    files = spark.read.parquet(f"{sf001}/pattern_files.parquet")
    for names in (["order_a.txt", "order_b.txt"], ["frequent.txt", "punctuation.txt", "frequent.txt"], ["empty.txt"]):
        assert load_patterns(files, names) == collect_patterns(patterns_from_table(files, names))


@pytest.mark.parametrize(
    "names",
    [list(word_counts.DEFAULT_SKIP_FILES), ["order_a.txt", "order_b.txt"], ["frequent.txt", "junk_ids.txt"]],
)
def test_hash_order_matches_a_real_java_hash_set(spark, sf001, names):
    ordered = patterns_from_table(spark.read.parquet(f"{sf001}/pattern_files.parquet"), names)
    plain = collect_patterns(ordered)
    java_set = spark.sparkContext._jvm.java.util.HashSet()
    for p in plain:
        java_set.add(p)
    iterator = java_set.iterator()
    in_java_order = []
    while iterator.hasNext():
        in_java_order.append(iterator.next())
    assert pattern_reports.hash_set_order(ordered) == in_java_order


@pytest.mark.parametrize("case_sensitive", [True, False])
def test_default_skip_counts_equal_brute_force(spark, sf001, case_sensitive):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    patterns = load_patterns(spark.read.parquet(f"{sf001}/pattern_files.parquet"), word_counts.DEFAULT_SKIP_FILES)
    got = {r.word: r.cnt for r in count_words(lines, "line", case_sensitive, patterns).collect()}
    text = F.col("line") if case_sensitive else F.lower("line")
    pieces = lines.select(F.explode(F.split(text, "\r\n|\r|\n", -1)).alias("line"))
    stripped = _brute_force(pieces, "line", patterns)
    tokens = stripped.select(F.explode(F.split("line", "[ \t\n\r\f]+")).alias("word")).where(F.col("word") != "")
    want = {r.word: r["count"] for r in tokens.groupBy("word").count().collect()}
    assert got == want


def test_long_literal_runs_are_deleted_in_order(spark):
    """Identifiers deleted in one scan, also where a deletion puts another identifier together."""
    ids = [f"ZX-{i:04d}" for i in range(40)]
    patterns = [*ids, "fa", "aistuvo", "aa", "Z"]
    steps = plan_steps(patterns)
    assert [(len(s.literals), s.apart) for s in steps] == [(41, True), (3, False)]
    lines = ["ZX-0001 kept ZX-0099", "ZXZX-0003-0002 x", "ZXZX-0002-0001 x", "ZX-0ZX-0007001", "faistuvo aaa", "nothing", ""]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    want = []
    for line in lines:
        for p in patterns:
            line = line.replace(p, "")
        want.append(line)
    assert [r.line for r in apply_stages(df, "line", patterns).collect()] == want
    steps_as_data = F.from_json(F.lit(json.dumps(step_rows(patterns))), f"array<{STEP_TYPE}>")
    pieces = F.array(F.struct(F.col("line").alias("piece"), F.lit(2).cast("long").alias("copies")))
    by_data = df.select(F.inline(delete_by_steps(pieces, steps_as_data))).collect()
    assert [(r.piece, r.copies) for r in by_data] == [(line, 2) for line in want]
