"""Jobs about the skip-pattern files themselves.

* ``read_skip_patterns``: the ordered distinct pattern list of named files.
* ``validate_patterns``: every line of every file, with whether it compiles.
* ``pattern_deletions``: how much text each pattern deletes when the list
  runs in order, to tune skip files.
* ``word_count_skip_hash_order``: skip-mode counts with the patterns applied
  in the iteration order of a ``java.util.HashSet`` filled in file and line
  order, which is how earlier runs of the job held them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.count_lines import wrap_int32
from lexicount.functions.patterns import (
    LiteralStep,
    NeedleRegexStep,
    RegexStep,
    WordSetStep,
    plan_steps,
    required_literal,
)
from lexicount.functions.text import literal_array
from lexicount.operators.counting import count_words, counted_units
from lexicount.plans.word_counts import DEFAULT_SKIP_FILES, corpus_lines
from lexicount.sources.patterns import (
    collect_patterns,
    is_hidden,
    java_regex_valid,
    pattern_lines,
    patterns_from_table,
)
from lexicount.sources.tables import read_table


def read_skip_patterns(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    """``position, pattern`` of the named pattern files (default: every visible file by name)."""
    files = read_table(spark, tables_dir, "pattern_files")
    if names is None:
        names = sorted(r["name"] for r in files.select("name").collect() if not is_hidden(r["name"]))
    return patterns_from_table(files, names)


def validate_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name, line_no, pattern, valid`` for every line of every pattern file, hidden ones too."""
    files = read_table(spark, tables_dir, "pattern_files").select("name", "content")
    lines = pattern_lines(files)
    return lines.select(
        "name",
        (F.col("line_no") + 1).cast("long").alias("line_no"),
        "pattern",
        java_regex_valid("pattern").alias("valid"),
    )


def _hit(position, matches: F.Column, chars: F.Column) -> F.Column:
    pos = position if isinstance(position, F.Column) else F.lit(position)
    return F.struct(
        pos.cast("long").alias("position"),
        matches.cast("long").alias("matches"),
        chars.cast("long").alias("chars"),
    )


def _nonempty_matches(text: F.Column, pattern) -> F.Column:
    pat = pattern if isinstance(pattern, F.Column) else F.lit(pattern)
    return F.size(F.filter(F.regexp_extract_all(text, pat, 0), lambda m: m != F.lit("")))


def _positioned_steps(patterns: list[str]):
    """Deletion steps paired with the list positions of their patterns."""
    kept = [(i, p) for i, p in enumerate(patterns) if p != ""]
    cursor = 0
    for step in plan_steps([p for _, p in kept]):
        if isinstance(step, WordSetStep):
            # Each word is reported on its own; whole-word deletions do not interact.
            step = NeedleRegexStep(tuple(p for _, p in kept[cursor : cursor + len(step.words)]))
        size = len(step.literals) if isinstance(step, LiteralStep) else (
            len(step.patterns) if isinstance(step, NeedleRegexStep) else 1
        )
        yield [i for i, _ in kept[cursor : cursor + size]], step
        cursor += size


def _recording(delete):
    """An ``aggregate`` merge function applying ``delete`` and recording its hit."""

    def merge(acc, e):
        after, hit = delete(acc["text"], e)
        changed = F.struct(
            after.alias("text"),
            F.when(after != acc["text"], F.array_append(acc["hits"], hit)).otherwise(acc["hits"]).alias("hits"),
        )
        return F.when(acc["text"].contains(e["n"]), changed).otherwise(acc)

    return merge


def pattern_deletions(
    spark: SparkSession, tables_dir: str, skip_files=DEFAULT_SKIP_FILES
) -> DataFrame:
    """``position, pattern, matches, chars_deleted`` for each kept pattern.

    Every distinct word, or line piece where a pattern may match across words,
    runs through the list in order, exactly as in skip mode; each pattern records the non-empty matches it deletes and the
    code points they held.  A row only carries entries for patterns that
    deleted something from it, so the per-pattern totals come from a small
    exploded set, not one value per row and pattern.
    """
    files = read_table(spark, tables_dir, "pattern_files")
    ordered = patterns_from_table(files, skip_files)
    patterns = collect_patterns(ordered)
    units = counted_units(corpus_lines(spark, tables_dir), "line", True, patterns)
    hit_type = "array<struct<position:bigint,matches:bigint,chars:bigint>>"
    df = units.select(F.col("line").alias("text"), "copies", F.array().cast(hit_type).alias("hits"))

    for positions, step in _positioned_steps(patterns):
        text, hits = F.col("text"), F.col("hits")
        if isinstance(step, RegexStep):
            after = step.apply(text)
            hit = _hit(positions[0], _nonempty_matches(text, step.pattern), F.length(text) - F.length(after))
            new_hits = F.when(after != text, F.array_append(hits, hit)).otherwise(hits)
            df = df.select(after.alias("text"), "copies", new_hits.alias("hits"))
            continue
        if isinstance(step, LiteralStep):
            entries = [{"p": p, "s": s, "n": s} for p, s in zip(positions, step.literals)]

            def delete(acc_text, e):
                after = F.replace(acc_text, e["s"], F.lit(""))
                chars = F.length(acc_text) - F.length(after)
                return after, _hit(e["p"], chars / F.length(e["s"]), chars)
        else:
            entries = [{"p": p, "s": s, "n": required_literal(s)} for p, s in zip(positions, step.patterns)]

            def delete(acc_text, e):
                after = F.regexp_replace(acc_text, e["s"], F.lit(""))
                chars = F.length(acc_text) - F.length(after)
                return after, _hit(e["p"], _nonempty_matches(acc_text, e["s"]), chars)

        start = F.struct(text.alias("text"), hits.alias("hits"))
        walked = F.aggregate(
            literal_array(entries, "struct<p:bigint,s:string,n:string>"), start, _recording(delete)
        )
        if isinstance(step, LiteralStep) and step.guarded:
            walked = F.when(step.guard(text), walked).otherwise(start)
        df = df.select(walked.alias("state"), "copies").select("state.text", "copies", "state.hits")

    # explode_outer keeps the optimizer from inferring a non-empty-array filter
    # and pushing it, with the whole chain of deletions, below the projections.
    totals = (
        df.select("copies", F.explode_outer("hits").alias("h"))
        .where(F.col("h").isNotNull())
        .groupBy(F.col("h.position").alias("position"))
        .agg(F.sum(F.col("h.matches") * F.col("copies")).alias("matches"), F.sum(F.col("h.chars") * F.col("copies")).alias("chars_deleted"))
    )
    return (
        ordered.join(totals, "position", "left")
        .select(
            "position",
            "pattern",
            F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
            F.coalesce("chars_deleted", F.lit(0)).cast("long").alias("chars_deleted"),
        )
    )


def hash_set_order(ordered: DataFrame) -> list[str]:
    """The patterns in the iteration order of a ``java.util.HashSet`` filled in list order.

    The set is a real one, filled in the driver's JVM with the short list of
    distinct patterns.
    """
    patterns = ordered.sparkSession.sparkContext._jvm.java.util.HashSet()
    for row in ordered.orderBy("position").collect():
        patterns.add(row["pattern"])
    return list(patterns.toArray())


def word_count_skip_hash_order(
    spark: SparkSession, tables_dir: str, skip_files=DEFAULT_SKIP_FILES
) -> DataFrame:
    """Skip-mode counts with the patterns in ``HashSet`` iteration order, summed in 32 bits."""
    files = read_table(spark, tables_dir, "pattern_files")
    ordered = patterns_from_table(files, skip_files)
    collect_patterns(ordered)
    patterns = hash_set_order(ordered)
    counts = count_words(corpus_lines(spark, tables_dir), "line", True, patterns)
    return counts.select("word", wrap_int32("cnt").cast("long").alias("cnt"))
