"""Reading skip-pattern files into an ordered list of distinct patterns.

A pattern file holds one Java regular expression per line.  Lines end at LF,
CRLF or CR; a final terminator adds no empty line and an empty file has no
lines.  Lines are taken verbatim: no trimming and no comment syntax, and an
empty line is the empty pattern.  Each distinct pattern is kept once, at its
first place by file order and then line order.

Patterns are parameters of a job, not data: the list is small, is collected
to the driver and travels inside the plan as literals.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.text import drop_final_terminator, line_pieces


class PatternFileError(ValueError):
    """A named pattern file is missing, hidden or holds an invalid pattern."""


def is_hidden(name: str) -> bool:
    """File readers skip names starting with ``_`` or ``.``."""
    base = posixpath.basename(name.rstrip("/"))
    return base.startswith("_") or base.startswith(".")


def java_regex_valid(pattern) -> "F.Column":
    """True when the pattern compiles under ``java.util.regex`` syntax.

    Compiles on the executors through ``try_reflect``, which gives null
    instead of raising when compiling fails.
    """
    col = F.col(pattern) if isinstance(pattern, str) else pattern
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), col).isNotNull()


def pattern_lines(contents: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per line of each file content: ``line_no`` (0-based) and ``pattern``."""
    others = [c for c in contents.columns if c != content_col]
    return contents.select(
        *others,
        F.posexplode(drop_final_terminator(line_pieces(content_col))).alias("line_no", "pattern"),
    )


def ordered_patterns(contents: DataFrame) -> DataFrame:
    """``(position, pattern)`` from ``(file_rank, content)`` rows.

    Keeps each distinct pattern at its first (file_rank, line) place and
    numbers the kept patterns 0..n-1 in that order.  The pattern list is a
    small parameter set, so numbering it in one partition is fine.
    """
    lines = pattern_lines(contents)
    first = lines.groupBy("pattern").agg(F.min(F.struct("file_rank", "line_no")).alias("first"))
    order = Window.orderBy("first")
    return first.select(
        (F.row_number().over(order) - 1).cast("long").alias("position"), "pattern"
    )


def _check_names(names) -> list[str]:
    names = list(names)
    hidden = [n for n in names if is_hidden(n)]
    if hidden:
        raise PatternFileError(f"hidden pattern file names are not read: {hidden}")
    return names


def patterns_from_table(pattern_files: DataFrame, names) -> DataFrame:
    """Ordered distinct patterns of the named rows of a ``(name, content)`` table.

    Raises ``PatternFileError`` if a name is hidden or absent from the table.
    """
    names = _check_names(names)
    if not names:
        return ordered_patterns(
            pattern_files.sparkSession.createDataFrame([], "file_rank int, content string")
        )
    first_rank = {}
    for i, n in enumerate(names):
        first_rank.setdefault(n, i)
    ranks = F.create_map(*[x for n, i in first_rank.items() for x in (F.lit(n), F.lit(i))])
    wanted = pattern_files.where(F.col("name").isin(names))
    present = {r["name"] for r in wanted.select("name").distinct().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise PatternFileError(f"pattern files not found: {missing}")
    return ordered_patterns(
        wanted.select(F.element_at(ranks, F.col("name")).alias("file_rank"), "content")
    )


def read_skip_patterns(spark: SparkSession, paths) -> DataFrame:
    """Ordered distinct patterns of pattern files, read in the given order.

    Each path names one file (any Hadoop file system URI; compressed files
    are decompressed by extension).  A missing path fails the read, and so
    does a hidden name, which file listing would otherwise silently skip.
    """
    paths = _check_names(paths)
    if not paths:
        return ordered_patterns(spark.createDataFrame([], "file_rank int, content string"))
    files = [
        spark.read.text(p, wholetext=True).select(F.lit(i).alias("file_rank"), F.col("value").alias("content"))
        for i, p in enumerate(paths)
    ]
    return ordered_patterns(reduce(DataFrame.unionByName, files))


def collect_patterns(ordered: DataFrame) -> list[str]:
    """The pattern list on the driver, after checking every pattern compiles.

    Raises ``PatternFileError`` naming the invalid patterns.
    """
    rows = ordered.select("position", "pattern", java_regex_valid("pattern").alias("valid")).collect()
    rows.sort(key=lambda r: r["position"])
    bad = [r["pattern"] for r in rows if not r["valid"]]
    if bad:
        raise PatternFileError(f"invalid regular expressions in pattern files: {bad}")
    return [r["pattern"] for r in rows]


def load_patterns(pattern_files: DataFrame, names) -> list[str]:
    """Validated, ordered distinct patterns of the named pattern files.

    One small Spark job reads and checks the named files; the order is then
    resolved on the driver (see ``resolve_patterns``).
    """
    names = _check_names(names)
    if not names:
        return []
    return resolve_patterns(pattern_catalog(pattern_files.where(F.col("name").isin(names))), names)


def pattern_catalog(pattern_files: DataFrame) -> dict[str, list[tuple[str, bool]]]:
    """Every pattern file's lines with their validity, collected in one job.

    Returns ``{name: [(pattern, valid), ...]}`` in line order (an empty list
    for an empty file).  Pattern files are a small parameter table, and
    collecting it once lets a job resolve many pattern lists without a Spark
    job per list.
    """
    lines = pattern_files.select(
        "name", F.posexplode_outer(drop_final_terminator(line_pieces("content"))).alias("line_no", "pattern")
    ).select("name", "line_no", "pattern", java_regex_valid("pattern").alias("valid"))
    catalog: dict[str, list[tuple[int, str, bool]]] = {}
    for r in lines.collect():
        entries = catalog.setdefault(r["name"], [])
        if r["line_no"] is not None:
            entries.append((r["line_no"], r["pattern"], r["valid"]))
    return {n: [(p, v) for _, p, v in sorted(entries)] for n, entries in catalog.items()}


def resolve_patterns(catalog: dict[str, list[tuple[str, bool]]], names) -> list[str]:
    """The ordered distinct patterns of ``names`` from a ``pattern_catalog``.

    Raises ``PatternFileError`` for hidden, missing or invalid files.
    """
    names = _check_names(names)
    missing = [n for n in names if n not in catalog]
    if missing:
        raise PatternFileError(f"pattern files not found: {missing}")
    seen: dict[str, None] = {}
    for name in names:
        for pattern, valid in catalog[name]:
            if not valid:
                raise PatternFileError(f"invalid regular expression in {name}: {pattern!r}")
            seen.setdefault(pattern, None)
    return list(seen)
