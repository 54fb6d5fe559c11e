"""Rejecting documents that are little more than lines repeated across a host.

Normalised lines are hashed, and for each host the distinct documents holding
a line are counted. Lines above a limit are boilerplate; a document that would
lose most of its words with them is rejected, beside plain rules on its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lexicount.llm.common import annotate, as_bytes, stored
from lexicount.sources.tables import read_table

#: A line in more than this share of a host's distinct documents is boilerplate, if it stands in more than this many.
MOST_SHARE, MOST_DOCUMENTS = 0.03, 3
#: A document is rejected when more than this share of its words stands in boilerplate lines.
MOST_LOST = 0.5

_SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = bytes(range(0x80, 0xC0)) + b" \t\n\r\x0b\f"  # all but the first byte of a character, and white space
#: For comparing lines: A-Z lower-cased, digits all 0, other ASCII a space.
_LINE = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 48 if chr(c).isdigit() else 32 for c in range(256))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside any run of ``size`` words that the text holds twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = codes[:n].copy()
    for i in range(1, size):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    order = np.argsort(runs)
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for i in range(size):
        inside[i : i + n] |= twice
    return int(inside.sum())


def _line_hash(line: bytes) -> int:
    """A hash of what matters of a line."""
    return xxhash.xxh3_64_intdigest(b" ".join(line.translate(_LINE).split()) or line.strip()) - 2**63


def text_counts(text: bytes) -> tuple[list[int], dict[int, int]]:
    """The numbers called COUNTS, and the words in each distinct normalised line by its hash."""
    words = text.split()
    lines: dict[int, int] = {}
    seen: set[bytes] = set()
    repeats = 0
    for line in text.split(b"\n"):
        size = len(line.split())
        if size:
            repeats += line in seen
            seen.add(line)
            key = _line_hash(line)
            lines[key] = lines.get(key, 0) + size
    return [len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, _SYMBOLS)), repeats, repeated_words(words)], lines


def _measured(df: DataFrame, text: str, host: str, keep: list[str]) -> DataFrame:
    """``uid``, ``host`` and ``row`` of every row, its COUNTS, and its distinct ``lines`` (hashes) with the words in each."""

    def measure(texts: pa.Array) -> list[pa.Array]:
        found = [(*text_counts(t), xxhash.xxh3_64_intdigest(t) - 2**63) for t in as_bytes(texts)]
        counts = [pa.array([x[0][i] for x in found], pa.int64()) for i in range(len(COUNTS))]
        return [*counts, pa.array([list(x[1]) for x in found], pa.list_(pa.int64())), pa.array([list(x[1].values()) for x in found], pa.list_(pa.int64())), pa.array([x[2] for x in found], pa.int64())]

    schema = StructType([*[StructField(c, LongType()) for c in COUNTS], StructField("lines", ArrayType(LongType())), StructField("sizes", ArrayType(LongType())), StructField("text_hash", LongType())])
    measured = annotate(df, [text], measure, schema, keep)
    return stored(measured.select(F.monotonically_increasing_id().alias("uid"), F.col("row").getField(host).alias("host"), "row", *schema.names), "line-hashes")


def _lost_lines(measured: DataFrame, most_share: float, most_documents: int) -> DataFrame:
    """``uid``, ``line`` and ``size`` (its words) of every boilerplate line of a row."""
    distinct = measured.groupBy("host", "text_hash").agg(F.min("uid").alias("uid"))
    limits = distinct.groupBy(F.col("host").alias("at_host")).agg(F.greatest(F.count("*") * most_share, F.lit(float(most_documents))).alias("limit"))
    lines = measured.select("uid", "host", "lines").join(distinct.select("uid"), "uid", "left_semi").select("host", F.explode("lines").alias("line"))
    repeated = lines.groupBy("host", "line").count().where(F.col("count") > most_documents)
    common = repeated.join(limits, F.col("host").eqNullSafe(F.col("at_host"))).where("count > limit").select(F.col("host").alias("of"), F.col("line").alias("common"))
    held = measured.select("uid", "host", F.explode(F.arrays_zip("lines", "sizes")).alias("at")).select("uid", "host", F.col("at.lines").alias("line"), F.col("at.sizes").alias("size"))
    return held.join(common, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common"))).select("uid", "line", "size")


def _judged(measured: DataFrame, lost: DataFrame, most_lost: float) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; ``lost`` has ``n_lost`` by ``uid``."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    known = measured.join(lost, "uid", "left").withColumn("n_lost", F.coalesce("n_lost", F.lit(0)))
    return known.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("n_lost") <= most_lost * F.col("n_words")))


def check_quality(df: DataFrame, text: str, host: str, most_documents: int = MOST_DOCUMENTS, most_lost: float = MOST_LOST, most_share: float = MOST_SHARE) -> DataFrame:
    """For every row: ``row`` (the other columns), the COUNTS, ``n_lost`` words in boilerplate lines, ``base_failed`` and ``kept``.

    Exact copies of a text on one host count as one document, so a text does
    not become boilerplate by being copied. Null and empty texts have no words
    and fail. Null is a host like any other.
    """
    measured = _measured(df, text, host, [c for c in df.columns if c != text])
    lost = _lost_lines(measured, most_share, most_documents).groupBy("uid").agg(F.sum("size").alias("n_lost"))
    return _judged(measured, lost, most_lost).select("row", *COUNTS, "n_lost", "base_failed", "kept")


def clean_documents(df: DataFrame, text: str, host: str, most_documents: int = MOST_DOCUMENTS, most_lost: float = MOST_LOST, most_share: float = MOST_SHARE) -> DataFrame:
    """The rows that ``check_quality`` keeps, with ``df``'s columns; boilerplate lines are gone from their texts."""
    measured = _measured(df, text, host, df.columns)
    lost = _lost_lines(measured, most_share, most_documents).groupBy("uid").agg(F.sum("size").alias("n_lost"), F.collect_list("line").alias("gone"))  # lines of one text
    kept = _judged(measured, lost, most_lost).where("kept").select("row", F.col("row").getField(text).alias("text"), "gone")

    def cut(texts: pa.Array, gone: pa.Array) -> list[pa.Array]:
        left = []
        for whole, lines in zip(as_bytes(texts), gone.to_pylist()):
            left.append(b"\n".join(line for line in whole.split(b"\n") if _line_hash(line) not in set(lines)) if lines else whole)
        return [pa.array(left, pa.binary()).cast(pa.string())]

    cleaned = annotate(kept, ["text", "gone"], cut, StructType([StructField("cleaned", StringType())]), keep=["row"])
    return cleaned.select(*(F.col("cleaned").alias(c) if c == text else F.col("row.row").getField(c).alias(c) for c in df.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document, with its source as the host."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return check_quality(documents, "text", "source").select("row.doc_id", *COUNTS, "base_failed", "kept", "n_lost")
