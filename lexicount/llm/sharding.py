"""Splitting a collection into shards of nearly equal size by sampled splitters.

Rows are range-partitioned on a key. A size-weighted sample of keys gives the
quantile boundaries of many small ranges, ranges that turn out overfull are
subdivided by a hash of the row, and the exact sizes of all pieces, summed in
order, say where each shard starts. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexicount.llm.common import named, stored
from lexicount.sources.tables import read_table

#: Ranges cut for each shard; the sample holds OVERSAMPLING keys for each range.
RANGES_PER_SHARD = 16
OVERSAMPLING = 8
#: Total size from which a range counts as overfull in any case, so that one task never sorts much more.
PIECE_SIZE = 1 << 30


def _uniform(*columns: Column) -> Column:
    """A number in (0, 1) from a hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 0.5) / float(2**53)


def splitters(sized: DataFrame, ranges: int) -> list:
    """At most ``ranges - 1`` ascending keys that cut ``sized`` (key, salt, size) into ranges of similar total size.

    A row's chance to enter the sample grows with its size: the rows with the
    smallest ``-ln(u) / size`` are a weighted sample without replacement.
    """
    wanted = ranges * OVERSAMPLING
    drawn = sized.where("key IS NOT NULL").orderBy(-F.log(_uniform(F.lit(7), "salt")) / F.greatest("size", F.lit(1))).limit(wanted)
    keys = [r.key for r in drawn.select("key").orderBy("key").collect()]
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def _table(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _numbers(values: list[int]) -> Column:
    """The same for whole numbers, any amount of them: one constant and not one for each."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(key: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, by binary search; 0 for null."""
    if not bounds:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]
    table = _table(bounds)

    def step(low: Column, width: Column) -> Column:
        at = low + width
        return F.when((at <= len(bounds)) & (F.get(table, at - 1) <= key), at).otherwise(low)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), step)


def shard_by_size(df: DataFrame, key: str, size: Column, shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) for every row.

    Total sizes of two shards differ by at most about the largest row. Rows
    of a shard are near one another in key order. ``size`` must be positive.

    Null keys form the first range. One key may hold any share of the rows:
    its range is subdivided by a hash of the whole row, and so only rows that
    are equal in every column have to stay in one piece. An empty table gives
    an empty result. Input columns called ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*[named(c) for c in kept]).alias("row")
    keyed = df.select(row, named(key).alias("key"), size.cast("long").alias("size"), F.xxhash64(*[named(c) for c in kept]).alias("salt"))
    slim = stored(keyed.select("key", "size", "salt"), "shard-sizes")

    total = slim.agg(F.sum("size")).first()[0] or 0
    bounds = splitters(slim, shards * RANGES_PER_SHARD)
    limit = max(1, min(PIECE_SIZE, 2 * total // (shards * RANGES_PER_SHARD)))
    full = dict(slim.withColumn("range", _range_of(F.col("key"), bounds)).groupBy("range").agg(F.sum("size")).collect())  # one row a range
    cut = [max(1, -(-full.get(r, 0) // limit)) for r in range(len(bounds) + 1)]
    begin = [0, *accumulate(cut)]  # pieces before each range

    def piece(rows: DataFrame) -> DataFrame:
        split = rows.withColumn("range", _range_of(F.col("key"), bounds))
        return split.withColumn("piece", F.get(_numbers(begin), F.col("range")) + F.pmod("salt", F.get(_numbers(cut), F.col("range"))))

    sums = {r.piece: (r.bytes, r.rows) for r in piece(slim).groupBy("piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    before = [[0, *accumulate(sums.get(p, (0, 0))[i] for p in range(begin[-1]))] for i in (0, 1)]

    def placed(rows: DataFrame) -> DataFrame:
        run = W.partitionBy("piece").orderBy("key", "salt").rowsBetween(W.unboundedPreceding, W.currentRow)
        middle = F.get(_numbers(before[0]), F.col("piece")) + F.sum("size").over(run) - F.col("size") / 2
        return (
            piece(rows)
            .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
            .withColumn("rank", F.get(_numbers(before[1]), F.col("piece")) + F.count("*").over(run) - 1)
        )

    first = dict(placed(slim).groupBy("shard").agg(F.min("rank")).collect())
    slot = F.col("rank") - F.get(_numbers([first.get(s, 0) for s in range(shards)]), F.col("shard"))
    return placed(keyed).select("row.*", "shard", slot.cast("long").alias("slot"))


def text_size(column: str = "text") -> Column:
    """UTF-8 bytes of the text plus eight for its key; a null text has none."""
    return F.coalesce(F.octet_length(named(column)), F.lit(0)) + 8


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with its size and the checksum of its text."""
    documents = read_table(spark, tables_dir, "documents")
    slim = documents.select("doc_id", text_size().cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = shard_by_size(stored(slim, "document-sizes"), "doc_id", F.col("size"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
