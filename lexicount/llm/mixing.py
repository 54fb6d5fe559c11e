"""Mixing the sources of a collection to target weights by Poisson replication.

A source whose target share is ``r`` times its present share is repeated
``r`` times on average: each document draws its number of copies from a
Poisson distribution of mean ``r``, by inverting the distribution at a number
hashed from the document. No counter is shared, and a rerun draws the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import named
from lexicount.sources.tables import read_table

#: A larger mean is the sum of several draws of at most this mean each, which keeps exp(-mean) far from zero.
LARGEST_MEAN = 16.0
#: Up to so many sources, every machine gets the means of all (about 700 bytes each), and texts are shuffled only once.
FEW_SOURCES = 50_000


def _cumulative(mean: Column) -> Column:
    """P(X <= k) for k = 0 to 79 of a Poisson distribution with ``mean`` up to LARGEST_MEAN; the rest is below 1e-25."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def add(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(79)), start, add, lambda s: s["sums"])


def tempered_weights(df: DataFrame, source: str, exponent: float) -> DataFrame:
    """Target weight of each source: its document count to the power ``exponent``.

    1 keeps the present shares and 0 makes all sources equal.
    """
    return df.groupBy(named(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def mix_sources(df: DataFrame, source: str, key: list[str], weights: DataFrame, seed: int = 0) -> DataFrame:
    """``df`` with each row repeated so that sources have the shares of ``weights`` (source, weight), in random order.

    The expected number of rows stays that of ``df``. ``copy`` numbers a
    row's copies from 1 and replaces an input column of that name. Rows that
    agree in all ``key`` columns draw the same number of copies. Null is a
    source like any other; a source without a positive weight is left out.
    An empty table gives an empty result.
    """
    kept = [c for c in df.columns if c.lower() != "copy"]
    counts = df.groupBy(named(source).alias("source")).agg(F.count("*").alias("rows"))
    shares = counts.join(weights.where("weight > 0").withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    totals = shares.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weights"))
    rate = F.col("weight") / F.col("all_weights") * F.col("all_rows") / F.col("rows")
    means = (
        shares.join(F.broadcast(totals))  # totals is one row
        .select("of", rate.alias("rate"), F.ceil(rate / LARGEST_MEAN).cast("int").alias("draws"))
        .select("of", "draws", _cumulative(F.col("rate") / F.col("draws")).alias("sums"))
    )
    means = F.broadcast(means) if counts.count() <= FEW_SOURCES else means
    hashed = F.xxhash64(F.lit(seed), *[named(c) for c in key])

    def drawn(i: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(F.col("hashed"), i), 11) + 0.5) / float(2**53)
        return F.size(F.filter("sums", lambda s: s <= u))

    copies = F.aggregate(F.transform(F.sequence(F.lit(1), F.col("draws")), drawn), F.lit(0), lambda a, b: a + b)
    rows = df.select(F.struct(*[named(c) for c in kept]).alias("row"), named(source).alias("source"), hashed.alias("hashed"))
    repeated = (
        rows.join(means, F.col("source").eqNullSafe(F.col("of")))
        .select("row", "hashed", copies.alias("copies")).where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "hashed")
        .withColumn("place", F.xxhash64("hashed", "copy", F.lit("place")))
    )
    return repeated.repartitionByRange("place").sortWithinPartitions("place").select("row.*", "copy")


def mixed_documents(spark: SparkSession, tables_dir: str, exponent: float = 0.7, seed: int = 20260101) -> DataFrame:
    """All documents mixed so that small sources gain weight, in a global random order."""
    documents = read_table(spark, tables_dir, "documents")
    return mix_sources(documents, "source", ["doc_id", "text"], tempered_weights(documents, "source", exponent), seed)
