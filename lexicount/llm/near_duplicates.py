"""Finding near-duplicate documents with MinHash bands and odd sketches.

Each text becomes a set of word shingles with a MinHash signature. Texts that
agree in all values of some band are candidates. Their signatures are also
folded into parity bitmaps, odd sketches: the bits in which two of them differ
tell how many samples differ, which estimates high similarities closely. Pairs
that pass this cheap test are confirmed on their full sets.

Texts with equal sets are handled as one from the start. Candidates are
gathered into clusters, and a cluster is compared in blocks of bounded size,
so neither many copies nor one large family of near copies lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from lexicount.llm.common import RunHasher, annotate, as_bytes, named, stored, word_codes
from lexicount.llm.components import connected_components
from lexicount.sources.tables import read_table

SHINGLE, SIMILARITY = 5, 0.75
#: A pair at the least similarity shares no band with a chance of 6 in 100,000.
BANDS, ROWS = 36, 5
SKETCH_BITS = 1024
#: Documents of one cluster, and about how many shingles of theirs, in a block; two blocks at most are compared in one task.
BLOCK, BLOCK_SHINGLES = 4000, 2_000_000
SLOTS = 1 << 20

_SAMPLES = BANDS * ROWS
_RUNS = RunHasher(0x9FB21C651E98DF25)
_FACTORS = (np.random.default_rng(20260101).integers(0, 2**32, _SAMPLES, dtype=np.uint64) | 1).astype(np.uint32)[:, None]
_PLACES = np.arange(1, _SAMPLES + 1, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z lower-cased; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    length = min(size, len(words))
    return np.unique(_RUNS(word_codes(words), length) ^ np.uint64(length))


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    least = np.full(_SAMPLES, 2**32 - 1, np.uint32)
    short = (items >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (short[at : at + 1024] * _FACTORS).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bitmap in which each sample flips one bit."""
    mixed = (samples.astype(np.uint64) + _PLACES) * np.uint64(0x94D049BB133111EB)
    bits = np.bincount((mixed >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) % 2
    return np.packbits(bits.astype(bool)).tobytes()


def most_differing_bits(similarity: float) -> int:
    """The bits in which two odd sketches differ at most if their sets have the ``similarity``, but for one pair in a million."""
    least = similarity - 5 * math.sqrt(similarity * (1 - similarity) / _SAMPLES)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * _SAMPLES * (1 - least) / SKETCH_BITS)))


def link_similar(sets: list[np.ndarray], sketches: np.ndarray, similarity: float) -> np.ndarray:
    """For each set the number of the first set it is linked with, over any number of links of at least ``similarity``.

    Sets that are already connected are not compared again, so a family of
    near copies costs little more than one comparison for each.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    coded = np.split(codes, np.cumsum(sizes)[:-1])
    root, held, most = np.arange(len(sets)), np.zeros(codes.max() + 1, bool), most_differing_bits(similarity)

    def connect(one: int, others: np.ndarray) -> None:
        held[coded[one]] = True
        ends = np.cumsum(sizes[others]) - sizes[others]
        common = np.add.reduceat(held[np.concatenate([coded[o] for o in others])].astype(np.int64), ends)
        held[coded[one]] = False
        alike = others[common >= similarity * (sizes[one] + sizes[others] - common) - 1e-9]
        if len(alike):
            joined = np.unique(np.append(root[alike], root[one]))
            root[np.isin(root, joined)] = joined[0]

    for closest_only in (True, False):
        for one in range(len(sets) - 1):
            rest = np.arange(one + 1, len(sets))
            rest = rest[(root[rest] != root[one]) & (np.minimum(sizes[rest], sizes[one]) >= similarity * np.maximum(sizes[rest], sizes[one]) - 1e-9)]
            if len(rest):
                apart = np.bitwise_count(sketches[rest] ^ sketches[one]).sum(axis=1)
                rest, apart = rest[apart <= most], apart[apart <= most]
                if len(rest):
                    connect(one, rest[[apart.argmin()]] if closest_only else rest)
    return root


def near_duplicates(df: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key among all near duplicates of near duplicates, for every row.

    Two texts are near duplicates when the share of common shingles in all
    their shingles is at least ``similarity`` (0.75 or more). ``key`` is a
    whole number, unique and not null. Should rows share a key, each comes
    back, with one component; a row without a key is its own, with a null
    component. Null and empty texts have no shingles and no duplicates.
    """

    def describe(texts: pa.Array) -> list[pa.Array]:
        sizes, hashes, bands, sketches = [], [], [], []
        for text in as_bytes(texts):
            items = shingles(text)
            sizes.append(len(items))
            samples = signature(items)
            hashes.append(xxhash.xxh3_128_digest(items.tobytes()))
            bands.append(np.array([xxhash.xxh3_64_intdigest(b.tobytes(), i) for i, b in enumerate(samples.reshape(BANDS, ROWS))], np.uint64).view(np.int64))
            sketches.append(odd_sketch(samples))
        return [pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]

    schema = StructType([StructField("n_shingles", LongType()), StructField("set_hash", BinaryType()), StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())])
    keyed = df.select(named(key).cast("long").alias("doc"), named(text).alias("text"))
    described = stored(annotate(keyed, ["text"], describe, schema, keep=["doc"]).select("row.doc", "n_shingles", "set_hash", "bands", "sketch"), "shingle-sets")

    # One text for each set; the others share its fate.
    classes = described.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc").alias("first"))
    firsts = described.join(classes.select(F.col("first").alias("doc"), F.col("set_hash").alias("of")), "doc").where("set_hash = of").dropDuplicates(["doc"])
    banded = firsts.select("doc", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc").alias("b"), F.max("doc").alias("last")).where("last > b").drop("last")
    clusters = stored(connected_components(banded.join(buckets, "band").select(F.col("doc").alias("a"), "b")).toDF("doc", "cluster"), "candidates")

    links = _confirmed_links(keyed, described.select("doc", "n_shingles", "sketch"), clusters, similarity)
    components = connected_components(links).toDF("first", "component")
    linked = classes.join(components, "first", "left").select("set_hash", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return described.select("doc", "n_shingles", "set_hash").join(linked, "set_hash", "left").select(F.col("doc").alias(key), "n_shingles", component.alias("component_id"))


def _confirmed_links(keyed: DataFrame, described: DataFrame, clusters: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between documents of one cluster that connect all its pairs of at least ``similarity``."""
    sketches = described.dropDuplicates(["doc"])
    members = clusters.join(sketches.select("doc", "n_shingles"), "doc")
    sizes = members.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    places = clusters.join(sizes, "cluster").select("doc", "cluster", "blocks", pair.alias("pairs"))

    slots = F.broadcast(clusters.select(F.pmod("doc", F.lit(SLOTS)).alias("slot")).distinct())  # at most SLOTS numbers
    texts = keyed.withColumn("slot", F.pmod("doc", F.lit(SLOTS))).join(slots, "slot", "left_semi").dropDuplicates(["doc"]).select("doc", "text")

    def sets(values: pa.Array) -> list[pa.Array]:
        return [pa.array([shingles(t).tobytes() for t in as_bytes(values)], pa.binary())]

    items = texts.join(places, "doc").join(sketches.select("doc", "sketch"), "doc")
    items = annotate(items, ["text"], sets, StructType([StructField("items", BinaryType())]), keep=["doc", "cluster", "blocks", "pairs", "sketch"])
    dealt = items.select("row.doc", "row.cluster", "row.blocks", F.explode("row.pairs").alias("pair"), "row.sketch", "items")
    # Small clusters share a group, about 500 documents each; the blocks of a large one have groups of their own.
    shared = F.pmod(F.xxhash64("cluster"), F.lit(clusters.count() // 500 + 1))
    groups = dealt.withColumn("group", F.when(F.col("blocks") > 1, F.xxhash64("cluster", "pair")).otherwise(shared))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("low", "ascending"), ("high", "ascending"), ("doc", "ascending")])
        docs = table.column("doc").to_numpy()
        places = np.stack([table.column(c).to_numpy() for c in ("cluster", "low", "high")], axis=1)
        cuts = np.flatnonzero((np.diff(places, axis=0) != 0).any(axis=1)) + 1
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(docs)]):
            if b - a > 1:
                part = table.slice(a, b - a)
                rows = [np.frombuffer(x, np.uint64) for x in part.column("items").to_pylist()]
                root = link_similar(rows, np.frombuffer(b"".join(part.column("sketch").to_pylist()), np.uint64).reshape(b - a, -1), similarity)
                found.append(np.stack([docs[a:b], docs[a:b][root]], axis=1))
        both = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        both = both[both[:, 0] != both[:, 1]]
        return pa.table({"a": pa.array(both[:, 0], pa.int64()), "b": pa.array(both[:, 1], pa.int64())})

    return groups.select("group", "doc", "cluster", "pair.low", "pair.high", "sketch", "items").groupBy("group").applyInArrow(compare, "a long, b long")


def drop_near_duplicates(df: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """``df`` with one row, the one of smallest key, of each component of near duplicates; rows without a key stay."""
    found = near_duplicates(df.select(named(key).alias("doc"), named(text).alias("text")), "doc", "text", similarity)
    gone = found.where("component_id < doc").select(F.col("doc").alias("gone"))
    return df.join(gone, df["`" + key.replace("`", "``") + "`"] == gone["gone"], "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates of every document, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
