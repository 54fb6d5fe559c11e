"""Removing long passages that stand in the collection more than once.

A passage is a run of ``window`` words. Each text is cut into blocks of about
half that length, so that every passage holds a whole block of its own text.
The blocks are the anchors: all rolling runs of block length are probed
against them, and a block that also stands elsewhere may lie in a repeated
passage. Only the runs of full length around such anchors are then compared,
which extends each hit to the longest exact repeat.

Runs travel as packed arrays of hashes in buckets by hash, never as rows. With
many buckets they get there in several passes, each of which joins small
arrays before it cuts them finer. So the rows shuffled grow with the text, and
not with its square.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lexicount.llm.common import RunHasher, annotate, as_bytes, named, parts_for, stored, word_codes
from lexicount.sources.tables import read_table

#: Text bytes whose runs share a bucket, and text bytes handled as one chunk.
BUCKET_BYTES, CHUNK_BYTES = 16 << 20, 4 << 20
#: An array is cut into at most 2**FAN_BITS buckets in one pass, once it has JOINED_BYTES of hashes if there are more to join.
FAN_BITS, JOINED_BYTES = 10, 8 << 20
#: Places in the table of texts with repeated anchors; it filters texts before they are shuffled and may err to one side.
SLOTS = 1 << 20
_FIRST, _SECOND = RunHasher(0x2545F4914F6CDD1D), RunHasher(0xD6E8FEB86659FD93)


#: What is sent along with each hash, by column.
COLUMNS = {"owner": np.int64, "number": np.int32, "second": np.uint32}


def _pieces_schema(columns: Sequence[str]) -> str:
    return ", ".join(["kind int", "bucket long", "hashes binary", *(f"{c} binary" for c in columns)])


def _pass_bits(left: int, fan: int) -> int:
    """How many of the bits ``left`` the next pass cuts by, when all passes do about the same."""
    return -(-left // -(-left // fan)) if left else 0


def _cut(kind: int, bucket: int, hashes: np.ndarray, columns: dict[str, np.ndarray | None], left: int, fan: int) -> pa.RecordBatch:
    """Rows of packed hashes and their columns, one for each bucket of the next pass that has any.

    Bits that the bucket tells are cut off the hashes; 40 more than the later passes need are kept.
    """
    bits = _pass_bits(left, fan)
    part = (hashes >> np.uint64(64 - bits)).astype(np.uint16) if bits else np.zeros(len(hashes), np.uint16)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange((1 << bits) + 1))
    used = np.flatnonzero(np.diff(ends))
    width = min(8, (40 + left - bits + 7) // 8)
    packed = (hashes[order] << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
    parts = lambda v: pa.array([v[ends[i] : ends[i + 1]].tobytes() for i in used] if v is not None else [b""] * len(used), pa.binary())
    values = [parts(packed), *(parts(None if v is None else v[order]) for v in columns.values())]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(used), kind, np.int32)), pa.array((bucket << bits) + used), *values], names=["kind", "bucket", "hashes", *columns])


def _joined(hashes: list[bytes], left: int) -> np.ndarray:
    """The hashes of packed rows that have ``left`` bits to be cut by, from their first uncut bit."""
    width = min(8, (40 + left + 7) // 8)
    flat = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, width)
    wide = np.zeros((len(flat), 8), np.uint8)
    wide[:, :width] = flat
    return wide.view(">u8").ravel().astype(np.uint64)


def _column(table: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), COLUMNS[name])


def _in_buckets(pieces: DataFrame, bits: int, fan: int) -> DataFrame:
    """Rows that ``_cut`` made in its first pass, cut until each bucket stands for the first ``bits`` bits."""
    columns, left = pieces.columns[3:], bits - _pass_bits(bits, fan)
    tasks = max(1, (1 << bits) // 8)
    while left:

        def finer(batches: Iterator[pa.RecordBatch], left: int = left) -> Iterator[pa.RecordBatch]:
            held, at, size = [], None, 0

            def cut() -> pa.RecordBatch:
                hashes, *values = zip(*held)
                joined = {c: np.frombuffer(b"".join(v), COLUMNS[c]) if any(v) else None for c, v in zip(columns, values)}
                return _cut(*at, _joined(hashes, left), joined, left, fan)

            for batch in batches:
                for kind, bucket, *values in zip(*[c.to_pylist() for c in batch.columns]):
                    if held and (at != (kind, bucket) or size >= JOINED_BYTES):
                        yield cut()
                        held, size = [], 0
                    at = (kind, bucket)
                    held.append(values)
                    size += len(values[0])
            if held:
                yield cut()

        shares = -(-tasks // (1 << (bits - left)))  # tasks for one bucket of the pass before
        near = pieces.repartition(tasks, "bucket", F.pmod(F.xxhash64("hashes"), F.lit(shares))).sortWithinPartitions("kind", "bucket")
        pieces = near.mapInArrow(finer, _pieces_schema(columns))
        left -= _pass_bits(left, fan)
    return pieces


def _repeated_anchors(texts: DataFrame, window: int, bits: int, fan: int) -> DataFrame:
    """``uid`` and the numbers of its ``blocks`` that stand anywhere else too."""
    size = (window + 1) // 2

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, anchors, owners, numbers = [], [], [], []
            for uid, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                words = text.split()
                if len(words) < window:
                    continue
                hashes = _FIRST(word_codes(words), size)
                own = hashes[::size]
                probes.append(hashes)
                anchors.append(own)
                owners.append(np.full(len(own), uid, np.int64))
                numbers.append(np.arange(len(own), dtype=np.int32))
            if not probes:
                continue
            probe = np.sort(np.concatenate(probes))
            third = np.concatenate((np.zeros(2, bool), probe[2:] == probe[:-2])) if len(probe) > 2 else np.zeros(len(probe), bool)
            probe = probe[~third]  # two of a kind say as much as many
            anchor, owner, number = map(np.concatenate, (anchors, owners, numbers))
            yield _cut(0, 0, probe, {"owner": None, "number": None}, bits, fan)
            yield _cut(1, 0, anchor, {"owner": owner, "number": number}, bits, fan)

    def meet(table: pa.Table) -> pa.Table:
        rolling, placed = (table.filter(pc.equal(table.column("kind"), kind)) for kind in (0, 1))
        probe, anchor = np.sort(_joined(rolling.column("hashes").to_pylist(), 0)), _joined(placed.column("hashes").to_pylist(), 0)
        # An anchor is itself one of the probes, so two mean that it stands elsewhere.
        twice = np.searchsorted(probe, anchor, "right") - np.searchsorted(probe, anchor, "left") > 1
        owner, number = _column(placed, "owner")[twice], _column(placed, "number")[twice]
        order = np.lexsort((number, owner))
        owner, number = owner[order], number[order]
        new = np.concatenate((np.ones(min(1, len(owner)), bool), (np.diff(owner) != 0) | (np.diff(number) != 0)))  # equal rows name the same blocks
        owner, number = owner[new], number[new]
        uids, starts = np.unique(owner, return_index=True)
        return pa.table({"uid": pa.array(uids), "blocks": pa.ListArray.from_arrays(pa.array(np.append(starts, len(owner)).astype(np.int32)), pa.array(number))})

    packed = _in_buckets(texts.mapInArrow(runs, _pieces_schema(["owner", "number"])), bits, fan)
    return packed.groupBy("bucket").applyInArrow(meet, "uid long, blocks array<int>").groupBy("uid").agg(F.flatten(F.collect_list("blocks")).alias("blocks"))


def _runs_around(texts: list[str], blocks: list[list[int]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of all passages that hold one of their text's blocks, and where each starts among the words of all texts."""
    found, before = [], 0
    for text, own in zip(texts, blocks):
        words, size = text.encode().split(), (window + 1) // 2
        codes, at = word_codes(words), np.array(own, np.int64) * size
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, np.maximum(at + size - window, 0), 1)
        np.add.at(edges, np.minimum(at, len(words) - window) + 1, -1)
        starts = np.flatnonzero(np.cumsum(edges)[: len(words) - window + 1] > 0)
        found.append((_FIRST(codes, window)[starts], _SECOND(codes, window)[starts].astype(np.uint32), (starts + before).astype(np.int32)))
        before += len(words)
    return tuple(map(np.concatenate, zip(*found)))


def cut_repeats(df: DataFrame, text: str, window: int = 35, bucket_bytes: int = BUCKET_BYTES, fan_bits: int = FAN_BITS) -> DataFrame:
    """The texts of ``df`` that lose words, with every passage removed that also starts anywhere else.

    Result: ``uid``, the ``row_id`` of the row, ``n_removed`` and ``kept_text``
    (the words that stay, joined by a space). A passage is ``window``
    consecutive words between white space; it counts as repeated within one
    text too, and all its places are removed. Passages are judged on the input.
    Null, empty and shorter texts have no passages, so they are never returned,
    nor is anything for an empty table. Rows equal in every column repeat each
    other's passages; each comes back, with the same ``row_id``.
    """
    bits = (parts_for(df, text, bucket_bytes) - 1).bit_length()
    texts = df.select(row_id(df).alias("uid"), named(text).alias("text"))
    anchors = stored(_repeated_anchors(texts, window, bits, fan_bits), "repeated-anchors")
    slots = F.broadcast(anchors.select(F.pmod("uid", F.lit(SLOTS)).alias("slot")).distinct())  # at most SLOTS numbers
    suspects = texts.withColumn("slot", F.pmod("uid", F.lit(SLOTS))).join(slots, "slot", "left_semi").join(anchors, "uid").select("uid", "text", "blocks")

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["chunk", "uids", "texts", "blocks"]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.list_(pa.int32()))]
        rows, size = [], 0
        give = lambda: pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip([random.getrandbits(64) - 2**63, *map(list, zip(*rows))], kinds)], names=names)
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                rows.append(row)
                size += len(row[1])
                if size >= CHUNK_BYTES:
                    yield give()
                    rows, size = [], 0
        if rows:
            yield give()

    chunks = stored(suspects.mapInArrow(chunked, "chunk long, uids array<long>, texts array<string>, blocks array<array<int>>"), "repeat-chunks")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                first, second, number = _runs_around(chunk["texts"], chunk["blocks"], window)
                yield _cut(0, 0, first, {"second": second, "owner": np.full(len(first), chunk["chunk"], np.int64), "number": number}, bits, fan_bits)

    def compare(table: pa.Table) -> pa.Table:
        first, second = _joined(table.column("hashes").to_pylist(), 0), _column(table, "second")
        order = np.lexsort((second, first))
        same = (np.diff(first[order]) == 0) & (np.diff(second[order].astype(np.int64)) == 0)
        twice = np.zeros(len(first), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        owner, number = _column(table, "owner")[twice], _column(table, "number")[twice]
        return pa.Table.from_batches([_cut(0, 0, owner.view(np.uint64), {"owner": owner, "number": number}, bits, fan_bits)])

    def by_chunk(table: pa.Table) -> pa.Table:
        owner, number = _column(table, "owner"), _column(table, "number")
        order = np.argsort(owner, kind="stable")
        chunk, starts = np.unique(owner[order], return_index=True)
        return pa.table({"chunk": chunk, "repeated": pa.array([n.tobytes() for n in np.split(number[order], starts[1:])], pa.binary())})

    passages = _in_buckets(chunks.mapInArrow(runs, _pieces_schema(["second", "owner", "number"])), bits, fan_bits)
    repeated = passages.groupBy("bucket").applyInArrow(compare, _pieces_schema(["owner", "number"]))
    answers = _in_buckets(repeated, bits, fan_bits).groupBy("bucket").applyInArrow(by_chunk, "chunk long, repeated binary")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                texts, starts = [t.encode().split() for t in chunk["texts"]], np.frombuffer(chunk["repeated"], np.int32)
                ends = np.cumsum([0, *map(len, texts)])
                edges = np.bincount(starts, minlength=ends[-1] + 1) - np.bincount(starts + window, minlength=ends[-1] + 1)
                gone, out = np.cumsum(edges) > 0, []
                for uid, words, a, b in zip(chunk["uids"], texts, ends, ends[1:]):
                    if n := int(gone[a:b].sum()):
                        out.append((uid, n, b" ".join([w for w, g in zip(words, gone[a:b].tolist()) if not g]).decode()))
                yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["uid", "n_removed", "kept_text"])

    return chunks.join(answers, "chunk").mapInArrow(removed, "uid long, n_removed long, kept_text string")


def row_id(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row, by which ``cut_repeats`` names rows."""
    return F.xxhash64(*[named(c) for c in df.columns])


def document_repeats(spark: SparkSession, tables_dir: str, window: int = 35) -> DataFrame:
    """What every document keeps once passages repeated in the collection are removed."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = cut_repeats(documents, "text", window).select("uid", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("cut_sha256")).dropDuplicates(["uid"])

    def digest(texts: pa.Array) -> list[pa.Array]:
        found = [(len(words := t.split()), hashlib.sha256(b" ".join(words)).hexdigest()) for t in as_bytes(texts)]
        return [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())]

    whole = annotate(documents.withColumn("uid", row_id(documents)), ["text"], digest, StructType([StructField("n_words", LongType()), StructField("sha256", StringType())]), keep=["doc_id", "uid"])
    return whole.select("row.*", "n_words", "sha256").join(cut, "uid", "left").select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))
