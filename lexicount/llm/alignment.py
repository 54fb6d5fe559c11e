"""Lining up the tokens that two tokenizers make of the same texts.

Groups are the shortest stretches of text that both tokenizers cut at the same
two places. Counting over the whole collection which token of one tokenizer
meets which of the other shows how a vocabulary translates, and how usual the
translations within one text are.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from lexicount.llm.common import annotate
from lexicount.llm.token_counts import MARK, piece_scores, text_parts
from lexicount.llm.tokens import _SPELLED, REMEMBERED, WordEncoder
from lexicount.sources.scratch import fresh_path
from lexicount.sources.tables import read_table

#: Bytes of text that are aligned together.
SLICE = 1 << 20
#: The most frequent pairs of tokens whose counts every machine holds; the others are joined by a shuffle.
HELD = 1_000_000
#: Writer settings for sorted lists of pairs: delta encoding (format version 2).
_FILE_OPTIONS = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false", "compression": "zstd"}


class _ByteTokens:
    """A byte-level tokenizer: the ids of a space and a text, and the bytes of each id. Special tokens' names are plain text."""

    def __init__(self, definition: str):
        self.encoder = WordEncoder(definition)
        self.encoder.tokenizer.encode_special_tokens, self.encoder.added = True, []
        byte_of = {chr(_SPELLED.get(b, b)): b for b in range(256)}
        self.bytes = [b""] * self.encoder.tokenizer.get_vocab_size()
        for token, i in self.encoder.tokenizer.get_vocab(with_added_tokens=False).items():
            self.bytes[i] = bytes(byte_of.get(c, 0) for c in token)
        if not {bytes([b]) for b in range(256)} <= set(self.bytes):
            raise ValueError("a tokenizer with a token for every byte is needed")

    def encode(self, text: str) -> bytes:
        return self.encoder.encode(" " + text)


class _PieceTokens:
    """A piece tokenizer, which puts the space before the text itself and writes all spaces as marks."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        piece_scores(model)  # raises an error for models that change texts
        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(MARK, " ").encode() for i, p in zip(ids, self.model.id_to_piece(list(ids)))]
        self.alone = {MARK: array("I", [self.model.piece_to_id(MARK)]).tobytes()}
        self.known = self.alone.copy()

    def encode(self, text: str) -> bytes:
        parts = text_parts(text)
        if len(self.known) > REMEMBERED:
            self.known = self.alone.copy()
        known = self.known
        new = list(set(parts).difference(known))
        # The model sets a mark before each part; one that starts with a line end has none of its own.
        for part, ids in zip(new, self.model.encode([p.replace(MARK, " ")[p[0] == MARK :] for p in new], num_threads=1)):
            known[part] = array("I", ids if part[0] == MARK else ids[1:]).tobytes()
        return b"".join(map(known.__getitem__, parts))


class Aligner:
    """Aligns texts as tokenizer A (byte-level) and tokenizer B (pieces) cut them."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = _ByteTokens(definition), _PieceTokens(model)
        self.sizes = [np.array([len(x) for x in side.bytes]) for side in (self.a, self.b)]
        self.many = max(map(len, self.sizes))
        self.printed = [mark + str(i) for mark in ",;|" for i in range(self.many)]

    def _encode(self, texts: list[str]) -> tuple[list[np.ndarray], ...]:
        """Each text's ids of A and of B.

        A has a token for every byte, and B gives back all characters but its
        mark, which becomes a space: such texts have no tokens.
        """
        whole = [t if MARK not in t else "" for t in texts]
        return tuple([np.frombuffer(side.encode(t) if t else b"", np.uint32) for t in whole] for side in (self.a, self.b))

    def align(self, texts: list[str]) -> list[tuple]:
        """Per text: tokens of A, of B, groups, links, checksum of the groups, distinct linked pairs and how often each is linked.

        A pair of ids a and b is the number a * 2**32 + b.
        """
        found = self._encode(texts)
        counts = [np.array([len(i) for i in side]) for side in found]
        ids = [np.concatenate(side).astype(np.int64) for side in found]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]  # texts one after the other, the same places for A and B
        starts = [end - size[i] for end, size, i in zip(ends, self.sizes, ids)]

        side = np.repeat([0, 1], [len(i) for i in ids])
        start = np.concatenate(starts)
        order = np.lexsort((side, start))
        reach = np.maximum.accumulate(np.concatenate(ends)[order])
        opens = np.ones(len(order), bool)
        opens[1:] = start[order][1:] >= reach[:-1]  # nothing before reaches into this token
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens) - 1

        # Within a group all tokens of A, then all of B, each with the mark that stands before it.
        place = np.argsort(2 * group + side, kind="stable")
        turned, of = side[place], group[place]
        mark = np.zeros(len(place), np.int64)
        mark[1:] = np.where(of[1:] != of[:-1], 1, np.where(turned[1:] != turned[:-1], 2, 0))
        codes = np.concatenate(ids)[place] + mark * self.many

        # Tokens of B that overlap each token of A: they end after its start and start before its end.
        low, high = np.searchsorted(ends[1], starts[0], "right"), np.searchsorted(starts[1], ends[0], "left")
        each = high - low
        links = np.concatenate(([0], np.cumsum(each)))
        met = np.repeat(low - links[:-1], each) + np.arange(links[-1])
        pairs = (np.repeat(ids[0], each) << 32) | ids[1][met]

        first, tokens = (np.concatenate(([0], np.cumsum(n))) for n in (counts[0], counts[0] + counts[1]))
        groups_before = np.concatenate((group[: len(ids[0])], [group.max() + 1 if len(group) else 0]))
        results = []
        for i, (n_a, n_b) in enumerate(zip(*counts)):
            if not n_a:
                results.append((0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)))
                continue
            text = "".join(map(self.printed.__getitem__, codes[tokens[i] : tokens[i + 1]].tolist()))[1:]
            own = pairs[links[first[i]] : links[first[i + 1]]]
            results.append((n_a, n_b, groups_before[first[i + 1]] - groups_before[first[i]], len(own), hashlib.sha256(text.encode()).hexdigest(), *np.unique(own, return_counts=True)))
        return results


_ALIGNERS: dict[tuple[str, bytes], Aligner] = {}
_ALIGNED = StructType([
    *(StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")), StructField("groups_sha256", StringType()),
    StructField("pairs", ArrayType(LongType(), False)), StructField("times", ArrayType(IntegerType(), False)),
])


def _slices(texts: pa.Array) -> list[list[str]]:
    slices, size = [[]], 0
    for text in texts:
        text = text.as_py() or ""
        if size > SLICE:
            slices, size = [*slices, []], 0
        slices[-1].append(text)
        size += len(text)
    return slices


def align_tokens(df: DataFrame, text: str, definition: str, model: bytes, keep: Sequence[str] | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each text.

    ``definition`` is the JSON text of a byte-level tokenizer (A), ``model`` a
    piece model (B). The result has ``row`` (the ``keep`` columns, by default
    all), the numbers of tokens, groups and links, a checksum of the groups
    written as ``a1,a2|b1;a3|b2``, and the distinct linked ``pairs``
    (a * 2**32 + b) with their ``times``. A text without characters, or one
    that either tokenizer does not give back byte for byte, has no tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast((definition, model))  # two vocabularies

    def find(texts: pa.Array) -> list[pa.Array]:
        if shared.value not in _ALIGNERS:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _ALIGNERS.clear()
            _ALIGNERS[shared.value] = Aligner(*shared.value)
        aligner = _ALIGNERS[shared.value]
        *numbers, pairs, times = zip(*(r for part in _slices(texts) for r in aligner.align(part)))
        offsets = pa.array(np.concatenate(([0], np.cumsum([len(p) for p in pairs]))), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(v), t)) for v, t in ((pairs, pa.int64()), (times, pa.int32()))]
        return [*(pa.array(n, pa.string() if i == 4 else pa.int64()) for i, n in enumerate(numbers)), *lists]

    return annotate(df, [text], find, _ALIGNED, keep)


def translation_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``texts`` (how many hold it linked) and ``best`` (no other pair of the same token of A stands in more texts)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("texts").alias("most"))  # at most one row per token of A
    return counts.join(F.broadcast(most), first == F.col("a")).select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def usual_translations(aligned: DataFrame, key: str, counts: DataFrame, held: int = HELD) -> DataFrame:
    """Per ``key``: ``n_best``, its links of a best pair, and ``count_sum``, the texts of the pair summed over its links.

    The ``held`` most frequent pairs are looked up where the links are read.
    Only links of rarer pairs, if there are any, are shuffled to their counts.
    """
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    frequent = F.broadcast(counts.orderBy(F.desc("texts"), "pair").limit(held))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum")]
    if counts.count() <= held:
        return links.join(frequent, "pair").groupBy(key).agg(*sums)
    rare = links.join(frequent, "pair", "left_anti").join(counts, "pair").groupBy(key).agg(*sums)
    return links.join(frequent, "pair").groupBy(key).agg(*sums).unionByName(rare).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignments(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every document, and how usual its links are in the collection.

    ``tokenizers_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``;
    it defaults to the folder TOKENIZER_DIR names.
    """
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        aligned = align_tokens(read_table(spark, tables_dir, "documents"), "text", a.read(), b.read(), keep=["doc_id"])
    path = fresh_path(spark, "alignments")
    numbered = aligned.select(F.monotonically_increasing_id().alias("uid"), "row.doc_id", *_ALIGNED.names)
    numbered.write.options(**_FILE_OPTIONS).parquet(path)
    aligned = spark.read.schema(numbered.schema).parquet(path)
    counts_path = fresh_path(spark, "translations")
    translation_counts(aligned).write.parquet(counts_path)
    usual = usual_translations(aligned, "uid", spark.read.schema("pair long, texts long, best boolean").parquet(counts_path))
    none = F.lit(0).cast("long")
    return aligned.join(usual, "uid", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
