"""Writing a collection as token ids in Parquet files that can be read in parts.

Documents are encoded in key order into one list column beside their key and
length. Ids are dictionary- or delta-encoded, row groups and pages are small
and carry indexes, so a reader can fetch lengths only, or single documents,
without reading the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lexicount.llm.common import annotate, named
from lexicount.sources.scratch import fresh_path
from lexicount.sources.tables import read_table

#: Writer settings: id lists use a dictionary while it stays small, then delta encoding (format version 2).
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true", "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000", "compression": "zstd",
}
#: Words whose ids a Python process remembers: this many new ones, and as many from before that are still in use.
REMEMBERED = 300_000
#: A space that starts the next word; a text can be cut there without changing its tokens.
_CUT = re.compile(r" (?=\S)")
#: Marks that make one piece of their own after a word; the apostrophe may start a word's ending instead.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: The characters by which byte-level tokenizers spell bytes: themselves where printable, else those from U+0100 on in order.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLED = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTED))}


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of words.

    Such a tokenizer never joins a word with the one before it: the space
    between two words opens a new piece, and so does a mark after letters.
    Texts are cut at the spaces, and only new words are encoded. Texts that
    hold one of the definition's added tokens are encoded whole, since such a
    token has its own id wherever it stands.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        if not isinstance(self.tokenizer.pre_tokenizer, ByteLevel) or self.tokenizer.normalizer is not None:
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Ids of each word with the space before it; None if the space belongs to a longer run of white space.
        self.known: dict[str, bytes | None] = {}
        self.before: dict[str, bytes | None] = {}
        self.marks: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if any(map(text.__contains__, self.added)):
            return self._whole(text)
        first, *rest = text.split(" ")
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        known, before = self.known, self.before
        for word in set(rest).difference(known):
            known[word] = before[word] if word in before else self._spaced(word)
        try:
            return (self._whole(first) if first else b"") + b"".join(map(known.__getitem__, rest))
        except TypeError:  # white space after a space
            return b"".join(map(self._whole, self._pieces(text)))

    def _spaced(self, word: str) -> bytes | None:
        if not word or word[0].isspace():
            return None
        above, line_end, below = word.partition("\n")
        ids = self._word(" ", above)
        if ids and line_end:
            rest = self._word("", below)
            ids = rest and ids + self._marks(line_end) + rest
        return ids or self._whole(" " + word)

    def _word(self, space: str, word: str) -> bytes | None:
        """Ids of letters and the marks after them; None for anything else."""
        letters = word.rstrip(_MARKS)
        if not letters.isalpha():
            return None
        known = (self.known.get(letters) or self.before.get(letters)) if space and letters != word else None
        return (known or self._piece(space + letters)) + (self._marks(word[len(letters) :]) if letters != word else b"")

    def _marks(self, marks: str) -> bytes:
        if marks not in self.marks:
            if len(self.marks) > 10_000:
                self.marks.clear()
            self.marks[marks] = self._piece(marks)
        return self.marks[marks]

    def _piece(self, piece: str) -> bytes:
        """Ids of a text that the tokenizer would not cut before merging."""
        if piece.isascii():
            spelled = piece.replace(" ", "\u0120").replace("\n", "\u010a")
        else:
            spelled = piece.encode().decode("latin-1").translate(_SPELLED)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    @staticmethod
    def _pieces(text: str) -> list[str]:
        first, *rest = _CUT.split(text)
        return ([first] if first else []) + [" " + p for p in rest]


_ENCODERS: dict[str, WordEncoder] = {}


def write_token_files(df: DataFrame, key: str, text: str, definition: str, path: str, end: int = 0) -> None:
    """Write ``key``, ``tie`` (a hash of the text), ``n_tokens`` and ``ids`` of every text to Parquet files at ``path``, in ascending key order within and across files.

    ``definition`` is the JSON text of a byte-level tokenizer. Each text's ids
    are followed by ``end``; null and empty texts have only that. Null keys
    come first, and rows with equal keys stand in the order of their texts'
    hashes. An empty table gives a readable table without rows.
    """
    ordered = df.select(named(key).alias("key"), named(text).alias("text"), F.xxhash64(named(text)).alias("tie")).repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def encode(texts: pa.Array) -> list[pa.Array]:
        if shared.value not in _ENCODERS:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _ENCODERS[shared.value] = WordEncoder(shared.value)
        encoder, last = _ENCODERS[shared.value], array("I", [end]).tobytes()
        ids = [encoder.encode(t or "") + last for t in texts.to_pylist()]
        sizes = [len(i) // 4 for i in ids]
        values = pa.Array.from_buffers(pa.int32(), sum(sizes), [None, pa.py_buffer(b"".join(ids))])
        return [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))).astype(np.int32)), values)]

    schema = StructType([StructField("n_tokens", LongType()), StructField("ids", ArrayType(IntegerType(), False))])
    annotate(ordered, ["text"], encode, schema, keep=["key", "tie"]).select("row.key", "row.tie", "n_tokens", "ids").write.options(**FILE_OPTIONS).parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all rows before it), ``n_tokens`` and the checksum ``ids_crc32`` of each row of token files."""
    files = spark.read.parquet(path).select("key", "tie", "ids", F.col("_metadata.file_name").alias("file"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            flat, ends = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))))
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())], names=to.names)

    to = StructType([files.schema["key"], files.schema["tie"], files.schema["file"], StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())])
    rows = files.mapInArrow(check, to)
    sizes = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("of")).agg(F.sum("n_tokens").alias("size"), F.min(F.struct("key", "tie")).alias("first"))
    before = sizes.select("of", F.coalesce(F.sum("size").over(W.orderBy("first").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))  # one row a file
    within = F.coalesce(F.sum("n_tokens").over(W.partitionBy("file").orderBy("key", "tie").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    return rows.join(F.broadcast(before), F.col("file") == F.col("of")).select("key", (F.col("before") + within).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files hold of each document.

    ``tokenizer`` is the path of a byte-level tokenizer definition; it defaults
    to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), "doc_id", "text", definition, path)
    return read_token_index(spark, path).withColumnRenamed("key", "doc_id")
