"""What several operations share: stored intermediate tables, packed rows and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lexicount.sources.scratch import fresh_path

#: Byte table for words of letters, digits and non-ASCII characters: other ASCII becomes a space, A-Z becomes a-z.
FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
#: The same words as a regular expression over text whose A-Z is lower-cased.
FOLDED_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def named(column: str) -> Column:
    """The column of exactly this name, dots and other special characters included."""
    return F.col("`" + column.replace("`", "``") + "`")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: losing an executor later costs a new read of
    files that every machine can reach, never a recomputation.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def annotate(df: DataFrame, inputs: Sequence[str], find: Callable[..., Iterable], schema: StructType, keep: Sequence[str] | None = None) -> DataFrame:
    """Add what ``find`` makes of the ``inputs`` columns, batch by batch.

    The result has ``row``, a struct of the ``keep`` columns (default: all),
    and the fields of ``schema`` beside it, so no input column name can clash
    with a new one. ``find`` takes Arrow arrays and returns one per field.
    """
    kept = list(df.columns if keep is None else keep)
    others = [c for c in inputs if c not in kept]  # a kept input is read from the row, so long texts travel once
    packed = df.select(F.struct(*[named(c) for c in kept]).alias("row"), *[named(c).alias(f"in{i}") for i, c in enumerate(others)])
    to = StructType([StructField("row", packed.schema["row"].dataType, False), *schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            found = find(*[row.field(kept.index(c)) if c in kept else batch.column(1 + others.index(c)) for c in inputs])
            yield pa.RecordBatch.from_arrays([row, *found], names=to.names)
            pa.default_memory_pool().release_unused()  # an executor's workers outlive the job

    return packed.mapInArrow(run, to)


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, a few at a time; null counts as empty."""
    for at in range(0, len(texts), 256):
        yield from (x or b"" for x in texts.slice(at, 256).cast(pa.large_binary()).to_pylist())


def folded_words(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(FOLD).split()


class _WordCodes(dict):
    """64-bit hashes of words, the same in every process, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 150_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


_CODES = _WordCodes()


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(_CODES.__getitem__, words), np.uint64, len(words))


class RunHasher:
    """Hashes of all runs of consecutive words of one length, in one pass for any length.

    A run's hash is a polynomial in an odd number, whose inverse modulo 2**64
    moves every run to the same place, followed by a mix of the bits.
    """

    def __init__(self, base: int):
        self.base, self.inverse = base | 1, pow(base | 1, -1, 2**64)
        self.up = self.down = np.ones(0, np.uint64)

    def __call__(self, codes: np.ndarray, size: int) -> np.ndarray:
        if len(codes) < size:
            return np.zeros(0, np.uint64)
        if len(self.up) < len(codes):
            powers = lambda b: np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(2 * len(codes), b, np.uint64))), dtype=np.uint64)
            self.up, self.down = powers(self.base), powers(self.inverse)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * self.up[: len(codes)], dtype=np.uint64)))
        runs = (sums[size:] - sums[:-size]) * self.down[: len(codes) - size + 1]
        runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return runs ^ (runs >> np.uint64(29))


def parts_for(df: DataFrame, text: str, bytes_each: int, least: int = 1) -> int:
    """How many parts of about ``bytes_each`` the texts of ``df`` make, as a power of two."""
    total = df.agg(F.sum(F.octet_length(named(text)))).first()[0] or 0
    return 1 << max(0, (max(least, -(-total // bytes_each)) - 1).bit_length())
