"""Removing benchmark passages from training documents with a generalised suffix automaton.

The automaton of all test items is built on the driver and sent to the tasks.
Documents stream through it word by word; it tracks the longest run of words
that some item also holds. Runs that reach the window length are test content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import FOLDED_WORD, as_bytes, folded_words, named, stored
from lexicount.sources.tables import read_table

#: Item words in one automaton, about 500 bytes each; more items take further passes over the documents.
WORDS_PER_PASS = 200_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemMatcher:
    """All word runs of the items, and which of them are windows of which item.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window as a whole.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = min([window, *(len(words) for _, words in items if words)])
        coded = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words]) for name, words in items]
        for _, words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        #: By state: (window length, names of the items that have the window).
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, words in coded:
            size = min(window, len(words))
            state = matched = 0
            for w in words:
                state, matched = self._step(state, matched, w)
                while self.length[self.link[state]] >= size > 0:
                    state = self.link[state]
                matched = min(matched, size)
                if matched == size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(name)
        #: By state: the nearest state with windows among it and its suffixes, or -1.
        self.marked = [-1] * len(self.next)
        for s in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.marked[s] = s if s in self.windows else self.marked[self.link[s]] if s else -1

    def _new(self, follow: dict[int, int], link: int, length: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the strings of ``state`` followed by ``word``, cut off from a longer one if needed."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        short = self._new(dict(self.next[to]), self.link[to], self.length[state] + 1)
        self.link[to] = short
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = 0 if last < 0 else self._split(last, word)
        return new

    def _step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The longest suffix of what was matched and ``word`` that an item holds."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        to = self.next[state].get(word)
        return (0, 0) if to is None else (to, matched + 1)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Word ranges covered by windows, merged, and the names of the items they come from."""
        codes = np.fromiter(map(self.ids.get, words, [-1] * len(words)), np.int64, len(words))
        breaks = np.concatenate(([-1], np.flatnonzero(codes < 0), [len(codes)]))
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        for at in np.flatnonzero(np.diff(breaks) > self.shortest):
            state = matched = 0
            for i in range(breaks[at] + 1, breaks[at + 1]):
                state, matched = self._step(state, matched, int(codes[i]))
                mark = self.marked[state]
                while mark >= 0:
                    for size, of in self.windows[mark].items():
                        if size <= matched:
                            names |= of
                            start = int(i) + 1 - size
                            while spans and spans[-1][1] >= start:
                                start = min(start, spans.pop()[0])
                            spans.append((start, int(i) + 1))
                    mark = self.marked[self.link[mark]] if mark else -1
        return spans, sorted(names)


def find_test_content(df: DataFrame, text: str, items: DataFrame, window: int = 13) -> DataFrame:
    """``row`` (all columns of ``df``), ``spans`` of words that also stand in test items, their ``items``, and ``n_words``.

    ``items`` has ``item`` (a name, string) and ``text``. Span positions count
    words from 0, the end exclusive; spans don't touch or overlap. Null and
    empty texts have no words. Repeated items and rows are each found. Without
    items every row comes back with no spans.
    """
    at = df.columns.index(text)
    empty = F.array().cast("array<struct<start:int,end:int>>")
    found = df.select(F.struct(*[named(c) for c in df.columns]).alias("row"), empty.alias("spans"), F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("n_words"))
    size = items.select(F.coalesce(F.sum(F.regexp_count(F.lower("text"), F.lit(FOLDED_WORD))), F.lit(0))).first()[0]
    passes = max(1, -(-size // WORDS_PER_PASS))
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).select("item", "text").collect()
        matcher = df.sparkSession.sparkContext.broadcast(ItemMatcher([(r.item, folded_words((r.text or "").encode())) for r in rows if r.item is not None], window))

        def search(batches: Iterator[pa.RecordBatch], matcher=matcher) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spans, names, counts = [], [], []
                for old, known, value in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), as_bytes(batch.column(0).field(at))):
                    words = folded_words(value)
                    new, of = matcher.value.find(words)
                    spans.append(_merged([(s["start"], s["end"]) for s in old] + new) if old else [{"start": a, "end": b} for a, b in new])
                    names.append(sorted({*known, *of}))
                    counts.append(len(words))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, batch.schema.field(1).type), pa.array(names, batch.schema.field(2).type), pa.array(counts, pa.int64())], names=batch.schema.names)

        found = found.mapInArrow(search, found.schema)
        if part + 1 < passes:
            found = stored(found, "test-content")
    return found


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def covered(spans: str = "spans") -> Column:
    """Words in the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def cut_spans(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for s in spans:
        kept.append(text[at : places[s["start"]][0]])
        at = places[s["end"] - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminate(df: DataFrame, text: str, items: DataFrame, window: int = 13, coverage: float = 0.05) -> DataFrame:
    """``df`` without test content: documents of which it covers ``coverage`` or more are left out, and smaller spans are cut from the text.

    All other rows and columns come back unchanged, null texts too.
    """
    found = find_test_content(df, text, items, window).where((covered() == 0) | (covered() / F.col("n_words") < coverage))
    at, schema = df.columns.index(text), df.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            columns = [row.field(i) for i in range(row.type.num_fields)]
            spans = batch.column(1).to_pylist()
            if any(spans):
                columns[at] = pa.array([cut_spans(x.encode(), s).decode() if s else x for x, s in zip(columns[at].to_pylist(), spans)], columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in row.type])

    return found.select("row", "spans").mapInArrow(cut, schema)


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark").select(F.col("item_id").cast("string").alias("item"), "text")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_test_content(documents, "text", benchmark_items(spark, tables_dir)).select("row.doc_id", "n_words", covered().alias("n_hit"), "items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
