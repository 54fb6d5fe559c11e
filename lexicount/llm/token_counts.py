"""Counting the tokens of whole texts with a transducer compiled from a tokenizer's vocabulary.

The tokenizers meant here join characters to pieces: of all neighbours whose
joined text is a piece, those of highest score join first. The tokens of a
text then follow from its last token alone: cut that off, and the rest has
the tokens that it would have by itself. So a finite amount about the text
read so far tells how the next character changes the number of tokens, and a
deterministic transducer with numbers on its transitions can add them up.
"""

from __future__ import annotations

import hashlib
import os
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lexicount.llm.common import annotate
from lexicount.sources.tables import read_table

#: What stands for a space in the pieces.
MARK = "▁"
#: Characters of a text that are looked at together.
CHUNK = 1 << 20
#: States and words that a Python process keeps; beyond that it starts afresh.
KEPT = 300_000
#: Parts that no piece joins with the part before: each starts with spaces or with a line end.
_PART = re.compile(f"(?:\n|{MARK}+|^)[^{MARK}\n]*")


class CountingTransducer:
    """Counts tokens character by character; states and transitions are compiled when they first occur.

    A state knows the end of the text that a longer piece could still cover
    and, for each place in it where such a piece could start, the token that
    ended there and how many tokens there were fewer or more than now. State 0
    is the start, and also every place that no piece can cross.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.open = {p[:n] for p in scores for n in range(1, len(p))}  # what longer pieces start with
        self._forget()

    def _forget(self) -> None:
        self.views = [("", ((None, 0),))]
        self.numbers = {self.views[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.joined: dict[tuple[str | None, str], bool] = {}
        self.words: dict[str, int] = {}

    def tokens(self, text: str) -> list[str]:
        """The tokens of a short text by joining its characters one by one."""
        parts = list(text)
        while True:
            pairs = [(self.scores[p], -i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                return parts
            at = -max(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _follows(self, before: str | None, token: str) -> bool:
        """Whether the two stay tokens side by side."""
        key = before, token
        if key not in self.joined:
            self.joined[key] = self.tokens((before or "") + token) == ([before, token] if before else [token])
        return self.joined[key]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        tail, ends = self.views[state]
        tail += char
        at = next(i for i, end in enumerate(ends) if end and (i == len(tail) - 1 or tail[i:] in self.scores) and self._follows(end[0], tail[i:]))
        token = tail[at:]
        more = ends[at][1] + (1 if token in self.scores else len(token.encode()))  # an unknown character becomes its bytes
        live = [tail[i:] in self.open for i in range(len(tail))]
        view = self.views[0]
        if any(live):
            first = live.index(True)
            view = tail[first:], (*((end[0], end[1] - more) if on else None for on, end in zip(live[first:], ends[first:])), (token, 0))
        if view not in self.numbers:
            self.numbers[view] = len(self.views)
            self.views.append(view)
            self.moves.append({})
        move = self.moves[state][char] = self.numbers[view], more
        return move

    def run(self, state: int, chunk: str) -> tuple[int, int]:
        """The state after ``chunk`` and the tokens that it adds, if it starts in ``state``."""
        moves, count = self.moves, 0
        for char in chunk:
            state, more = moves[state].get(char) or self._compile(state, char)
            count += more
        return state, count

    def _word(self, word: str) -> int:
        count = self.words[word] = self.run(0, word)[1]
        return count

    def count(self, text: str) -> int:
        """The number of tokens of a text.

        Every part but the first of a chunk maps any state to the same one,
        so the maps of parts compose by adding up their counts. Only a part
        cut by the end of a chunk hands its state on to the next chunk.
        """
        if len(self.views) > KEPT:
            self._forget()
        if len(self.words) > KEPT:
            self.words = {}
        text, state, total = MARK + text.replace(" ", MARK) if text else "", 0, 0
        for at in range(0, len(text), CHUNK):
            first, *parts = _PART.findall(text[at : at + CHUNK])
            state, count = self.run(state, first)
            total += count
            if parts:
                known = self.words
                total += sum([known[p] if p in known else self._word(p) for p in parts[:-1]])
                state, count = self.run(0, parts[-1])
                total += count
        return total


def text_parts(text: str) -> list[str]:
    """A text as a piece model sees it, in parts that no piece reaches over: each starts with spaces, written as marks, or with a line end."""
    return _PART.findall(MARK + text.replace(" ", MARK)) if text else []


def piece_scores(model: bytes) -> dict[str, float]:
    """The pieces and scores of a piece model that joins pieces, spells unknown characters as bytes and leaves texts as they are."""
    from sentencepiece import sentencepiece_model_pb2

    definition = sentencepiece_model_pb2.ModelProto()
    definition.ParseFromString(model)
    how, kind = definition.normalizer_spec, definition.trainer_spec
    if kind.model_type != kind.BPE or not kind.byte_fallback or how.precompiled_charsmap or how.remove_extra_whitespaces or not how.add_dummy_prefix:
        raise ValueError("a piece model with joined pieces, byte fallback and unchanged texts is needed")
    scores = {p.piece: p.score for p in definition.pieces if p.type == p.NORMAL}
    if any("\n" in p or MARK in p.lstrip(MARK) for p in scores):
        raise ValueError("pieces must not reach over a line end or into the next word")
    return scores


_TRANSDUCERS: dict[str, CountingTransducer] = {}


def count_tokens(df: DataFrame, text: str, scores: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns, by default all), ``n_bytes`` and ``n_tokens`` of each text; null and empty texts have none."""
    shared = df.sparkSession.sparkContext.broadcast(scores)  # as large as the vocabulary
    name = hashlib.sha256(repr(sorted(scores.items())).encode()).hexdigest()  # a Python process serves many tasks and keeps what it has compiled

    def count(texts: pa.Array) -> list[pa.Array]:
        if name not in _TRANSDUCERS:
            _TRANSDUCERS.clear()
            _TRANSDUCERS[name] = CountingTransducer(shared.value)
        transducer = _TRANSDUCERS[name]
        return [pc.fill_null(pc.binary_length(texts).cast(pa.int64()), 0), pa.array([transducer.count(t.as_py() or "") for t in texts], pa.int64())]

    return annotate(df, [text], count, StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]), keep)


def document_token_counts(spark: SparkSession, tables_dir: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens, so that it must be cut for training.

    ``model`` is the path of a piece model; it defaults to
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        scores = piece_scores(f.read())
    counted = count_tokens(read_table(spark, tables_dir, "documents"), "text", scores, keep=["doc_id"])
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
