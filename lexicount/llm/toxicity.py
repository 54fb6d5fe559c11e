"""Scoring documents for toxicity with a learned lexicon that tolerates misspelling.

Terms and word stems that mark toxic documents are learned from labelled rows.
A Levenshtein automaton run over the trie of terms accepts every word within
one edit of a term: a letter more, less or other, or two neighbours swapped.
Digits and symbols between letters count as letters here. The words around each hit tell a quoted term from one
used against somebody, and a small logistic model weighs all this into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lexicount.llm.common import annotate, as_bytes, stored
from lexicount.sources.tables import read_table

#: Labelled rows to learn from at most; a sample by hash is drawn from more.
LABELLED_ROWS = 20_000
#: Terms and stems kept at most, the most telling first.
TERMS, STEMS = 4000, 400
STEM_LENGTHS = range(4, 9)
#: How sure a term must be: its log-likelihood ratio (12 is a chance of about one in two thousand) and log odds.
LEAST_EVIDENCE, LEAST_ODDS = 12.0, 1.5
WINDOW = 8
#: Words near a hit that report speech, and that address somebody.
REPORTING = frozenset("said says wrote writes called quote quoted quotes word term dit sagte dijo".split())
ADDRESSING = frozenset("you your youre yours du dein tu ton tes vous eres".split())

#: Letters stay, A-Z lower-cased; quotation marks become words of their own.
_LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 34 if c == 34 else 32 for c in range(256))
#: Letters with digits or symbols between them, in lower-cased text.
_MIXED = re.compile(rb"(?<![a-z\x80-\xff])([a-z\x80-\xff]+(?:[!#-@\[-`{-~]+[a-z\x80-\xff]+)+)")


def _marked(text: bytes) -> bytes:
    """The text with A-Z lower-cased and all double quotation marks alike."""
    for mark in ("“", "”", "„", "«", "»"):
        text = text.replace(mark.encode(), b'"')
    return text.lower()


def letter_words(text: bytes, whole: Callable[[str], bool]) -> list[str]:
    """Runs of letters, A-Z lower-cased, and each double quotation mark.

    Runs with only digits or symbols between them are one word, these included, if ``whole`` accepts it.
    """
    words = []
    for i, part in enumerate(_MIXED.split(_marked(text))):  # every second part is mixed
        if i % 2 and whole(mixed := part.decode(errors="replace")):
            words.append(mixed)
        else:
            words += part.translate(_LETTERS).replace(b'"', b' " ').decode(errors="replace").split()
    return words


def mixed_words(text: bytes) -> set[str]:
    """The distinct words of letters with digits or symbols between them."""
    return {w.decode(errors="replace") for w in _MIXED.findall(_marked(text))}


@dataclass
class Lexicon:
    """Terms and stems with the number of toxic and of clean documents that held them."""

    terms: dict[str, tuple[int, int]]
    stems: dict[str, tuple[int, int]]
    toxic: int
    clean: int
    ordinary: frozenset[str] = frozenset()  #: known words that only look like misspelled terms
    _known: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self._trie: list[dict[str, int]] = [{}]
        self._ends: dict[int, str] = {}
        for term in self.terms:
            node = 0
            for c in term:
                if c not in self._trie[node]:
                    self._trie.append({})
                    self._trie[node][c] = len(self._trie) - 1
                node = self._trie[node][c]
            self._ends[node] = term
        #: The automaton's states as sets of trie nodes, edits spent and the letter still due after a swap, their numbers, and the moves from each by letter.
        self._sets, self._numbers, self._moves = [], {}, []
        self._start = self._number(self._closed({(0, 0, "")}))

    def _number(self, state: frozenset[tuple[int, int, str]]) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._sets)
            self._sets.append(state)
            self._moves.append({})
        return self._numbers[state]

    def _closed(self, state: set[tuple[int, int, str]]) -> frozenset[tuple[int, int, str]]:
        """With the nodes reached by leaving out a letter of a term."""
        return frozenset(state | {(to, 1, "") for node, edits, _ in state if not edits for to in self._trie[node].values()})

    def _follow(self, state: frozenset[tuple[int, int, str]], c: str) -> frozenset[tuple[int, int, str]]:
        """The trie nodes, with edits spent, that are reached by one more letter."""
        to = {(self._trie[node][c], edits, "") for node, edits, due in state if not due and c in self._trie[node]}
        to |= {(node, edits, "") for node, edits, due in state if due == c}
        for node, edits, _ in state:
            if not edits:
                to.add((node, 1, ""))  # a letter too many
                for letter, other in self._trie[node].items():
                    to.add((other, 1, ""))  # another letter
                    if c in self._trie[other]:
                        to.add((self._trie[other][c], 1, letter))  # the next letter first
        return self._closed(to)

    def near(self, word: str) -> str | None:
        """The term within one edit of ``word``, itself first; the automaton's states are built as words need them."""
        state = self._start
        for c in word:
            moves = self._moves[state]
            if c not in moves:
                moves[c] = self._number(self._follow(self._sets[state], c))
            state = moves[c]
            if not self._sets[state]:
                return None
        ends = sorted((edits, self._ends[node]) for node, edits, due in self._sets[state] if not due and node in self._ends)
        return ends[0][1] if ends else None

    def match(self, word: str) -> tuple[str, str] | None:
        """Kind of match ("term", "misspelled" or "stem") and the entry."""
        if word not in self._known:
            if len(self._known) > 100_000:
                self._known.clear()
            self._known[word] = self._match(word)
        return self._known[word]

    def _match(self, word: str) -> tuple[str, str] | None:
        if word in self.terms:
            return "term", word
        term = self.near(word) if word not in self.ordinary else None
        if term:
            return "misspelled", term
        stem = next((word[:k] for k in reversed(STEM_LENGTHS) if k < len(word) and word[:k] in self.stems), None)
        return ("stem", stem) if stem else None

    def whole(self, mixed: str) -> bool:
        """Whether a word with digits or symbols in it is a term, misspelled or not."""
        found = self.match(mixed)
        return found is not None and found[0] != "stem"

    def odds(self, kind: str, entry: str, own: int | None) -> float:
        """Log odds that a document with the entry is toxic; ``own`` leaves out one document with that label."""
        toxic, clean = (self.stems if kind == "stem" else self.terms)[entry]
        if kind != "misspelled":  # such a document need not hold the term itself
            toxic, clean = toxic - (own == 1), clean - (own == 0)
        return max(0.0, math.log((toxic + 0.3) / (self.toxic + 1)) - math.log((clean + 0.3) / (self.clean + 1)))

    def features(self, text: bytes, own: int | None = None, misspell: bool = False) -> list[float]:
        """Evidence of exact terms, misspelled terms and stems, the strongest hit, hits by length, and quoted evidence.

        With ``misspell``, as if two letters in the middle of each exact term were swapped.
        """
        words = letter_words(text, self.whole)
        if misspell:
            words = [w[: (k := len(w) // 2) - 1] + w[k] + w[k - 1] + w[k + 1 :] if w in self.terms else w for w in words]
        hits = {w: m for w in set(words) if (m := self.match(w))}
        total = Counter()
        strongest = places = quoted = 0.0
        if hits:
            marks = np.cumsum([w == '"' for w in words])
            reported = {}  # the least of all places of a word
            for i, w in enumerate(words):
                if w not in hits:
                    continue
                places += 1
                near = words[max(0, i - WINDOW) : i + WINDOW + 1]
                here = bool(marks[i] % 2 and marks[-1] > marks[i]) + (not REPORTING.isdisjoint(near)) - (not ADDRESSING.isdisjoint(near))
                reported[w] = min(here, reported.get(w, here))
            for w, least in reported.items():
                kind, entry = hits[w]
                odds = self.odds(kind, entry, own)
                quoted += odds * (least > 0)
                total[kind] += odds
                strongest = max(strongest, odds)
        squeeze = math.log1p
        return [squeeze(total["term"]), squeeze(total["misspelled"]), squeeze(total["stem"]), strongest, squeeze(100 * places / (len(words) + 20)), squeeze(quoted), squeeze(len(words)) / 10]


def _evidence(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """The log-likelihood ratio of a word being as common in both kinds of documents."""
    rows = all_toxic + all_clean

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    both = toxic + clean
    return 2 * (part(toxic, both * all_toxic / rows) + part(clean, both * all_clean / rows) + part(all_toxic - toxic, (rows - both) * all_toxic / rows) + part(all_clean - clean, (rows - both) * all_clean / rows))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Terms and stems that tell toxic texts of ``sample`` (text, toxic) from the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text, toxic in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                words = {w for w in letter_words(text, lambda _: False) if w != '"'}
                seen.update((w, False, toxic) for w in words | mixed_words(text) if len(w) >= 2)
                seen.update((s, True, toxic) for s in {w[:k] for w in words for k in STEM_LENGTHS if k < len(w)})
            columns = list(zip(*[(*key, n) for key, n in seen.items()])) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.bool_()), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64())], names=["entry", "stem", "toxic", "n"])

    totals = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, {}, toxic, clean)
    sums = [F.sum(F.when(F.col("toxic") == y, F.col("n")).otherwise(0)).alias(name) for y, name in ((1, "t"), (0, "c"))]
    seen = stored(sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "entry string, stem boolean, toxic int, n bigint").groupBy("entry", "stem").agg(*sums).where("t + c > 1"), "toxic-words")
    odds = F.log((F.col("t") + 0.3) / (toxic + 1)) - F.log((F.col("c") + 0.3) / (clean + 1))
    telling = seen.withColumn("evidence", _evidence(F.col("t"), F.col("c"), toxic, clean)).where((F.col("evidence") >= LEAST_EVIDENCE) & (odds >= LEAST_ODDS))
    best = lambda stem, most: {r.entry: (r.t, r.c) for r in telling.where((F.col("stem") == stem) & (F.length("entry") >= 3)).orderBy(F.desc("evidence"), "entry").limit(most).collect()}
    found = Lexicon(best(False, TERMS), best(True, STEMS), toxic, clean)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([w not in found.terms and found.near(w) is not None for w in batch.column(0).to_pylist()], pa.bool_()))

    # Bounded by the labelled rows and by what lies within one edit of a term.
    ordinary = seen.where("NOT stem AND c > 1").select("entry").mapInArrow(similar, "entry string").collect()
    return Lexicon(found.terms, found.stems, toxic, clean, frozenset(r.entry for r in ordinary))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept, which has no penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        x = np.array([self.lexicon.features(t) for t in texts], float).reshape(-1, len(self.weights) - 1)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model learned from ``labelled`` (text, toxic 0 or 1), of at most LABELLED_ROWS rows.

    Rows with a null label are left out. Without both kinds of rows the model
    gives every text the share of toxic rows (0 without any). Each row is also
    learned from with its terms misspelled: labelled rows may hold too few
    misspellings to show what those are worth.
    """
    sample = stored(labelled.where("toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic")), "toxic-sample")
    lexicon = learn_lexicon(sample)
    size = len(lexicon.features(b""))
    if not lexicon.toxic or not lexicon.clean:
        return ToxicityModel(lexicon, np.array([0.0] * size + [30.0 if lexicon.toxic else -30.0]))

    def features(texts: pa.Array, labels: pa.Array) -> list[pa.Array]:
        return [pa.array([lexicon.features(t, y) + lexicon.features(t, y, misspell=True) for t, y in zip(as_bytes(texts), labels.to_pylist())], pa.list_(pa.float64()))]

    rows = annotate(sample, ["text", "toxic"], features, StructType([StructField("x", ArrayType(DoubleType()))]), keep=["toxic"]).select("row.toxic", "x").collect()
    return ToxicityModel(lexicon, _fit(np.array([r.x for r in rows]).reshape(-1, size), np.repeat([float(r.toxic) for r in rows], 2)))


def score_toxicity(df: DataFrame, text: str, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns, default all) and ``score``, 0 to 1, for every row.

    Null counts as an empty text. Equal texts get equal scores.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return annotate(df, [text], lambda texts: [pa.array(shared.value.scores(as_bytes(texts)))], StructType([StructField("score", DoubleType())]), keep)


def held_out(key: Column) -> Column:
    """Whether a document is kept out of learning: one in five, by the checksum of its id."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of at most LABELLED_ROWS documents that are not held out."""
    chosen = labels.where("toxic IS NOT NULL").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that has not seen the held-out ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(labelled_documents(documents, read_table(spark, tables_dir, "labels")))
    scored = score_toxicity(documents, "text", model, ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
