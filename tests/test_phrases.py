"""Phrase search, recurring phrases and spelling variants against plain Python versions."""

import os
import random
import re
from collections import Counter

import pytest

from lexicount.operators import phrase_index
from lexicount.operators.phrase_index import find_phrases, write_phrase_index
from lexicount.operators.spelling import similar_words


def pieces_of(text):
    return re.split("\r\n|\r|\n", text) if text is not None else []


def words_of(piece):
    return re.findall("[^ \t\n\r\f]+", piece)


def phrases_by_counting_all_runs(pieces, min_count):
    runs = Counter(tuple(w[a:b]) for w in pieces for a in range(len(w)) for b in range(a + 2, len(w) + 1))
    frequent = {run: n for run, n in runs.items() if n >= min_count}
    covered = {part for run, n in frequent.items() for part in (run[1:], run[:-1]) if frequent.get(part) == n}
    return {(" ".join(run), len(run), n) for run, n in frequent.items() if run not in covered}


def test_phrases_and_text_are_treated_alike(spark, scratch):
    lines = [(1, 0, "The cat, the CAT sat.\nThe cat"), (1, 9, None), (2, 0, ""), (2, 1, "cat the cat\t the  cat"), (2, 1, "cat the cat\t the  cat")]
    df = spark.createDataFrame(lines, "file long, at long, line string")
    write_phrase_index(df, "line", ["file", "at"], [r"\.", ","], f"{scratch}/index")
    found = lambda *given: sorted(tuple(r) for r in find_phrases(spark, f"{scratch}/index", given).collect())
    assert found("the cat") == found("THE,  cat.", "the cat") == [("the cat", 1, 0, 0, 0), ("the cat", 1, 0, 0, 2), ("the cat", 1, 0, 1, 0), ("the cat", 2, 1, 0, 1), ("the cat", 2, 1, 0, 3)]
    assert found("sat", "cat the cat the") == [("cat the cat the", 2, 1, 0, 0), ("sat", 1, 0, 0, 4)]
    assert found("dog", "sat the") == found("...") == found() == []


def test_a_large_index_is_sorted_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrase_index, "TASK_BYTES", 1000)
    monkeypatch.setattr(phrase_index, "TASK_PLACES", 50)
    lines = [(i, 0, f"word{i} of the sea {i % 7}") for i in range(4000)]
    write_phrase_index(spark.createDataFrame(lines, "file long, at long, line string"), "line", ["file", "at"], [], f"{scratch}/index")
    size = sum(len(line) for *_, line in lines)
    assert len([f for f in os.listdir(f"{scratch}/index/places") if f.endswith(".parquet")]) > size / 1000 / 2
    assert {r.file for r in find_phrases(spark, f"{scratch}/index", ["the sea 3"]).collect()} == set(range(3, 4000, 7))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_similar_words_equal_a_comparison_of_all_pairs(spark, max_edits):
    r = random.Random(7)
    words = {"".join(r.choice("abé中") for _ in range(r.randrange(1, 7))) for _ in range(60)}
    for size in (8, 9, 10, 11, 12, 17, 40):  # with near copies around the length where the keys change
        for _ in range(3):
            word = [r.choice("abcdefghé") for _ in range(size)]
            for _ in range(8):
                near = list(word)
                for _ in range(r.randrange(4)):
                    at = r.randrange(len(near))
                    near[at : at + r.randrange(2)] = r.choice(["", "x", "é"[1:], "b"])
                words.add("".join(near))
    counts = {w: r.randrange(1, 4) for w in sorted(words)}
    order = sorted(counts, key=lambda w: (-counts[w], w.encode()))
    expected = {(a, counts[a], b, counts[b], d) for i, a in enumerate(order) for b in order[i + 1 :] if (d := distance(a, b)) <= max_edits}
    df = spark.createDataFrame(list(counts.items()), "word string, cnt long")
    found = [tuple(x) for x in similar_words(df, max_edits).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
