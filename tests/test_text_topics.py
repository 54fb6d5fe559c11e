"""Word bursts, central words, shared vocabularies and built skip files against plain Python models."""

import datetime
import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

from lexicount.operators.bursts import find_bursts
from lexicount.operators.counting import count_words
from lexicount.operators.lines import normalized_lines
from lexicount.operators.word_graph import neighbour_links, rank_words
from lexicount.plans import text_topics
from lexicount.sources.patterns import load_patterns

DAY = datetime.date(2024, 2, 27)


def _file_words(spark, tables_dir):
    files = {r.file_id: r for r in spark.read.parquet(f"{tables_dir}/corpus_files.parquet").collect() if not r.name.startswith(("_", "."))}
    for r in spark.read.parquet(f"{tables_dir}/text_lines.parquet").collect():
        if r.file_id in files and r.line is not None:
            yield files[r.file_id], re.findall("[^ \t\n\r\f]+", r.line.lower())


def _bursts_by_trial(days):
    """The best of all sets of days, for every word."""
    sizes, total = [sum(d.values()) for _, d in days], sum(sum(d.values()) for _, d in days)
    for word in {w for _, d in days for w in d}:
        p = sum(d[word] for _, d in days) / total
        if 2 * p >= 1:
            continue
        gain = [d[word] * math.log(2) + (r - d[word]) * math.log((1 - 2 * p) / (1 - p)) for (_, d), r in zip(days, sizes)]
        best = (0.0, 0, [])
        for n in range(1, len(days) + 1):
            for chosen in combinations(range(len(days)), n):
                runs = [[i for _, i in g] for _, g in groupby(enumerate(chosen), lambda x: x[1] - x[0])]
                worth = sum(gain[i] for i in chosen) - len(runs) * math.log(len(days))
                if worth > best[0] + 1e-9:
                    best = (worth, n, runs)
        for run in best[2]:
            yield (word, days[run[0]][0], days[run[-1]][0]), (sum(days[i][1][word] for i in run), sum(gain[i] for i in run))


def test_bursts_are_the_best_choice_of_days(spark):
    counts = {"storm": [0, 0, 9, 12, 0, 7, 0, 1], "vote": [8, 0, 0, 0, 0, 0, 0, 6], "the": [20, 22, 25, 21, 19, 20, 3, 18], "once": [0, 0, 0, 0, 1, 0, 0, 0], "flood": [0, 0, 0, 6, 1, 6, 0, 0]}
    days = [(DAY + datetime.timedelta(days=2 * i), Counter({w: c[i] for w, c in counts.items() if c[i]})) for i in range(8)]
    rows = [(day, w, n) for day, d in days for w, n in d.items()]
    got = {(r.word, r.first_day, r.last_day): (r.cnt, r.weight) for r in find_bursts(spark.createDataFrame(rows, "day date, word string, cnt long")).collect()}
    want = dict(_bursts_by_trial(days))
    assert {w for w, _, _ in want} >= {"storm", "vote"}
    assert got.keys() == want.keys()
    for key, (n, weight) in want.items():
        assert got[key][0] == n and math.isclose(got[key][1], weight, rel_tol=1e-9)


def test_no_words_have_no_bursts(spark):
    assert find_bursts(spark.createDataFrame([], "day date, word string, cnt long")).collect() == []


def test_bursts_of_the_corpus(spark, sf001):
    """Counts within each burst equal a recount of the files written on its days."""
    by_day = defaultdict(Counter)
    for file, found in _file_words(spark, sf001):
        by_day[file.modified_at.date()].update(found)
    bursts = text_topics.word_bursts(spark, sf001).collect()
    assert bursts
    for r in bursts:
        assert r.cnt == sum(c[r.word] for day, c in by_day.items() if r.first_day <= day <= r.last_day)
        assert r.weight > math.log(len([d for d in by_day.values() if d]))


def _plain_ranks(texts):
    for key, lines in texts.items():
        links = defaultdict(Counter)
        for line in lines:
            found = line.split()
            for a, b in zip(found, found[1:]):
                if a != b:
                    links[a][b] += 1
                    links[b][a] += 1
        score = dict.fromkeys(links, 1 / max(len(links), 1))
        for _ in range(200):
            score = {w: 0.15 / len(links) + 0.85 * sum(score[v] * n / links[v].total() for v, n in near.items()) for w, near in links.items()}
        yield from (((key, w), s) for w, s in score.items())


@pytest.mark.parametrize("links_in_task", [500, 6])
def test_ranks_of_words(spark, links_in_task):
    """With six links a task, the second text is ranked by passes over the cluster."""
    texts = {1: ["a b c", "c c a", "", "lone"], 2: ["hub x hub y hub z hub w", "p q", "x y z hub q hub v", "v u t s"], 3: ["only"], 4: ["m n"]}
    lines = spark.createDataFrame([(k, line) for k, found in texts.items() for line in [*found, None]], "text long, line string")
    got = {(r.text, r.word): r.score for r in rank_words(neighbour_links(lines, "line", "text"), "text", links_in_task).collect()}
    want = dict(_plain_ranks(texts))
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], s, rel_tol=1e-4) for k, s in want.items())


def test_ranks_of_the_corpus(spark, sf001):
    patterns = load_patterns(spark.read.parquet(f"{sf001}/pattern_files.parquet"), ["punctuation.txt", "frequent.txt"])
    texts = defaultdict(list)
    for r in normalized_lines(spark.read.parquet(f"{sf001}/text_lines.parquet"), "line", False, patterns, ["file_id"]).where("line IS NOT NULL").collect():
        texts[r.file_id].append(re.sub("[^ \t\f]+", lambda m: m[0].encode().hex(), r.line))  # no character that Python alone takes for white space
    want = dict(_plain_ranks(texts))
    got = {(r.file_id, r.word.encode().hex()): r.score for r in text_topics.keyword_rank(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], s, rel_tol=1e-4) for k, s in want.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overlap_of_folders(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    held = defaultdict(set)
    for file, found in _file_words(spark, tables_dir):
        held[file.folder].update(found)
    held = {f: found for f, found in held.items() if found}
    got = {(r.folder, r.other_folder): r.overlap for r in text_topics.folder_vocabulary_overlap(spark, tables_dir).collect()}
    assert got.keys() == set(combinations(sorted(held, key=str.encode), 2))
    for (a, b), overlap in got.items():
        assert abs(overlap - len(held[a] & held[b]) / len(held[a] | held[b])) < 0.05


def test_built_skip_file_removes_its_words_only(spark, sf001, scratch):
    path = os.path.join(scratch, "skip")
    found = {r.word: r for r in text_topics.build_skip_file(spark, sf001, 0.3, path).collect()}
    files = defaultdict(set)
    for file, words in _file_words(spark, sf001):
        for word in words:
            files[word].add(file.file_id)
    holding = len(set().union(*files.values()))
    assert {w: r.files for w, r in found.items()} == {w: len(f) for w, f in files.items() if len(f) >= 0.3 * holding}
    patterns = [r.value for r in spark.read.text(path).collect()]
    assert sorted(patterns) == sorted(r.pattern for r in found.values())
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    counts = lambda skip: {r.word: r.cnt for r in count_words(lines, "line", False, skip).collect()}
    assert counts(patterns) == {w: n for w, n in counts([]).items() if w not in found}


def test_patterns_of_odd_words(spark):
    odd = ["a\\eb", "[x", "$1", "é|", " z", "😀", "a.c", "\\q", "x\u0085"]
    rows = spark.createDataFrame([(w,) for w in odd], "word string")
    patterns = [r[0] for r in rows.select(text_topics._exact_word_pattern("word")).collect()]
    assert all(len(p.splitlines()) == 1 for p in patterns)
    text = " ".join(odd) + " abc a\\ebb " + "\t".join(odd) + " x[x 😀😀"
    left = count_words(spark.createDataFrame([(text,)], "line string"), "line", False, patterns)
    assert {r.word: r.cnt for r in left.collect()} == {"abc": 1, "a\\ebb": 1, "x[x": 1, "😀😀": 1}
