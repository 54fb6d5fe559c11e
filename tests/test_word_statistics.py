"""Distinctive words, word pairs and refreshed counts against plain Python models."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexicount.operators.counting import count_words
from lexicount.plans import  word_statistics
from lexicount.sources.patterns import PatternFileError, load_patterns


def _table(spark, tables_dir, name):
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_collocations(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    pairs = Counter()
    for row in _table(spark, tables_dir, "text_lines").select("line").collect():
        for piece in re.split("\r\n|\r|\n", row.line) if row.line is not None else []:
            words = re.findall("[^ \t\n\r\f]+", piece.lower())
            pairs.update(zip(words, words[1:]))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    total = sum(pairs.values())
    got = {(r.first_word, r.second_word): (r.cnt, r.lift) for r in word_statistics.collocations(spark, tables_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == pairs
    for (a, b), (n, lift) in got.items():
        assert math.isclose(lift, n * total / (first[a] * second[b]), rel_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinctive_words(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    files = {r.file_id: r.folder for r in _table(spark, tables_dir, "corpus_files").collect() if not r.name.startswith(("_", "."))}
    patterns = load_patterns(_table(spark, tables_dir, "pattern_files"), ["punctuation.txt"])
    counts = defaultdict(Counter)
    for r in count_words(_table(spark, tables_dir, "text_lines"), "line", False, patterns, by=["file_id"]).collect():
        if r.file_id in files:
            counts[files[r.file_id]][r.word] += r.cnt
    holding = Counter(w for words in counts.values() for w in words)
    want = {}
    for folder, words in counts.items():
        scored = [(-round(n * math.log(len(counts) / holding[w]), 6), w.encode(), n) for w, n in words.items()]
        for rank, (score, w, n) in enumerate(sorted(scored)[:20], 1):
            want[folder, rank] = (w.decode(), n, -score)
    got = {(r.folder, r.rank): (r.word, r.cnt, r.score) for r in word_statistics.distinctive_words_by_folder(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for key, (word, n, score) in want.items():
        assert got[key][:2] == (word, n) and math.isclose(got[key][2], score, abs_tol=2e-6)


def _refreshed(spark, tables_dir):
    newest = {}
    for r in _table(spark, tables_dir, "job_runs").where("state = 'SUCCEEDED'").collect():
        key = (r.input_folder, r.case_sensitive, tuple(r.skip_files))
        if key not in newest or (newest[key].submitted_at, newest[key].run_id) < (r.submitted_at, r.run_id):
            newest[key] = r
    want = Counter()
    for run in newest.values():
        try:
            patterns = load_patterns(_table(spark, tables_dir, "pattern_files"), run.skip_files)
        except PatternFileError:
            continue
        seen = {(r.part_file, r.line_no): r.line for r in _table(spark, tables_dir, "count_outputs").where(F.col("run_id") == run.run_id).collect()}
        for line in seen.values():
            if (m := re.fullmatch("([^\t]+)\t(-?[0-9]+)", line, re.DOTALL)) and -(2**63) <= int(m[2]) < 2**63:
                want[run.run_id, m[1]] += int(m[2])
        files = _table(spark, tables_dir, "corpus_files").where((F.col("folder") == run.input_folder) & (F.col("landed_at") > F.lit(run.submitted_at)) & ~F.col("name").rlike("^[_.]"))
        late = _table(spark, tables_dir, "text_lines").join(files.select("file_id"), "file_id", "left_semi")
        for r in count_words(late, "line", run.case_sensitive, patterns).collect():
            want[run.run_id, r.word] += r.cnt
    return dict(want)
