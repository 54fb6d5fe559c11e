"""Reports and approximate statistics checked against exact counts and laws."""

from pyspark.sql import functions as F

from lexicount.plans import approximate, corpus_reports, word_counts


def _counts(df):
    return {r.word: r.cnt for r in df.collect()}


def test_folded_counts_regroup_plain_counts(spark, sf01):
    plain = word_counts.word_count(spark, sf01)
    folded = _counts(word_counts.word_count_folded(spark, sf01))
    regrouped = _counts(plain.groupBy(F.lower("word").alias("word")).agg(F.sum("cnt").alias("cnt")))
    assert folded == regrouped


def test_vocabulary_and_counters(spark, sf01):
    sizes = {r.mode: (r.distinct_words, r.total_words) for r in corpus_reports.vocabulary_size(spark, sf01).collect()}
    plain = _counts(word_counts.word_count(spark, sf01))
    assert sizes["plain"] == (len(plain), sum(plain.values()))
    assert sizes["folded"][0] <= sizes["plain"][0]
    assert sizes["folded"][1] == sizes["plain"][1]
    skip = _counts(word_counts.word_count_skip(spark, sf01))
    assert sizes["skip"] == (len(skip), sum(skip.values()))
    counters = {r.counter: r.value for r in corpus_reports.job_counters(spark, sf01).collect()}
    assert counters["input_words"] == sum(plain.values())
    assert counters["output_words"] == len(plain)
    lines = spark.read.parquet(f"{sf01}/text_lines.parquet")
    pieces = lines.select(F.explode(F.split("line", "\r\n|\r|\n", -1))).count()
    assert counters["input_lines"] == pieces


def test_top_words(spark, sf01):
    top = corpus_reports.top_words(spark, sf01, k=20).collect()
    folded = _counts(word_counts.word_count_folded(spark, sf01))
    want = sorted(folded.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    assert [(r.rank, r.word, r.cnt) for r in top] == [(i + 1, w, c) for i, (w, c) in enumerate(want)]


def test_by_file_sums_to_plain(spark, sf01):
    per_file = corpus_reports.word_count_by_file(spark, sf01)
    summed = _counts(per_file.groupBy("word").agg(F.sum("cnt").alias("cnt")))
    assert summed == _counts(word_counts.word_count(spark, sf01))


def test_approximate_bounds(spark, sf01):
    exact = _counts(word_counts.word_count(spark, sf01))
    n = sum(exact.values())
    vocab = {r.mode: r.distinct_words for r in corpus_reports.vocabulary_size(spark, sf01).collect()}
    for r in approximate.approx_vocabulary_size(spark, sf01).collect():
        assert abs(r.approx_distinct - vocab[r.mode]) <= 0.05 * vocab[r.mode]
    top = {r.word: r.est_cnt for r in approximate.approx_top_words(spark, sf01).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(top)
    assert all(exact[w] >= 0.0009 * n and abs(est - exact[w]) <= 0.1 * exact[w] for w, est in top.items())
    freq = {r.word: r.est_cnt for r in approximate.approx_word_frequency(spark, sf01).collect()}
    assert set(freq) == set(exact)
    assert all(freq[w] >= c for w, c in exact.items())
    assert sum(freq[w] <= c + 0.0001 * n for w, c in exact.items()) >= 0.99 * len(exact)


def test_days_and_folders_cover_the_same_lines(spark, sf01):
    by_day = corpus_reports.word_count_by_day(spark, sf01).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    by_folder = corpus_reports.word_count_by_folder(spark, sf01).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert _counts(by_day) == _counts(by_folder)
