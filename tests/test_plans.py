"""Physical plans: no Python on the counting path, partial aggregation before the
word shuffle, pruned scans and pushed filters."""

from lexicount.plans import corpus_reports, shared_corpora, word_counts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_jvm_only_with_partial_aggregation(spark, sf001):
    plan = _plan(word_counts.word_count_skip(spark, sf001))
    assert "Python" not in plan
    assert "partial_count" in plan
    exchange = plan.index("Exchange hashpartitioning(word")
    assert plan.index("partial_count") > exchange  # printed top-down: the partial step sits below the shuffle


def test_scan_reads_only_the_text_column(spark, sf001):
    plan = _plan(shared_corpora.documents_word_count(spark, sf001))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "text" in schema and "lang" not in schema and "source" not in schema


def test_listing_filter_reaches_the_scan(spark, sf001):
    plan = _plan(corpus_reports.word_count_by_folder(spark, sf001))
    assert "PushedFilters" in plan
    assert "StartsWith(name" in plan or "StringStartsWith(name" in plan
