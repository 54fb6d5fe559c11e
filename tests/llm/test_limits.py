"""Cases at the edge of single operations: broken pages, hosts of any size, clashing columns and plans that shuffle texts once."""

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicount.llm import decontamination, licenses, mixing, near_duplicates, pages, quality
from lexicount.llm.repeats import cut_repeats


@pytest.mark.parametrize("part", ["<a ", '<a href="', "<div>", "<div>x", "</b", "<p><i>"])
def test_broken_pages_are_read_in_time(part):
    began = time.time()
    pages.page_blocks(part * (1_000_000 // len(part)))
    assert time.time() - began < 20


def test_text_beside_broken_tags_and_inside_drawings_stays():
    read = lambda html: [text for _, text in pages.page_blocks(html)]
    assert read("<p>Let <math><mi>x</mi></math> be <svg><text>seen</text></svg>, <object>too</object>.</p>") == ["Let x be seen, too."]
    assert read('<p>one</p><p>two <a href="x>three</a></p><p>four') == ["one", "two three", "four"]
    assert read("<div>a</span></div>b</p>c") == ["a", "b", "c"]


def test_all_words_of_a_block_count():
    start = "word " * 12
    a, b = pages.block_vectors([(("p",), start + "we use cookies"), (("p",), start + "the sea rose")])
    assert not np.array_equal(a, b)


@pytest.mark.parametrize("documents", [300, 1500])
def test_common_lines_are_a_share_of_their_host(spark, documents):
    body = lambda i: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}{chr(97 + j // 8)}{chr(97 + j % 8)}" for j in range(60))
    # Every 20th text has a common line, and a few texts have a rare one.
    rows = [(i, "host", body(i) + ("\nread more here" if i % 20 == 0 else "\nrare line" if i < 4 else ""), "x") for i in range(documents)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, n_lost string")
    lost = {r.row.doc_id for r in quality.check_quality(df, "text", "source").where("n_lost > 0").collect()}
    assert lost == set(range(0, documents, 20))
    cleaned = quality.clean_documents(df, "text", "source")
    assert cleaned.columns == df.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: text.replace("\nread more here", "") for i, _, text, _ in rows}
    assert quality.clean_documents(df.limit(0), "text", "source").count() == 0


def test_mixing_shuffles_texts_once(spark):
    df = spark.range(100).select("id", F.lit("s").alias("source"), F.lit("text").alias("text"))
    plan = mixing.mix_sources(df, "source", ["id"], mixing.tempered_weights(df, "source", 0.5))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert "strategy=broadcast" in joins[0]  # the join that texts pass through


def test_near_duplicates_with_a_column_named_like_ours(spark):
    df = spark.createDataFrame([(1, "one two three four five six", "a"), (2, "one two three four five six", "b"), (3, "else", "c")], "id long, text string, gone string")
    assert {r.id for r in near_duplicates.drop_near_duplicates(df, "id", "text").collect()} == {1, 3}


def test_items_of_any_script_are_divided_into_passes(spark, monkeypatch):
    item = " ".join("слово" + chr(0x430 + i) for i in range(20))
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 15)
    items = spark.createDataFrame([("a", item), ("b", item[::-1])], "item string, text string")
    df = spark.createDataFrame([(1, "before " + item), (2, item[::-1] + " after"), (3, "clean")], "id long, text string")
    found = {r.row.id: r["items"] for r in decontamination.find_test_content(df, "text", items).collect()}
    assert found == {1: ["a"], 2: ["b"], 3: []}


def test_long_templates_need_a_larger_stride(spark):
    template = " ".join(f"term{i}" for i in range(90))
    df = spark.createDataFrame([(i, "x " * i + template + " y") for i in (0, 50, 99, 130)], "id long, text string")
    with pytest.raises(ValueError):
        licenses.match_templates(df, "text", [template])
    found = licenses.match_templates(df, "text", [template], stride=100)
    assert all(r.matches for r in found.collect())


@pytest.mark.parametrize("fan_bits", [10, 2])
def test_repeated_passages_in_many_buckets(spark, fan_bits):
    """Buckets of 2 KB, reached in one pass or in several, give the passages that a count of all windows gives."""
    r = random.Random(5)
    shared = [[f"s{r.randrange(500)}" for _ in range(r.choice([34, 35, 60]))] for _ in range(12)]
    texts = [" ".join(w for _ in range(4) for w in [*(f"w{r.randrange(5000)}" for _ in range(r.randrange(60))), *r.choice(shared)]) for _ in range(60)]
    texts += [texts[0], "", None, "short"]
    seen = Counter(tuple(w[a : a + 35]) for t in texts if t for w in [t.split()] for a in range(len(w) - 34))
    want = []
    for t in filter(None, texts):
        w = t.split()
        gone = {p for a in range(len(w) - 34) if seen[tuple(w[a : a + 35])] > 1 for p in range(a, a + 35)}
        if gone:
            want.append((len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    got = cut_repeats(spark.createDataFrame([(t,) for t in texts], "text string"), "text", bucket_bytes=2048, fan_bits=fan_bits)
    assert sorted((r.n_removed, r.kept_text) for r in got.collect()) == sorted(want)
