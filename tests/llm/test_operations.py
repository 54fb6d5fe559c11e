"""Each operation on small made-up tables, odd rows included, against a plain Python version."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicount.llm import decontamination, licenses, mixing, near_duplicates, pages, quality, repeats, sharding, tokens, toxicity
from lexicount.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def space_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def made_up_texts(seed=5):
    """Random word sequences with copies, near copies, shared passages, long, short, empty and null texts."""
    r = random.Random(seed)
    words = lambda n: [r.choice(["sea", "Tree", "é", "x1", "stone,", "sky", "wind"]) + str(r.randrange(60)) for _ in range(n)]
    shared, long = words(50), words(900)
    texts = [" ".join(words(r.choice((3, 34, 35, 60, 200)))) for _ in range(40)]
    texts += [" ".join(words(r.randrange(30)) + shared + words(r.randrange(30))) for _ in range(6)]
    texts += [" ".join(long)] * 3 + [" ".join(long[:400] + ["new"] + long[400:])] + [texts[0]] * 2
    texts += ["a b " * 60, "one\n\none\t two three", "same line here\n" * 4, "", "  \n", None, None, "word"]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "big", "big", "small"][i % 4], f"n{i}") for i, t in enumerate(made_up_texts())]
    # Extra columns carry names that the operations use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, Row string").withColumn("shard", F.lit("x")).withColumn("copy", F.lit("y")).withColumn("uid", F.lit("z"))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_passages_are_cut_like_a_count_of_all_windows(documents):
    texts = {r.doc_id: space_words(r.text) for r in documents.collect()}
    seen = Counter(tuple(w[a : a + 35]) for w in texts.values() for a in range(len(w) - 34))
    expected = {}
    for i, w in texts.items():
        gone = {p for a in range(len(w) - 34) if seen[tuple(w[a : a + 35])] > 1 for p in range(a, a + 35)}
        if gone:
            expected[i] = (len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    cut = repeats.cut_repeats(documents, "text").join(documents.select("doc_id", repeats.row_id(documents).alias("uid")), "uid")
    assert {r.doc_id: (r.n_removed, r.kept_text) for r in cut.collect()} == expected


def test_near_duplicates_equal_an_exact_comparison_of_all_pairs(documents):
    sets = {}
    for r in documents.collect():
        w = space_words((r.text or "").translate(LOWER))
        sets[r.doc_id] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
        if all(first[first[i]] == first[i] for i in first):
            break
    found = by_id(near_duplicates.near_duplicates(documents, "doc_id", "text"))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), first[i]) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(documents, "doc_id", "text")
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(first.values())


def test_blocks_of_a_large_cluster_find_the_same_links(documents, monkeypatch):
    whole = by_id(near_duplicates.near_duplicates(documents, "doc_id", "text"))
    for limit, value in (("BLOCK", 1), ("BLOCK_SHINGLES", 500)):
        with monkeypatch.context() as m:
            m.setattr(near_duplicates, limit, value)
            assert by_id(near_duplicates.near_duplicates(documents, "doc_id", "text")) == whole


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 200), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 200: 100}


def test_benchmark_passages_are_found_and_removed(spark, documents):
    texts = made_up_texts()
    items = spark.createDataFrame([("a", texts[5]), ("b", texts[41]), ("c", "word"), ("d", None), ("c", "word"), ("e", "")], "item string, text string")
    windows = {}
    for r in items.collect():
        w = folded_words(r.text)
        for a in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[a : a + min(13, len(w))]), set()).add(r.item)
    found = {r.row.doc_id: r for r in decontamination.find_test_content(documents, "text", items).collect()}
    clean = by_id(decontamination.decontaminate(documents, "text", items))
    for r in documents.collect():
        w, hit, of = folded_words(r.text), set(), set()
        for size in {len(k) for k in windows}:
            for a in range(len(w) - size + 1):
                if tuple(w[a : a + size]) in windows:
                    hit.update(range(a, a + size))
                    of |= windows[tuple(w[a : a + size])]
        got = found[r.doc_id]
        assert ({p for s in got.spans for p in range(s.start, s.end)}, got["items"], got.n_words) == (hit, sorted(of), len(w))
        assert (r.doc_id in clean) == (not hit or 20 * len(hit) < len(w))
        if r.doc_id in clean:
            assert clean[r.doc_id] == r if not hit else folded_words(clean[r.doc_id].text) == [x for p, x in enumerate(w) if p not in hit]


def test_items_beyond_one_automaton_take_more_passes(spark, documents, monkeypatch):
    items = spark.createDataFrame([(str(i), t) for i, t in enumerate(made_up_texts()[38:46])], "item string, text string")
    rows = lambda: sorted((r.row.doc_id, r.spans, r["items"]) for r in decontamination.find_test_content(documents, "text", items).collect())
    once = rows()
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 200)
    assert rows() == once


def test_licence_phrases_and_reworded_notices(spark):
    filler = "word " * 31
    texts = ["Licensed under CC-BY 4.0", filler + "cc by", "All rights\nreserved. ALL RIGHTS RESERVED", "rights all reserved", "GNU General Public License", None, "", "cc  by cc by", "Released now under the MIT license", "released under the X license", "licensed under the X license version 2.0"]
    found = licenses.match_templates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text", [*licenses.PHRASES, *licenses.NOTICES])
    places = {p: {r[0]: sorted(r[1]) for r in found.select("row.doc_id", licenses.phrase_places(p)).collect()} for p in licenses.PHRASES}
    for i, text in enumerate(texts):
        w = folded_words(text)
        for phrase in licenses.PHRASES:
            q = phrase.split()
            assert places[phrase][i] == [a for a in range(len(w)) if w[a : a + len(q)] == q]
    assert [m.template for m in by_id(found.select("row.doc_id", "matches"))[8].matches] == ["released under the mit license"]
    assert not any(by_id(found.select("row.doc_id", "matches"))[i].matches for i in (9, 10))  # without its name it is no notice


def test_usual_wordings_of_licence_notices(spark, scratch):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"
    texts = ["Licensed under the MIT License", "Distributed under the MIT License.", header, "Released under the X License", "licensed under the X license version 2.0", "Released under the Apache License, Version 2.0"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    found = by_id(licenses.document_licenses(spark, scratch))
    assert [found[i].labels for i in range(6)] == ["mit", "mit", "gpl,gpl-notice", "", "", "apache"]


def test_quality_counts_and_lines_common_on_a_host(spark):
    body = lambda i: " ".join(chr(97 + i) + chr(97 + j // 20) + chr(97 + j % 20) for j in range(60))  # digits don't tell lines apart
    common = " ".join(f"menu{j}" for j in range(70))
    rows = [(i, "host", f"{body(i)}\n{common}") for i in range(5)] + [(5, "host", body(5)), (6, None, None), (7, "other", f"{body(7)}\n{common}"), (8, "host", "a b c " * 30)]
    found = {r.row.doc_id: r for r in quality.check_quality(spark.createDataFrame(rows, "doc_id long, source string, text string"), "text", "source", most_documents=4).collect()}
    assert [found[i].n_lost for i in range(9)] == [70] * 5 + [0] * 4
    assert [found[i].kept for i in range(9)] == [False] * 5 + [True, False, True, False]
    copies = spark.createDataFrame([(i, "host", f"{body(0)}\n{common}") for i in range(9)], "doc_id long, source string, text string")
    assert all(r.kept for r in quality.check_quality(copies, "text", "source", most_documents=4).collect())  # copies count once
    for text in filter(None, made_up_texts()):
        w, lines = space_words(text), [x for x in text.split("\n") if space_words(x)]
        triples = Counter(tuple(w[a : a + 3]) for a in range(len(w) - 2))
        inside = {p for a in range(len(w) - 2) if triples[tuple(w[a : a + 3])] > 1 for p in (a, a + 1, a + 2)}
        assert quality.text_counts(text.encode())[0] == [len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)]


@pytest.mark.parametrize("piece_size", [sharding.PIECE_SIZE, 300])
def test_shards_are_even_and_slots_have_no_gaps(spark, documents, monkeypatch, piece_size):
    monkeypatch.setattr(sharding, "PIECE_SIZE", piece_size)
    skewed = documents.unionByName(documents.withColumn("doc_id", F.lit(3).cast("long")).withColumn("Row", F.concat("Row", F.lit("b")))).unionByName(documents.withColumn("doc_id", F.lit(None).cast("long")))
    rows = sharding.shard_by_size(skewed, "doc_id", sharding.text_size(), 5).collect()
    assert len(rows) == skewed.count()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 8
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len((r.text or "").encode()) + 8 for r in rows)


def test_mixing_reaches_the_target_shares(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 10 < 3, None).otherwise("usual").alias("source"))
    weights = spark.createDataFrame([("rare", 3.0), (None, 1.0), ("usual", 1.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, "source", ["doc_id"], weights, seed=1)
    shares = dict(mixed.groupBy("source").count().collect())
    assert sum(shares.values()) == pytest.approx(30_000, rel=0.03) and shares["rare"] == pytest.approx(18_000, rel=0.03) and shares[None] == pytest.approx(6_000, rel=0.05)
    copies = Counter(r["count"] for r in mixed.where("source = 'rare'").groupBy("doc_id").count().collect())
    assert copies[6] / 3000 == pytest.approx(np.exp(-6) * 6**6 / 720, rel=0.15)  # Poisson with mean 6


def test_token_files_round_trip(spark, documents, scratch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(["  two  spaces ", "it's we'll", "é, ñ.\nNew", "x² 1,5% <|x|>", " 　a", "don't.'"])], "doc_id long, text string")
    table = documents.select("doc_id", "text").union(more)
    tokens.write_token_files(table, "doc_id", "text", definition, scratch + "/ids")
    found, start = by_id(tokens.read_token_index(spark, scratch + "/ids"), "key"), 0
    for r in sorted(table.collect()):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(found[r.doc_id]) == (r.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_added_tokens_in_a_text_have_their_own_ids():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    encoder, tokenizer = tokens.WordEncoder(definition), Tokenizer.from_str(definition)
    for text in ("end of one <|endoftext|> start of two", "one<|endoftext|>two  three", "<|endoftext|>", "<|endoftext|"):
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids and (50256 in ids) == ("<|endoftext|>" in text)


def test_toxicity_of_held_out_texts(spark):
    r = random.Random(3)
    plain = lambda n: [f"{a}{b}" for a, b in zip(r.choices("bcdfgh", k=n), r.choices(["ala", "omo", "uru", "eni"], k=n))]
    # Invented insults stand for toxic terms.
    insult = lambda: r.choice(["grumblewort", "snotterling", "bogbrained"])
    text = lambda toxic: " ".join(plain(20) + ([insult(), insult()] if toxic else []) + plain(20))
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 0), ("", 0), ("x", None)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    toxic, clean = model.scores([text(True).encode() for _ in range(50)]), model.scores([text(False).encode() for _ in range(50)] + [b""])
    assert toxic.min() > 0.5 > clean.max()
    assert model.lexicon.near("snoterling") == "snotterling" and model.lexicon.near("snterling") is None
    assert model.scores([b"bala omo grumblewart and snotterlimg " + " ".join(plain(9)).encode()])[0] > clean.max()  # misspelled


def test_misspelled_terms_of_any_kind(spark):
    # Invented insults stand for toxic terms.
    lexicon = toxicity.Lexicon({"grub": (20, 0), "bogbrained": (20, 0)}, {}, 40, 400, frozenset({"grab"}))
    for word, term in (("gurb", "grub"), ("gruub", "grub"), ("bogbrianed", "bogbrained"), ("b0gbrained", "bogbrained")):
        assert lexicon.match(word) == ("misspelled", term)
    assert lexicon.match("grab") is lexicon.match("burg") is None
    assert lexicon.features(b"you gr*b, really")[1] > 0 == lexicon.features(b"to grab/hold it")[1]
    clean = "some words of a quiet day by the sea "
    rows = [(clean * 3 + ("grub bogbrained" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    scores = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int")).scores([(clean * 3 + "gurb bogbr4ined").encode(), (clean * 3).encode()])
    assert scores[0] > 0.5 > scores[1]


def test_a_term_is_quoted_only_if_all_its_places_are():
    # An invented insult stands for a toxic term.
    lexicon, quote, pause = toxicity.Lexicon({"bogbrained": (20, 0)}, {}, 40, 400), b'he said "bogbrained" once ', b"and then " * 10
    quoted = lambda text: lexicon.features(text)[5]
    assert quoted(quote + pause + quote) > 0 == quoted(quote + pause + b"you are bogbrained") == quoted(b"you are bogbrained " + pause + quote)


def test_learning_without_labels(spark):
    model = toxicity.learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert model.scores([b"text", b""]).max() < 0.01


def test_article_text_of_a_page(spark, sf001):
    html = """<html><head><title>No</title></head><body><nav><ul><li><a href="/">Home</a></ul></nav><article><h1>A  title &amp; more</h1>
    <p>First <b>bold</b> sentence of it.<p>Second one,<br>longer.</article><section class="comments"><p>I do not agree at all with it.</p></section><footer>&copy; us</footer></body>"""
    sample = [r.html for r in spark.read.parquet(sf001 + "/pages.parquet").select("html").limit(50).collect()]
    rows = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<script>x"), (5, "<")], "page_id long, html string")
    found = {r.row.page_id: r.text for r in pages.extract_text(rows, "html", pages.train_labeller(sample)).collect()}
    assert found[1] == "A title & more\nFirst bold sentence of it.\nSecond one, longer."
    assert found[2] == found[3] == found[4] == ""


def test_labeller_on_layouts_it_has_not_seen():
    sentences, r = [["some", "words", "of", "text"]], random.Random(11)
    made = [pages.made_up_page(sentences, r) for _ in range(200)]
    made = [(b, y) for b, y in made if b]
    labelled = pages.train_labeller(["<p>some words of text"]).label([pages.block_vectors(b) for b, _ in made])
    right = np.concatenate([np.array(y, bool) == found for found, (_, y) in zip(labelled, made)])
    assert right.mean() > 0.97


def test_empty_tables(spark, documents, scratch):
    none, items = documents.limit(0), spark.createDataFrame([], "item string, text string")
    assert repeats.cut_repeats(none, "text").count() == 0
    assert near_duplicates.near_duplicates(none, "doc_id", "text").count() == 0
    assert decontamination.decontaminate(none, "text", items).count() == 0
    assert quality.check_quality(none, "text", "source").count() == 0
    assert sharding.shard_by_size(none, "doc_id", sharding.text_size(), 3).count() == 0
    assert mixing.mix_sources(none, "source", ["doc_id"], mixing.tempered_weights(none, "source", 0.5)).count() == 0
    assert licenses.match_templates(none, "text", [*licenses.PHRASES]).count() == 0
