"""Token counts, token alignment and conversation repair on small made-up tables, against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexicount.llm import alignment, conversations, token_counts


@pytest.fixture(scope="module")
def definitions():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def pieces(definitions):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=definitions[1])


def made_up_texts(n, seed):
    """Random strings of letters, marks, spaces, rare characters and names of special tokens."""
    r = random.Random(seed)
    parts = ["a", "e", "th", "ing", " ", "  ", "\n", "\r\n", "\t", "▁", "é", "中文", "<s>", "<0x0A>", "<|endoftext|>", "1", "0", ".", ",", "\U0001f600", "́", "\x00", " the", "'s"]
    return [None, "", " ", "\n", "x" * 3000, *("".join(r.choice(parts) for _ in range(r.randrange(25))) for _ in range(n))]


def test_token_counts_equal_the_library(spark, definitions, pieces, monkeypatch):
    texts = made_up_texts(4000, 1)
    scores = token_counts.piece_scores(definitions[1])
    transducer = token_counts.CountingTransducer(scores)
    assert [transducer.count(t or "") for t in texts] == [len(pieces.encode(t or "")) for t in texts]
    monkeypatch.setattr(token_counts, "CHUNK", 3)  # parts are cut anywhere and composed again
    monkeypatch.setattr(token_counts, "KEPT", 50)
    assert [transducer.count(t or "") for t in texts[:500]] == [len(pieces.encode(t or "")) for t in texts[:500]]

    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts[:60])], "doc_id long, text string, n_tokens string")
    found = {r.row.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(df, "text", scores).collect()}
    assert found == {i: (len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(texts[:60])}
    assert token_counts.count_tokens(df.limit(0), "text", scores).count() == 0


def aligned_plainly(text, tokens):
    """Groups and overlapping pairs of one text from the tokens' places, found by comparing all tokens of a group."""
    sides = []
    for ids, spelled in tokens:
        at, places = 0, []
        for i in ids:
            places.append((at, at + len(spelled[i]), i))
            at = places[-1][1]
        sides.append(places)
    groups, links, low = [], [], 0
    for cut in sorted({e for _, e, _ in sides[0]} & {e for _, e, _ in sides[1]}):
        a, b = ([p for p in side if low <= p[0] and p[1] <= cut] for side in sides)
        groups.append("|".join(",".join(str(p[2]) for p in side) for side in (a, b)))
        links += [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        low = cut
    return groups, links


@pytest.mark.parametrize("held", [1_000_000, 5])
def test_alignment_equals_a_comparison_of_all_tokens(spark, definitions, pieces, held):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(definitions[0])
    plain.encode_special_tokens = True
    aligner = alignment.Aligner(*definitions)
    texts = [t for t in made_up_texts(60, 2) if t is None or len(t) < 1000] + ["Equal texts count each."] * 2
    found = {}
    for i, t in enumerate(texts):
        tokens = [(plain.encode(" " + (t or ""), add_special_tokens=False).ids, aligner.a.bytes), (pieces.encode(t or ""), aligner.b.bytes)]
        if not t or any(b"".join(spelled[x] for x in ids) != b" " + t.encode() for ids, spelled in tokens):
            tokens = [([], []), ([], [])]
        found[i] = (len(tokens[0][0]), len(tokens[1][0]), *aligned_plainly(t, tokens))
    texts_with = Counter(pair for *_, links in found.values() for pair in set(links))
    most = Counter()
    for (a, _), n in texts_with.items():
        most[a] = max(most[a], n)
    expected = {
        i: (n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", sum(texts_with[p] == most[p[0]] for p in links), sum(texts_with[p] for p in links))
        for i, (n_a, n_b, groups, links) in found.items()
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pairs", F.lit("x"))
    aligned = alignment.align_tokens(df, "text", *definitions).select("row.doc_id", *(c for c in alignment._ALIGNED.names)).cache()
    usual = alignment.usual_translations(aligned, "doc_id", alignment.translation_counts(aligned), held)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best or 0, r.count_sum or 0) for r in aligned.join(usual, "doc_id", "left").collect()}
    assert got == expected
    assert alignment.align_tokens(df.limit(0), "text", *definitions).count() == 0


COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def cheapest_by_trying_all(turns):
    """The least edits by cost, then ASCII order, of (role initial, truncated, must go) turns, keeping every way to reach each state."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    forced = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_insertions(ways):
        for _ in range(3):
            for state, (cost, edits) in list(ways.items()):
                new = (cost + COST["I"], edits + "I")
                ways[forced[state]] = min(ways.get(forced[state], new), new)
        return ways

    ways = with_insertions({"": (0, "")})
    for initial, truncated, gone in turns:
        new = {}
        for state, (cost, edits) in ways.items():
            options = [("D", state, 0)] + ([] if gone else [("R", forced[state], truncated)] + ([("K", after[state][initial], truncated)] if initial in after[state] else []))
            for edit, to, more in options:
                way = (cost + COST[edit] + more, edits + edit)
                new[to] = min(new.get(to, way), way)
        ways = with_insertions(new)
    return min(way for state, way in ways.items() if state in ("", "a"))


def test_repairs_are_the_cheapest_of_all():
    r = random.Random(4)
    for length in [*range(12)] * 60 + [300]:
        turns = [(r.choice("suuaa "), r.random() < 0.2, r.random() < 0.15) for _ in range(length)]
        codes = bytes(8 if gone else "sua ".index(i) + 4 * cut for i, cut, gone in turns)
        assert conversations.repair_edits(codes) == cheapest_by_trying_all(turns)[1]


def test_conversations_are_repaired_in_order(spark):
    # All turns are made up for this test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "Where?"), (2, 1, "user", "Where?"), (2, 4, "assistant", "Over there"),
        (3, None, "assistant", "It is late."), (3, 5, None, "So?"), (3, 6, "user", None),
        (4, 1, "system", "Alone."), (None, 0, "user", "Whose?"), (None, 1, "assistant", "Nobody's."),
    ]
    df = spark.createDataFrame(rows, "conv long, turn long, role string, text string").withColumn("audit", F.lit("x"))
    keys = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv long")
    found = {r.conv: r for r in conversations.repair_report(df, keys, "conv", "turn", "role", "text").collect()}
    of = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert [found[i].audit for i in (1, 2, 3, 4, 5, None)] == ["KKK", "KDK", "RRD", "D", "", "KK"]
    assert found[1].repaired_sha256 == of("system:Be brief.", "user:Hello.", "assistant:Hi!") and found[1].cost == 0
    assert (found[2].gaps, found[2].duplicate, found[2].truncated, found[2].illegal, found[2].cost) == (2, 1, 1, 1, 4)
    assert found[2].repaired_sha256 == of("user:Where?", "assistant:Over there")
    assert (found[3].gaps, found[3].blank, found[3].illegal) == (0, 1, 2)
    assert found[4].repaired_sha256 == found[5].repaired_sha256 == of("") and found[5].cost == 0
    assert conversations.repair_report(df.limit(0), keys.limit(0), "conv", "turn", "role", "text").count() == 0
    plans = conversations.plan_repairs(df, "conv", "turn", "role", "text")
    turns = conversations.repair_turns(df, plans, "conv", "turn", "role", "text").where("conversation = 1").collect()
    assert [(t.edit, t.turn, t.role, t.text) for t in turns] == [("K", *r[1:]) for r in rows[:3]]
