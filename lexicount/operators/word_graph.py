"""Ranking words by their place in a graph of neighbouring words.

A word's score flows to the words it stands beside, in proportion to how
often it does, and every word gets a small share of its own. The scores are
the fixed point of that flow. As links have no direction, the flow can be
sped up by looking back one step, which needs a third of the usual passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.text import token_array
from lexicount.sources.scratch import stored

#: Share of a score that flows on, and the largest relative change of any score at which the passes end.
FLOW, SETTLED = 0.85, 1e-6
#: How far each pass goes beyond the one before the last: the best step for links without direction.
STRIDE = 2 / (1 + (1 - FLOW**2) ** 0.5)
#: Links of a text that one task ranks; longer texts are ranked by passes over the cluster.
LINKS_IN_TASK = 500_000


def neighbour_links(pieces: DataFrame, column: str, by: str) -> DataFrame:
    """``by, word, other, weight``: how often two different words stand side by side in a text piece, in either order."""
    words = pieces.select(by, token_array(column).alias("t")).where(F.size("t") > 1)
    sides = F.arrays_zip(F.slice("t", F.lit(1), F.size("t") - 1).alias("a"), F.slice("t", F.lit(2), F.size("t") - 1).alias("b"))
    pairs = words.select(by, F.inline(sides).alias("a", "b")).where("a != b")
    return pairs.groupBy(by, F.least("a", "b").alias("word"), F.greatest("a", "b").alias("other")).agg(F.count(F.lit(1)).alias("weight"))


def _rank_in_task(links: DataFrame, by: str) -> DataFrame:
    def rank(table: pa.Table) -> pa.Table:
        ends = pa.chunked_array(table.column("word").chunks + table.column("other").chunks).combine_chunks().dictionary_encode()
        a, b = np.split(ends.indices.to_numpy(), 2)
        weight, n = table.column("weight").to_numpy().astype(np.float64), len(ends.dictionary)
        degree = np.bincount(a, weight, n) + np.bincount(b, weight, n)
        before = score = degree / degree.sum()
        change = 1.0
        while change > SETTLED:
            share = score / degree
            inflow = np.bincount(a, weight * share[b], n) + np.bincount(b, weight * share[a], n)
            before, score = score, before + STRIDE * ((1 - FLOW) / n + FLOW * inflow - before)
            change = np.max(np.abs(score - before) / np.abs(score))
        return pa.table({by: pa.repeat(table.column(by)[0], n), "word": ends.dictionary, "score": score})

    key = links.select(by).schema[0].dataType.simpleString()
    return links.groupBy(by).applyInArrow(rank, f"`{by}` {key}, word string, score double")


def _rank_by_passes(links: DataFrame, by: str) -> DataFrame:
    turned = links.select(by, F.col("other").alias("word"), F.col("word").alias("other"), "weight")
    both = stored(links.unionByName(turned), "word-links")
    degrees = both.groupBy(by, "word").agg(F.sum("weight").alias("degree"))
    texts = degrees.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.sum("degree").alias("whole"))
    start = F.col("degree") / F.col("whole")
    scores = stored(degrees.join(texts, by).select(by, "word", "degree", "n", start.alias("before"), start.alias("score")), "word-scores")
    change = 1.0
    while change > SETTLED:
        shares = scores.select(by, F.col("word").alias("other"), (F.col("score") / F.col("degree")).alias("share"))
        inflow = both.join(shares, [by, "other"]).groupBy(by, "word").agg(F.sum(F.col("weight") * F.col("share")).alias("inflow"))
        score = F.col("before") + STRIDE * ((1 - FLOW) / F.col("n") + FLOW * F.col("inflow") - F.col("before"))
        scores = stored(scores.join(inflow, [by, "word"]).select(by, "word", "degree", "n", F.col("score").alias("before"), score.alias("score")), "word-scores")
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.abs("score"))).first()[0]
    return scores.select(by, "word", "score")


def rank_words(links: DataFrame, by: str, links_in_task: int = LINKS_IN_TASK) -> DataFrame:
    """``by, word, score`` of every linked word; the scores of each ``by`` sum to 1.

    ``links`` comes from ``neighbour_links``. A text of up to ``links_in_task``
    different links is ranked within one task. The links of longer ones stay
    spread over the cluster, which takes about 25 passes over them.
    """
    links = stored(links, "neighbour-links")
    long = links.groupBy(by).agg(F.count(F.lit(1)).alias("links")).where(F.col("links") > links_in_task).select(by)
    if long.isEmpty():
        return _rank_in_task(links, by)
    short = _rank_in_task(links.join(long, by, "left_anti"), by)
    return short.unionByName(_rank_by_passes(links.join(long, by, "left_semi"), by))
