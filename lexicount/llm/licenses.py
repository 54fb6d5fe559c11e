"""Finding licence notices by an exact set-similarity join of text blocks with notice templates.

A block matches a template when it holds at least a given share of the
template's distinct words. Template words are ordered from rare to frequent
over the whole collection. A matching block must then hold one of a
template's first few words, so an index of those finds every match, and
length and position filters drop most other pairs before they are verified.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import FOLDED_WORD, named, stored
from lexicount.sources.tables import read_table

#: Phrases whose every exact occurrence is reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening sentences of common licence notices, found also when reworded a little, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this work is licensed under the gnu general public license version": "gpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under a creative commons attribution license": "creative-commons",
    "subject to the terms of the mozilla public license": "mpl",
    "dedicated to the public domain under the cc0 waiver": "public-domain",
}
#: The share of a notice's words that a reworded one must hold, and the words that must stand in it as they are, by label.
NOTICE_SHARE = 0.8
NAMES = {
    "apache": ["apache license"], "mit": ["mit license", "permission is hereby granted"], "gpl-notice": ["gnu general public license"], "bsd": ["source and binary forms"],
    "creative-commons": ["creative commons"], "mpl": ["mozilla public license"], "public-domain": ["cc0"],
}


def folded_word_array(text: Column) -> Column:
    """The words of a text: letters, digits and non-ASCII characters, A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(FOLDED_WORD), F.lit(0))


def match_templates(df: DataFrame, text: str, templates: list[str], threshold: float = 0.9, stride: int = 32) -> DataFrame:
    """Every pair of a text block and a template of which the block holds at least ``threshold`` of the distinct words.

    Blocks start at every ``stride``-th word and are ``2 * stride`` words
    long, so any run of up to ``stride`` words lies within one. Result:
    ``row`` (the other input columns), ``uid`` (a number for each input row),
    ``n_words``, and ``matches``, an array of structs ``start`` (first word of
    the block), ``words`` (the block), ``template`` and ``share``.

    Every input row comes back once. Null and empty texts have no words and no
    matches; repeated rows are found one by one. ``templates`` is a short list
    of up to ``stride`` words each, held in the plan; whole licence texts need
    a larger ``stride``.
    """
    if longest := [t for t in templates if len(t.split()) > stride]:
        raise ValueError(f"templates of more than {stride} words need a larger stride: {longest[0][:60]!r}")
    sets = {t: sorted(set(t.split())) for t in templates}
    need = {t: math.ceil(threshold * len(s) - 1e-9) for t, s in sets.items()}
    vocabulary = sorted({w for s in sets.values() for w in s})
    literal = lambda words: F.array(*[F.lit(w) for w in words])
    rest = [named(c) for c in df.columns if c != text]

    # A block can only match where its whole text holds enough words too; only those texts are kept.
    words = df.select(F.struct(*(rest or [F.lit(None).cast("string").alias("none")])).alias("row"), folded_word_array(F.coalesce(named(text), F.lit(""))).alias("words"))
    seen = words.select("row", F.size("words").cast("long").alias("n_words"), F.array_intersect("words", literal(vocabulary)).alias("seen"), "words")
    possible = F.greatest(F.lit(False), *[F.size(F.array_intersect("seen", literal(s))) >= need[t] for t, s in sets.items()])
    texts = stored(seen.select(F.monotonically_increasing_id().alias("uid"), "row", "n_words", "seen", F.when(possible, F.col("words")).alias("words")), "template-texts")

    documents = dict(texts.select(F.explode("seen").alias("word")).groupBy("word").count().collect())  # at most one row for each template word
    order = {t: sorted(s, key=lambda w: (documents.get(w, 0), w)) for t, s in sets.items()}
    index = df.sparkSession.createDataFrame(
        [(w, t, at, order[t][:at], order[t], need[t]) for t in sets for at, w in enumerate(order[t][: len(order[t]) - need[t] + 1])],
        "word string, template string, at int, earlier array<string>, tokens array<string>, need int",
    )
    prefixes = sorted({w for t in sets for w in order[t][: len(order[t]) - need[t] + 1]})

    begins = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride))
    blocks = (
        texts.where("words IS NOT NULL").where(F.arrays_overlap("words", literal(prefixes)))
        .select("uid", F.explode(F.transform(begins, lambda b: F.struct(b.alias("start"), F.slice("words", b + 1, 2 * stride).alias("words")))).alias("block"))
        .select("uid", "block", F.explode(F.array_intersect("block.words", literal(prefixes))).alias("word"))
    )
    overlap = F.size(F.array_intersect("block.words", "tokens"))
    pairs = (
        blocks.join(F.broadcast(index), "word")  # a row for each prefix word of each template
        .where(F.size("block.words") >= F.col("need"))  # length
        .where(F.size("tokens") - F.col("at") >= F.col("need"))  # position: enough template words are left from here on
        .where(~F.arrays_overlap("block.words", "earlier"))  # found at its first prefix word only
        .where(overlap >= F.col("need"))
        .select("uid", F.struct("block.start", "block.words", "template", (overlap / F.size("tokens")).alias("share")).alias("match"))
    )
    found = pairs.groupBy("uid").agg(F.collect_list("match").alias("matches"))  # as many as one text has blocks and templates
    return texts.select("uid", "row", "n_words").join(found, "uid", "left").withColumn("matches", F.coalesce("matches", F.array()))


def phrase_places(phrase: str, stride: int = 32) -> Column:
    """Word positions, from 0, at which the phrase stands word for word in the ``matches`` found for it."""
    words = phrase.split()
    exact = F.array(*[F.lit(w) for w in words])

    def places(match: Column) -> Column:
        within = F.filter(F.sequence(F.lit(0), F.lit(stride - 1)), lambda i: F.slice(match["words"], i + 1, len(words)) == exact)
        return F.transform(within, lambda i: (match["start"] + i).cast("long"))

    return F.flatten(F.transform(F.filter("matches", lambda m: m["template"] == phrase), places))


def is_notice(match: Column) -> Column:
    """Whether a match is of one of NOTICES and its block holds the licence's name."""
    block = F.concat(F.lit(" "), F.array_join(match["words"], " "), F.lit(" "))
    named_in = lambda label: F.greatest(F.lit(False), *[block.contains(f" {name} ") for name in NAMES[label]])
    return F.greatest(F.lit(False), *[(match["template"] == t) & named_in(label) for t, label in NOTICES.items()])


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = match_templates(documents, "text", [*PHRASES, *NOTICES], NOTICE_SHARE).withColumn("notices", F.filter("matches", is_notice))
    placed = found.select("row.doc_id", "n_words", "notices", *[phrase_places(p).alias(f"at{i}") for i, p in enumerate(PHRASES)])
    at = [f"at{i}" for i in range(len(PHRASES))]
    base = F.array_compact(F.array(*[F.when(F.size(a) > 0, F.lit(label)) for a, label in zip(at, PHRASES.values())]))
    notice = F.array_compact(F.array(*[F.when(F.exists("notices", lambda m: m["template"] == t), F.lit(label)) for t, label in NOTICES.items()]))
    share = F.when((F.size(base) > 0), F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda m: m["share"])), F.lit(0.0)))
    places = F.concat(*at)
    return placed.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"), F.array_join(F.array_sort(F.array_distinct(F.concat(base, notice))), ",").alias("labels"), share.alias("score"),
    )
