"""Extracting the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block has a vector of
its tag path (tags, class and id words) and of its hashed words. A small
bidirectional LSTM reads the whole sequence and says of every block whether it
belongs to the article, so that a block's surroundings count as well.

The network is trained on page layouts put together at random, in which every
block's role is known, with sentences from a bounded sample of real pages.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lexicount.llm.common import annotate
from lexicount.sources.tables import read_table

#: Real pages whose words the training layouts are filled with, layouts made, and passes over them.
SAMPLE_PAGES, LAYOUTS, PASSES = 200, 2500, 8
PATH_SLOTS, WORD_SLOTS, OTHER, HIDDEN = 224, 32, 4, 16
WIDTH = PATH_SLOTS + WORD_SLOTS + OTHER

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: What follows a tag that never ends, or one with an open quote: tags end at the next mark, whatever it is.
_TAG_NAME = re.compile("/?[a-zA-Z]")
_BROKEN = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>|[^<]+|<", re.S)
_UNSEEN = frozenset("script style noscript template textarea title iframe select annotation annotation-xml".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(
    "math mi mn mo ms mtext mrow mfrac msqrt mroot msup msub msubsup munder mover munderover mstyle mspace semantics svg g text tspan path object param".split())
#: Tags that end an open one of their own kind.
_ALONE = {"li": "li", "p": "p", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """Tag path and text of every visible text block of a page, in order.

    A block ends where a block-level tag starts or ends. Character references
    are decoded and white space is one space. Missing end tags are supplied.
    """
    blocks, stack, text, inline = [], [], [], []
    path: tuple[str, ...] = ()
    opened: Counter[str] = Counter()

    def close() -> None:
        line = " ".join(unescape("".join(text)).split())
        if line:
            blocks.append((path + tuple(dict.fromkeys(inline)), line))
        text.clear()
        inline.clear()

    at, token = 0, _TOKEN
    while m := token.match(html, at):
        if token is _TOKEN and m[0] == "<" and _TAG_NAME.match(html, at + 1):
            token = _BROKEN
            continue
        at = m.end()
        end, tag, attributes = m.groups()
        if tag is None:
            if not m[0].startswith(("<!", "<?")):
                text.append(m[0])
            continue
        tag = tag.lower()
        if not end and tag in _UNSEEN:
            if not attributes.endswith("/"):
                found = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = found.end() if found else len(html)
            continue
        if tag in _INLINE:
            text.append(" " if tag == "br" else "")
            if not end and tag != "br":
                inline += [tag, *_named_parts(attributes)]
            continue
        close()
        if end:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in _VOID:
            ended = _ALONE.get(tag, "p").split()
            if stack and stack[-1][0] in ended:
                opened[stack.pop()[0]] -= 1
            outer = stack[-1][1] if stack else ()
            new = dict.fromkeys(part for part in (tag, *_named_parts(attributes)) if part not in outer and part not in ("html", "body"))
            stack.append((tag, (*outer, *new) if new else outer))
            opened[tag] += 1
        path = stack[-1][1] if stack else ()
    close()
    return blocks


def _named_parts(attributes: str) -> list[str]:
    """The words of class, id and role values, each marked with a dot."""
    return ["." + w for m in _NAMES.finditer(attributes) for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", m[1] or m[2] or m[3] or "").lower())] if attributes else []


class _Slots(dict):
    """The slot of each part of a path or each word, remembered up to a bound."""

    def __init__(self, first: int, slots: int):
        super().__init__()
        self.first, self.slots = first, slots

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        slot = self[word] = self.first + zlib.crc32(word.encode()) % self.slots
        return slot


_PATH, _WORD = _Slots(0, PATH_SLOTS), _Slots(PATH_SLOTS, WORD_SLOTS)


def block_vectors(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """A row for each block: its tag path, its words, their number and how it ends.

    Words are counted by slot, and the counts scaled to length 1.
    """
    x = np.zeros((len(blocks), WIDTH), np.float32)
    for row, (path, text) in zip(x, blocks):
        words = text.lower().split(" ")
        counts = np.bincount(np.fromiter(map(_WORD.__getitem__, words), np.int64, len(words)), minlength=PATH_SLOTS + WORD_SLOTS)[PATH_SLOTS:]
        row[list(map(_PATH.__getitem__, path))] = 1
        row[PATH_SLOTS:-OTHER] = counts / np.sqrt(counts @ counts)
        row[-OTHER:] = np.log1p(len(words)) / 4, text[-1] in ".!?…:\"”", len(words) < 4, 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BlockLabeller:
    """A bidirectional LSTM with one logistic output for each block."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        make = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {f"{k}{d}": make(n, 4 * HIDDEN) for d in "fb" for k, n in (("x", WIDTH), ("h", HIDDEN))} | {"out": make(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction over time-first input, and what the way back needs."""
        gates_in = (x.reshape(-1, WIDTH) @ self.p["x" + d]).reshape(*x.shape[:2], -1)
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            z = gates_in[t] + h @ self.p["h" + d]
            s, g, m = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
            i, f, o = s[:, :HIDDEN], s[:, HIDDEN : 2 * HIDDEN], s[:, 2 * HIDDEN :]
            new = f * c + i * g
            squeezed = np.tanh(new)
            steps.append((t, h, c, i, f, o, g, squeezed, m))
            c, h = m * new + (1 - m) * c, m * o * squeezed + (1 - m) * h
            states[t] = h
        return states, steps

    def _learn(self, x: np.ndarray, steps: list, d: str, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights from those of its hidden states."""
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        dz_all, grad = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(self.p["h" + d])
        for t, h, c, i, f, o, g, squeezed, m in reversed(steps):
            dh = dh + error[t]
            dnew = m * (dc + dh * o * (1 - squeezed**2))
            dz = np.concatenate((dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * squeezed * o * (1 - o), dnew * i * (1 - g**2)), axis=1)
            dz_all[t] = dz
            grad += h.T @ dz
            dh, dc = dz @ self.p["h" + d].T + (1 - m) * dh, dnew * f + (1 - m) * dc
        return {"x" + d: x.reshape(-1, WIDTH).T @ dz_all.reshape(-1, 4 * HIDDEN), "h" + d: grad}

    @staticmethod
    def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x, mask = np.zeros((max(map(len, pages)), len(pages), WIDTH), np.float32), np.zeros((max(map(len, pages)), len(pages)), np.float32)
        for i, page in enumerate(pages):
            x[: len(page), i], mask[: len(page), i] = page, 1
        return x, mask

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int, seed: int = 7) -> BlockLabeller:
        """Train on labelled pages with Adam."""
        r, size, step = random.Random(seed), 32, 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for done in range(passes):
            rate = 0.01 * (1 - done / passes)
            order = sorted(range(len(pages)), key=lambda i: len(pages[i]) + 8 * r.random())
            batches = [order[a : a + size] for a in range(0, len(order), size)]
            r.shuffle(batches)
            for batch in batches:
                x, mask = self._stack([pages[i] for i in batch])
                y = np.zeros_like(mask)
                for i, page in enumerate(batch):
                    y[: len(labels[page]), i] = labels[page]
                (hf, sf), (hb, sb) = self._read(x, mask, "f"), self._read(x, mask, "b")
                h = np.concatenate((hf, hb), axis=2)
                error = ((_sigmoid(h @ self.p["out"] + self.p["bias"])[..., 0] - y) * mask / mask.sum())[..., None]
                back = error @ self.p["out"].T
                grads = self._learn(x, sf, "f", back[..., :HIDDEN]) | self._learn(x, sb, "b", back[..., HIDDEN:])
                grads |= {"out": h.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, 1), "bias": error.sum().reshape(1)}
                step += 1
                for k, g in grads.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.p[k] = (self.p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, whether each block belongs to the main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if len(pages[i])]
        while order:
            size = max(1, min(256, 20_000 // len(pages[order[-1]])))
            batch, order = order[-size:], order[:-size]
            x, mask = self._stack([pages[i] for i in batch])
            h = np.concatenate((self._read(x, mask, "f")[0], self._read(x, mask, "b")[0]), axis=2)
            main = (h @ self.p["out"] + self.p["bias"])[..., 0] > 0
            for i, page in enumerate(batch):
                out[page] = main[: len(pages[page]), i]
        return out


#: Parts of a page beside the article: containers, the tags of their blocks, blocks at most, words in a block at most, and wordings.
_ASIDE = {
    "menu": ("nav|div.nav|div.menu|ul.menu|div.navbar|nav.main.nav|div.breadcrumb|div.topbar|nav.toc", "ul li a|li a|a|ul li", 12, 3, "home|about us|contact|log in|news|search"),
    "header": ("header|div.header|div.site.header|div.masthead|header.page.header|div.logo|div.banner", "div|p|h1|h2|a|span", 3, 8, "skip to content|welcome"),
    "notice": ("div.cookie|div.notice|div.cookie.notice|div.alert|div.gdpr|div.consent|div.banner|section.notice|div.popup|div.modal|div.paywall|div.disclaimer", "|p|p a|button", 2, 25, "we use cookies|accept|this site uses cookies"),
    "advert": ("div.ad|div.ads|div.advert|aside.ad|div.sponsored|div.promo|div.ad.banner|section.advertisement|div.adsbygoogle|p.ad", "|p|a|span", 2, 20, "advertisement|sponsored|buy now"),
    "form": ("form|div.newsletter|form.search|form.login|div.subscribe|div.signup|section.newsletter form", "|p|label|button|div|fieldset legend", 3, 12, "subscribe to our newsletter|your email|sign up|send"),
    "sidebar": ("aside|div.sidebar|aside.sidebar|div.widget|div.related|section.related|div.side|div.trending|aside.related|div.recommended|div.share|div.social|div.tags|div.author.bio", "h3|p|ul li a|li|div|h4|", 8, 25, "related articles|most read|share this|follow us"),
    "comments": ("section.comments|div.comments|div.comment|ol.commentlist|div.respond|section.discussion|ul.comment.list|div.disqus|div.replies|section.reader.comments", "p|div p|li p|li|h3|div.comment p|article.comment p|div|div.comment.body p", 12, 60, "comments|reply|posted by"),
    "footer": ("footer|div.footer|footer.site.footer|div.copyright|div.bottom|div.legal|div.colophon", "|p|ul li a|div|small", 6, 25, "© all rights reserved|terms|privacy policy|imprint"),
}
_ARTICLE = "article|main|main article|div.content|div.main|div.post|div.entry.content|section.article|div.article.body|article.post|div.page.content|div.story|div.container main|div.text|"
_PARTS = ("p",) * 14 + ("h2", "h3", "ul li", "ol li", "blockquote p", "blockquote", "pre", "table tr td", "div", "p b", "p a", "p em", "figure figcaption", "section p", "dl dd")


def _split_path(spec: str) -> list[str]:
    return [p for element in spec.split() for tag, *names in [element.split(".")] for p in (tag, *["." + n for n in names])]


def made_up_page(sentences: list[list[str]], r: random.Random) -> tuple[list[tuple[tuple[str, ...], str]], list[int]]:
    """The blocks of a random page layout, and for each whether it belongs to the article."""
    blocks, labels = [], []

    def words(most: int) -> str:
        size, out = r.randint(1, most), []
        while len(out) < size:
            out += r.choice(sentences)
        return " ".join(out[:size])

    def add(path: list[str], text: str, label: int) -> None:
        blocks.append((tuple(p for p in path if p[0] != "." or r.random() > 0.05), text))
        labels.append(label)

    def aside(kind: str, inside: list[str]) -> None:
        containers, parts, most, length, sayings = _ASIDE[kind]
        container, part = _split_path(r.choice(containers.split("|"))), _split_path(r.choice(parts.split("|")))
        for _ in range(r.randint(1, most)):
            add(inside + container + part, r.choice(sayings.split("|")) if r.random() < 0.3 else words(length), 0)

    outer = _split_path(r.choice(["", "", "", "div.wrapper", "div.page", "div.container div.row"]))
    for kind, chance in (("notice", 0.25), ("header", 0.5), ("menu", 0.85), ("advert", 0.5), ("form", 0.15), ("sidebar", 0.2)):
        if r.random() < chance:
            aside(kind, outer)
    if r.random() > 0.02:
        main = outer + _split_path(r.choice(_ARTICLE.split("|") if r.random() < 0.6 else ["article"]))
        if r.random() < 0.85:
            add(main + (["header"] if r.random() < 0.1 else []) + ["h1"], words(15), 1)
        for _ in range(r.choice((1, 3, 6, 12, 25))):
            add(main + r.choice(_PARTS).split(), words(r.choice((2, 12, 60, 150))), 1)
            if r.random() < 0.06:
                aside(r.choice(("advert", "form", "sidebar", "notice")), main)
        if r.random() < 0.2:
            aside("comments", main)
    for kind, chance in (("comments", 0.3), ("sidebar", 0.4), ("advert", 0.3), ("form", 0.2), ("menu", 0.15), ("footer", 0.85), ("notice", 0.1)):
        if r.random() < chance:
            aside(kind, outer)
    return blocks, labels


def train_labeller(sample: Iterable[str], seed: int = 7) -> BlockLabeller:
    """A labeller trained on made-up layouts that use the sentences of the ``sample`` pages."""
    r = random.Random(seed)
    sentences = [text.split() for html in sample for _, text in page_blocks(html or "")] or [["text"]]
    made = [made_up_page(sentences, r) for _ in range(LAYOUTS)]
    made = [(b, y) for b, y in made if b]
    return BlockLabeller(seed).fit([block_vectors(b) for b, _ in made], [np.array(y, np.float32) for _, y in made], PASSES, seed)


def extract_text(df: DataFrame, html: str, labeller: BlockLabeller) -> DataFrame:
    """``row`` (the other columns) and ``text``, the main text of every page, one block a line.

    Null and empty pages, and pages without an article, have an empty text.
    Equal pages get equal texts.
    """
    shared = df.sparkSession.sparkContext.broadcast(labeller)

    def extract(pages: pa.Array) -> list[pa.Array]:
        out = []
        for at in range(0, len(pages), 512):
            blocks = [page_blocks(p or "") for p in pages.slice(at, 512).to_pylist()]
            out += ["\n".join(text for (_, text), main in zip(b, keep) if main) for b, keep in zip(blocks, shared.value.label([block_vectors(b) for b in blocks]))]
        return [pa.array(out, pa.string())]

    return annotate(df, [html], extract, StructType([StructField("text", StringType())]), keep=[c for c in df.columns if c != html])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)  # ids alone go through the driver's sort
    sample = pages.join(F.broadcast(chosen), "page_id").where(F.length("html") < 100_000)
    labeller = train_labeller([r.html for r in sample.orderBy("page_id").select("html").collect()])
    return extract_text(pages, "html", labeller).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
