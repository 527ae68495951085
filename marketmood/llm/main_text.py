"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read as the sequence of its text blocks.  Each block is described by the tags, classes
and ids around it and by how its text looks.  The field is trained on labelled pages and labels
all blocks of a page together, by Viterbi search, so a short heading between two paragraphs is
kept and a long comment under the article is not.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.session import ship_with_tasks

ship_with_tasks(__name__)

#: Labelled pages that the field is trained on at most.
TRAINING_PAGES = 1_500
BUCKETS = 1 << 14

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title svg iframe object".split())
#: A start tag ends these open elements when nothing in between holds them.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = set("table ul ol dl select body article section main aside nav header footer form div td th li".split())
NOT_IN_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
               "pre section table ul".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """Text between two block borders, with what stands around it."""

    path: tuple[str, ...]
    text: list[str] = field(default_factory=list)
    linked: int = 0


class BlockReader(HTMLParser):
    """Splits a page into blocks of visible text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.hidden = self.links = 0

    def _pop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in UNSEEN
            self.links -= tag == "a"
            if tag not in INLINE:
                self.current = None
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag == "body":
            self._pop(0)
        ends = ENDS.get(tag, set()) | ({"p"} if tag in NOT_IN_P else set())
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name in ends:
                self._pop(at)
                break
            if name in HOLDS:
                break
        if tag not in INLINE:
            self.current = None
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.open.append((tag, (tag, *("." + w.lower() for w in WORDS.findall(names)))))
        self.hidden += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._pop(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.current is None:
            if not data.strip():
                return
            self.current = Block(tuple(w for _, names in self.open for w in names))
            self.blocks.append(self.current)
        self.current.text.append(data)
        self.current.linked += len(data) * (self.links > 0)


def page_blocks(html: str | None) -> list[tuple[str, Block]]:
    """Text and surroundings of each block of a page, white space made single."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = [(" ".join("".join(b.text).split()), b) for b in reader.blocks]
    return [(text, b) for text, b in blocks if text]


def block_features(text: str, block: Block) -> np.ndarray:
    """Hashed features of a block: its ancestors, and the looks of its text."""
    words, path = text.split(), [p for p in block.path if p not in ("html", "body") and p not in INLINE]
    length, linked = min(len(words), 200).bit_length(), block.linked / len(text)
    found = {f"in {p}" for p in path}
    found |= {"bias", f"tag {path[-1] if path else ''}", f"length {length}", f"links {round(3 * linked)}",
              f"closed {text[-1] in '.!?:;…。！？'}", f"marks {min(3, sum(text.count(c) for c in '|»›•©·'))}"}
    return np.unique([zlib.crc32(f.encode()) % BUCKETS for f in found])


@dataclass
class BlockModel:
    """Scores of a conditional random field with the labels other (0) and main (1)."""

    states: np.ndarray
    steps: np.ndarray

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.states[f].sum(0) for f in features])

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """The likeliest labels of a page's blocks."""
        best, back = scores[0], []
        for score in scores[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(0))
            best = ways.max(0) + score
        labels = [int(best.argmax())]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each block's label, and expected number of each step, by forward-backward."""
        n, steps = len(scores), np.exp(self.steps)
        local = np.exp(scores - scores.max(1, keepdims=True))
        ahead, behind = np.empty((n, 2)), np.ones((n, 2))
        ahead[0] = local[0] / local[0].sum()
        for t in range(1, n):
            ahead[t] = (ahead[t - 1] @ steps) * local[t]
            ahead[t] /= ahead[t].sum()
        for t in range(n - 2, -1, -1):
            behind[t] = steps @ (local[t + 1] * behind[t + 1])
            behind[t] /= behind[t].sum()
        single = ahead * behind
        pairs = ahead[:-1, :, None] * steps * (local[1:] * behind[1:])[:, None]
        pairs /= pairs.sum((1, 2), keepdims=True) if n > 1 else 1
        return single / single.sum(1, keepdims=True), pairs.sum(0)


def fit_blocks(pages: list[tuple[list[np.ndarray], np.ndarray]], epochs: int = 6, rate: float = 0.3,
               penalty: float = 1e-4) -> BlockModel:
    """Train on pages given as features and labels of their blocks, by AdaGrad on the likelihood."""
    model = BlockModel(np.zeros((BUCKETS, 2)), np.zeros((2, 2)))
    seen, seen_steps = np.full((BUCKETS, 2), 1e-2), np.full((2, 2), 1e-2)
    for _ in range(epochs):
        for features, labels in pages:
            single, pairs = model.marginals(model.scores(features))
            single[np.arange(len(labels)), labels] -= 1
            np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
            flat = np.concatenate(features)
            used, at = np.unique(flat, return_inverse=True)
            gradient = np.zeros((len(used), 2))
            np.add.at(gradient, at, np.repeat(single, [len(f) for f in features], axis=0))
            gradient += penalty * model.states[used]
            seen[used] += gradient**2
            model.states[used] -= rate * gradient / np.sqrt(seen[used])
            seen_steps += pairs**2
            model.steps -= rate * pairs / np.sqrt(seen_steps)
    return model


def train_main_text(labelled: DataFrame, rows: int = TRAINING_PAGES) -> BlockModel:
    """Train on labelled pages ``(html, text)``: a block is main if it is a paragraph of ``text``.

    At most ``rows`` pages are used, the first by a hash of their html.
    """
    pages = []
    for html, text in labelled.orderBy(F.xxhash64("html")).limit(rows).select("html", "text").collect():
        blocks, main = page_blocks(html), set((text or "").split("\n\n"))
        if blocks:
            pages.append(([block_features(*b) for b in blocks], np.array([int(t in main) for t, _ in blocks])))
    return fit_blocks(pages)


def main_text(html: str | None, model: BlockModel) -> str:
    """The main blocks of a page in page order, an empty line between them."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    labels = model.viterbi(model.scores([block_features(*b) for b in blocks]))
    return "\n\n".join(text for (text, _), label in zip(blocks, labels, strict=True) if label)


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Add ``text``, the main text of ``html``, and its length ``n_chars`` in characters.

    Null and empty pages, and pages without main text, give an empty text.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([main_text(page, model) for page in html], dtype=object)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long"))
