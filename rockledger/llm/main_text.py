"""Main text of web pages by the maximum-scoring run of words and tags."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, tags (with quoted attributes), in this order.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[a-zA-Z/!?](?:[^\"'>]|\"[^\"]*\"|'[^']*')*>",
    re.DOTALL | re.IGNORECASE,
)
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup tt u var wbr".split())
CONTAINERS = frozenset("article aside body details dialog div fieldset footer form header main menu nav ol section select table ul".split())
ARTICLES = frozenset(("article", "main"))
#: Elements that never hold main text.
ASIDES = frozenset("aside button dialog fieldset footer form header menu nav select".split())
#: Elements that have a feature of their own only if they are named; the next block ends them.
BLOCKS = frozenset("dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p".split())
#: Slots of each of the two hash tables of feature counts.
FEATURE_SLOTS = 1 << 20
#: Weights that a worker keeps at hand.
REMEMBERED_WEIGHTS = 100_000
TAG_COST = 0.05
WORD_LIMIT = 5.0


class Piece(NamedTuple):
    """A tag, or the text between two tags."""

    feature: str
    text: str
    words: int
    breaks: bool
    in_article: bool
    aside: bool


def page_pieces(page: str) -> list[Piece]:
    """Cut a page into tags and texts, each with the features that scores depend on.

    A tag's feature is its name. A text's feature is its innermost container, or a block
    such as a paragraph with a class, id or role: the name, and these.
    """
    out: list[Piece] = []
    open_tags: list[tuple[str, str, bool, bool]] = [("", "text", False, False)]
    position = 0

    def add_text(end: int) -> None:
        if end > position:
            text = html.unescape(page[position:end])
            _, feature, in_article, aside = open_tags[-1]
            out.append(Piece(feature, text, len(text.split()), False, in_article, aside))

    for found in MARKUP.finditer(page):
        add_text(found.start())
        position = found.end()
        tag = TAG.match(found[0])
        if not tag or found[1]:
            continue
        name = tag[2].lower()
        if name in CONTAINERS or name in ASIDES or name in BLOCKS:
            if tag[1]:
                for depth in range(len(open_tags) - 1, 0, -1):
                    if open_tags[depth][0] == name:
                        del open_tags[depth:]
                        break
            elif not found[0].endswith("/>"):
                if open_tags[-1][0] in BLOCKS:
                    open_tags.pop()
                given = " ".join("".join(x) for x in NAMES.findall(found[0])).lower()
                _, _, in_article, aside = open_tags[-1]
                in_article = in_article or name in ARTICLES
                # A header inside the article holds its title.
                apart = name in ASIDES and not (name == "header" and in_article)
                feature = f"text {name} {given}".strip() if given or name not in BLOCKS else open_tags[-1][1]
                open_tags.append((name, feature, in_article, aside or apart))
        _, _, in_article, aside = open_tags[-1]
        out.append(Piece(f"tag {name}", "", 0, name not in INLINE, in_article, aside))
    add_text(len(page))
    return out


def count_features(pages: list[str]) -> Counter[tuple[str, bool]]:
    """How often each feature lies inside and outside the article of pages that mark one."""
    counts: Counter[tuple[str, bool]] = Counter()
    for page in pages:
        pieces = page_pieces(page)
        if any(p.in_article for p in pieces):
            for p in pieces:
                counts[p.feature, p.in_article and not p.aside] += p.words or not p.text
    return counts


def feature_slots(feature: str) -> tuple[int, int]:
    """The feature's slot in each of the two tables, which lie one after the other."""
    digest = xxhash.xxh64_intdigest(feature)
    return digest % FEATURE_SLOTS, FEATURE_SLOTS + (digest >> 32) % FEATURE_SLOTS


class FeatureWeights:
    """Weights of all counted features, from two hash tables that they share.

    Of a feature's two slots, the one with fewer counts is less mixed with other
    features. So every feature has a weight, however rare it is, and the tables do not
    grow with the number of sites.
    """

    def __init__(self, slots: np.ndarray, inside: np.ndarray, outside: np.ndarray) -> None:
        self.counts = np.zeros((2 * FEATURE_SLOTS, 2), np.float32)
        self.counts[slots] = np.stack([inside, outside], axis=1)
        self.known: dict[str, float] = {}

    def get(self, feature: str, default: float) -> float:
        """The weight of a feature, or `default` if it was never counted."""
        weight = self.known.get(feature)
        if weight is None:
            if len(self.known) >= REMEMBERED_WEIGHTS:
                self.known.clear()
            weight = self.known[feature] = self._weight(feature, default)
        return weight

    def _weight(self, feature: str, default: float) -> float:
        inside, outside = min((self.counts[slot].tolist() for slot in feature_slots(feature)), key=sum)
        if not inside + outside:
            return default
        if feature.startswith("tag "):
            return -TAG_COST - outside / (inside + outside + 1)
        return max(-WORD_LIMIT, min(WORD_LIMIT, math.log((inside + 1) / (outside + 1))))


def learn_weights(pages: DataFrame) -> FeatureWeights:
    """Weights of tags and words from the pages that label their own article.

    Pages with an article or main element serve as labelled pages: what lies in
    it, apart from elements that never hold main text, is content. A word's
    weight is the logarithm of how much more often its container holds content
    than not. A tag always costs something, and more the rarer it is in content.
    Counting runs over all pages and features; only the sums of the hash
    tables' slots come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                counts.update(count_features([h or "" for h in batch.column("html").slice(start, 256).to_pylist()]))
        rows = [(slot, inside, n) for (feature, inside), n in counts.items() for slot in feature_slots(feature)]
        yield pa.RecordBatch.from_pydict(
            {
                "slot": pa.array([slot for slot, _, _ in rows], pa.int64()),
                "inside": pa.array([n if inside else 0 for _, inside, n in rows], pa.int64()),
                "outside": pa.array([0 if inside else n for _, inside, n in rows], pa.int64()),
            }
        )

    totals = (
        pages.select("html")
        .mapInArrow(count, "slot long, inside long, outside long")
        .groupBy("slot")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .toArrow()
    )
    return FeatureWeights(*(totals.column(c).to_numpy() for c in ("slot", "inside", "outside")))


def piece_score(piece: Piece, weights: FeatureWeights) -> float:
    """The score of a tag, or of all words of a text; containers never seen count one a word."""
    if not piece.text:
        return weights.get(piece.feature, -TAG_COST)
    if piece.aside:  # never part of the result, so it need not end the run
        return -TAG_COST * piece.words
    return weights.get(piece.feature, 1.0) * piece.words


def best_run(scores: list[float]) -> tuple[int, int]:
    """The contiguous run with the largest sum, by one linear scan; the first of equal ones."""
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_span = total, (start, i + 1)
    return best_span


def main_text(page: str, weights: FeatureWeights) -> str:
    """The text of the best-scoring run, without asides that lie in it."""
    pieces = page_pieces(page)
    scores = [piece_score(p, weights) for p in pieces]
    start, end = best_run(scores)
    run = zip(pieces[start:end], scores[start:end], strict=True)
    kept = (" " if p.breaks else p.text if s >= 0 else "" for p, s in run)
    return " ".join("".join(kept).split())


def extract_main_text(pages: DataFrame, weights: FeatureWeights) -> DataFrame:
    """Extract the main text of every page from its whole HTML.

    Words score by their container and tags cost (see learn_weights); the
    contiguous run with the largest sum is the article. Asides inside it are left out,
    character references are decoded, white space becomes single spaces and
    blocks are joined by one space. NULL and empty pages, and pages without
    text, give an empty text; repeated rows are treated alike; an empty table gives no rows.

    Returns page_id, url, text, n_chars.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(h or "", weights) for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_pydict(
                    {
                        "page_id": part.column("page_id"),
                        "url": part.column("url"),
                        "text": pa.array(texts, pa.string()),
                        "n_chars": pa.array(map(len, texts), pa.int64()),
                    }
                )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )
