"""Group the spelling variants of words: frequent forms and those one letter away.

Words hang in a trie of letter counts: letters fall into groups, and level g of the trie branches by
how many letters of group g a word has. An inserted, deleted or replaced letter raises at most one count and lowers
at most one, so a search carries a budget of one surplus and one deficit down the trie and
compares letters only at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rockledger.session import checkpoint_root

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A letter's group is its code modulo this number.
GROUPS = 16
#: Words of a subtree that a task holds, and words it searches for, at most.
TASK_WORDS = 100_000
#: Words up to this length are compared in arrays.
SHORT = 32
PAIRS_AT_ONCE = 1 << 20


def word_counts(documents: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """Words of a least length and frequency: (word, n). Only A to Z are lower-cased."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    per_run = runs.filter(F.length("run") >= least_letters).groupBy("run").agg(F.count("*").alias("n"))
    words = per_run.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= least_count)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row per word: its letters in each group."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    groups = np.frombuffer(b"".join(words), np.uint8) % GROUPS
    cells = np.repeat(np.arange(len(words)) * GROUPS, sizes) + groups
    return np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def steps(levels: int) -> np.ndarray:
    """All changes of `levels` counts within the budget: at most one up and one down."""
    one = np.vstack([np.zeros(levels, np.int64), np.eye(levels, dtype=np.int64)])
    return np.unique([up - down for up in one for down in one], axis=0)


class CountTrie:
    """The trie over some words, as sorted arrays for each level."""

    def __init__(self, words: list[bytes]) -> None:
        counts = letter_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        self.words = [words[i] for i in self.order]
        counts = counts[self.order]
        node = np.zeros(len(words), np.int64)
        self.children = []
        for group in range(GROUPS):
            keys, node = np.unique(node << 32 | counts[:, group], return_inverse=True)
            self.children.append(keys)
        self.leaf_starts = np.searchsorted(node, np.arange(len(keys) + 1))
        self.letters = letter_table(self.words)

    def near(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a given word and a word of the trie that differ by one letter, as index arrays."""
        letters = letter_table(words)
        for query, leaf in self._walk(letter_counts(words), 0, np.arange(len(words)), np.zeros(len(words), np.int64), 1, 1):
            sizes = self.leaf_starts[leaf + 1] - self.leaf_starts[leaf]
            stops = np.cumsum(sizes)
            cuts = np.searchsorted(stops, np.arange(PAIRS_AT_ONCE, stops[-1] + PAIRS_AT_ONCE, PAIRS_AT_ONCE), side="right")
            for a, b in zip([0, *cuts], [*cuts, len(leaf)], strict=True):
                if a < b:
                    size = sizes[a:b]
                    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    found = np.repeat(self.leaf_starts[leaf[a:b]], size) + inner
                    asked = np.repeat(query[a:b], size)
                    close = self._one_letter(words, letters, asked, found)
                    yield asked[close], self.order[found[close]]

    def _walk(
        self, counts: np.ndarray, level: int, query: np.ndarray, node: np.ndarray, surplus: int, deficit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Depth-first descent of many words that have spent the same budget; yields (word, leaf)."""
        if level == GROUPS:
            yield query, node
            return
        keys = self.children[level]
        for change in range(-deficit, surplus + 1):
            count = counts[query, level] + change
            child = node << 32 | np.maximum(count, 0)
            place = np.minimum(np.searchsorted(keys, child), len(keys) - 1)
            there = (keys[place] == child) & (count >= 0)
            if there.any():
                left = surplus - (change > 0), deficit - (change < 0)
                yield from self._walk(counts, level + 1, query[there], place[there], *left)

    def _one_letter(
        self, words: list[bytes], letters: tuple[np.ndarray, np.ndarray, np.ndarray], asked: np.ndarray, found: np.ndarray
    ) -> np.ndarray:
        """Which pairs differ by exactly one inserted, deleted or replaced letter."""
        (left, right, size), (own_left, own_right, own_size) = letters, self.letters
        a, b = size[asked], own_size[found]
        # What both begin with and what both end in covers all but the letter that differs.
        begin = _equal_start(left[asked], own_left[found])
        end = _equal_start(right[asked], own_right[found])
        close = (begin + end >= np.maximum(a, b) - 1) & ((a != b) | (begin < a)) & (np.abs(a - b) <= 1)
        for i in np.flatnonzero(np.maximum(a, b) > SHORT).tolist():
            close[i] = one_letter_apart(words[asked[i]], self.words[found[i]])
        return close


def letter_table(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first letters of every word, its last letters from the end, and its length."""
    left = np.array(words, f"S{SHORT}").view(np.uint8).reshape(-1, SHORT)
    right = np.array([w[: -SHORT - 1 : -1] for w in words], f"S{SHORT}").view(np.uint8).reshape(-1, SHORT)
    return left, right, np.fromiter(map(len, words), np.int64, len(words))


def _equal_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters the rows share from the start; padding doesn't count."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), SHORT)


def one_letter_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one letter, both ways: (word, near, near_n).

    `words` has distinct words and their frequency n. The first levels of the trie deal them out: each word lies in
    the subtree of its own counts and searches that one and those within the budget. The number of
    these levels grows with the number of words. Subtrees that still hold more than TASK_WORDS are
    searched block by block.
    """
    size = words.count()
    levels = 1
    while 3**levels * TASK_WORDS < size and levels < GROUPS:
        levels += 1
    changes = steps(levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = letter_counts([w.encode("latin-1") for w in batch.column("word").to_pylist()])[:, :levels]
            for change in changes:
                counts = own + change
                fits = pa.array((counts >= 0).all(axis=1))
                nodes = pa.array([" ".join(map(str, c)) for c in counts.tolist()], pa.string())
                for searches in (True, False) if not change.any() else (True,):
                    kind = pa.array(np.full(batch.num_rows, searches))
                    yield pa.RecordBatch.from_arrays(
                        [nodes, kind, batch.column("word"), batch.column("n")], ["node", "searches", "word", "n"]
                    ).filter(fits)

    dealt = words.select("word", "n").mapInArrow(deal, "node string, searches boolean, word string, n long")
    blocks = dealt.groupBy(F.col("node").alias("of_node")).agg(
        F.ceil(F.count_if("searches") / TASK_WORDS).alias("askers"), F.ceil(F.count_if(~F.col("searches")) / TASK_WORDS).alias("holders")
    )
    spread = F.xxhash64("word")
    own_asker, own_holder = F.array(F.pmod(spread, "askers")), F.array(F.pmod(spread, "holders"))
    every_asker, every_holder = F.sequence(F.lit(0), F.col("askers") - 1), F.sequence(F.lit(0), F.col("holders") - 1)
    placed = (
        dealt.join(blocks.filter("holders > 0"), F.col("node") == F.col("of_node"))
        .withColumn("asker", F.explode(F.when(F.col("searches"), own_asker).otherwise(every_asker)))
        .withColumn("holder", F.explode(F.when(F.col("searches"), every_holder).otherwise(own_holder)))
    )

    def search(rows: pa.Table) -> pa.Table:
        searches = rows["searches"]
        asking, held = rows.filter(searches)["word"], rows.filter(pc.invert(searches))
        if not len(asking) or not len(held):
            return pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
        trie = CountTrie([w.encode("latin-1") for w in held["word"].to_pylist()])
        pairs = list(trie.near([w.encode("latin-1") for w in asking.to_pylist()]))
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.array([], np.int64),) * 2
        near = held.take(b)
        return pa.table({"word": asking.take(pa.array(a)), "near": near["word"], "near_n": near["n"]})

    return placed.select("node", "asker", "holder", "searches", "word", "n").groupBy("node", "asker", "holder").applyInArrow(
        search, "word string, near string, near_n long"
    )


def follow(forms: DataFrame) -> DataFrame:
    """From every word along its forms to the last: (word, root). `forms` has word and form.

    Each round doubles the steps taken; a form is at least twice as frequent as its word, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("beyond"))
        moved = roots.join(further, F.col("root") == F.col("via"), "left").select("word", "root", "beyond").checkpoint()
        if moved.filter("beyond IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("beyond", "root").alias("root"))


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of all texts with their more frequent spelling.

    A word is a run of Latin letters, lower-cased from A to Z only, with at least `least_letters` letters and
    `least_count` occurrences. Its form is the most frequent word one letter away (ties: the first in
    code-point order) if that is at least `ratio` times as frequent. NULL and empty texts have
    no words; repeated rows count again; an empty table gives no rows.

    Returns word, form, root (the last of the chain of forms; the word itself without one), n, n_near
    (words one letter away), form_n.
    """
    checkpoint_root(documents.sparkSession)
    words = word_counts(documents, least_letters, least_count).checkpoint()
    best = near_words(words).groupBy(F.col("word").alias("of_word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    form_n = -F.col("best.minus_n")
    frequent = form_n >= ratio * F.col("n")
    judged = (
        words.join(best, F.col("word") == F.col("of_word"), "left")
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, form_n).alias("form_n"),
        )
        .checkpoint()
    )
    roots = follow(judged.filter("form IS NOT NULL")).select(F.col("word").alias("of_word"), "root")
    return judged.join(roots, F.col("word") == F.col("of_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
