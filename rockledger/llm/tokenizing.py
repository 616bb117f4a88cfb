"""Token counts by rank-synchronous byte-pair merging in numpy arrays."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD_END = "</w>"
#: Words whose counts a worker remembers before it starts anew.
REMEMBERED_WORDS = 400_000
#: str.split() also splits at these, which are no white space to the tokenizer.
SEPARATORS = regex.compile("[\x1c-\x1f]")
WORDS = regex.compile(r"\P{White_Space}+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters
    from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordMerger:
    """Byte-pair encoding with word ends, for many words at a time.

    Reads the vocabulary, merges, split pattern and special tokens of a
    tokenizer's JSON file.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.plain = np.array([vocab[s] for s in symbols])
        self.ending = np.array([vocab[s + WORD_END] for s in symbols])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right, merged = (
            np.array([vocab[x] for x in column], dtype=np.int64)
            for column in zip(*((a, b, a + b) for a, b in merges), strict=True)
        )
        self.size = len(vocab) + 1
        pairs = left * self.size + right
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.merged = pairs[order], order, merged
        # Merging every place of a pair at once is the same as merging them from
        # the left one by one, unless a merge makes a symbol with an earlier merge.
        ranks = np.arange(len(pairs))
        first_use = np.full(self.size, len(pairs))
        np.minimum.at(first_use, left, ranks)
        np.minimum.at(first_use, right, ranks)
        self.at_once = first_use[merged] > ranks
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def parts(self, word: str) -> tuple[int, list[str]]:
        """Special tokens in a word without white space, and its other pre-tokens."""
        found = len(self.special.findall(word))
        rest = self.special.split(word) if found else [word]
        out: list[str] = []
        for piece in rest:
            # Lower case is taken character by character: no final form of sigma.
            normal = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            out += self.pattern.findall(normal)
        return found, out

    def _ranks(self, symbols: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol with its right neighbour; a large number if none."""
        none = len(self.merged)
        pairs = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), none - 1)
        return np.where((self.pairs[at] == pairs) & inner, self.ranks[at], none)

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token.

        All words lie in one ragged array of symbols. Each round finds every
        word's lowest-ranked pair, merges it in all words at once, and lays
        aside the words that have no pair left.
        """
        encoded = [w.encode() for w in words]
        sizes = np.array([len(e) for e in encoded], dtype=np.int64)
        result = sizes.copy()
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.plain[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.ending[raw[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        none = len(self.merged)
        while len(symbols):
            ranks = np.append(self._ranks(symbols, word[1:] == word[:-1]), none)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.append(starts, len(word)))
            result[word[starts]] = lengths
            per_symbol = np.repeat(lowest, lengths)
            open_words = per_symbol < none
            hit = np.flatnonzero((ranks == per_symbol) & open_words)
            if not len(hit):
                break
            # Of overlapping places (aaa) every second one counts, from the left.
            run = np.append(True, (np.diff(hit) != 1) | (word[hit[1:]] != word[hit[:-1]]))
            run_start = np.flatnonzero(run)
            place = np.arange(len(hit)) - np.repeat(run_start, np.diff(np.append(run_start, len(hit))))
            first = np.append(True, word[hit[1:]] != word[hit[:-1]])
            hit = hit[(place % 2 == 0) & (first | self.at_once[ranks[hit]])]
            symbols[hit] = self.merged[ranks[hit]]
            stays = open_words
            stays[hit + 1] = False
            symbols, word = symbols[stays], word[stays]
        return result


@lru_cache(maxsize=2)
def word_merger(path: str) -> WordMerger:
    """The merger of a tokenizer file, read once in each worker."""
    return WordMerger(path)


class WordCounts(dict):
    """Token counts by word, kept by a worker for all its batches."""

    def learn(self, words: Iterable[str], merger: WordMerger) -> None:
        """Count the tokens of words not yet known."""
        new = [w for w in set(words) if w not in self]
        special, parts = zip(*map(merger.parts, new), strict=True) if new else ((), ())
        flat = [p for group in parts for p in group]
        unique = list(dict.fromkeys(flat))
        tokens = dict(zip(unique, merger.counts(unique).tolist(), strict=True)) if unique else {}
        for w, n, group in zip(new, special, parts, strict=True):
            self[w] = n + sum(map(tokens.__getitem__, group))


@lru_cache(maxsize=2)
def known_counts(path: str) -> WordCounts:
    """The worker's word counts for a tokenizer file."""
    return WordCounts()


def _count_batch(texts: list[str], path: str) -> list[int]:
    known = known_counts(path)
    if len(known) > REMEMBERED_WORDS:  # the first ones met are the most frequent
        first = list(islice(known.items(), REMEMBERED_WORDS // 2))
        known.clear()
        known.update(first)
    words = [WORDS.findall(t) if SEPARATORS.search(t) else t.split() for t in texts]
    known.learn(chain.from_iterable(words), word_merger(path))
    return [sum(map(known.__getitem__, w)) for w in words]


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of 256 rows with their texts, NULL read as empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield part, [t or "" for t in part.column("text").to_pylist()]


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text.

    `tokenizer` is the path of a tokenizer's JSON file (byte-pair merges with word
    ends, lower case), readable on every machine. No tokens are added at the
    ends; the strings of special tokens inside a text count as these tokens. NULL
    and empty texts have no tokens. Each row is counted by itself, so ties,
    repeated rows and NULL ids need no rule; an empty table gives no rows.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches):
            tokens = _count_batch(texts, tokenizer)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                    "n_tokens": pa.array(tokens, pa.int64()),
                    "over_limit": pa.array([n > limit for n in tokens]),
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
