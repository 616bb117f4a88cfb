"""A hashed maximum-entropy language model with class-factored softmax.

The training words are the leaves of a tree whose nodes have 16 branches. The most
frequent words have a leaf of their own, others share one with words of the
same ending. A word's probability is that of every branch on the way to its
leaf, given the words before it, times its share of the leaf. Leaves
and weights grow with the square root of the training text.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count as counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rockledger.session import TABLE_CODEC, new_work_dir

#: Stands for the end of a text; no word contains white space.
END = b"\n"
END_HASH = np.uint64(xxhash.xxh64_intdigest(END))
#: Branches of a node of the word tree: the choices of one softmax.
BRANCHES = 16
#: Rows of the hashed weight table for each square root of a training token.
ROWS_PER_ROOT = 32
#: Tokens between two updates of the weights.
STEP_TOKENS = 4096
RATE = 0.3
BLOCK_BYTES = 8 << 20
#: Word hashes are dealt by their leading bits.
BUCKET_BITS = 8


class Block:
    """Some documents as arrays: every token is a number in the block's own word list."""

    def __init__(self) -> None:
        self.words: defaultdict[bytes, int] = defaultdict(counter().__next__)
        self.ids: list = []
        self.held: list[bool] = []
        self.tokens: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: object, held: bool, text: str) -> None:
        """Append a document, lower-cased in ASCII and split at ASCII white space."""
        words = [*text.encode().lower().split(), END]
        self.ids.append(doc_id)
        self.held.append(held)
        self.tokens.append(np.fromiter(map(self.words.__getitem__, words), np.uint32, len(words)))
        self.size += len(text)

    def row(self, number: int) -> dict:
        """The block as one table row of packed arrays, its words in the order of their hashes."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        endings = np.fromiter((zlib.crc32(w[-2:]) & 255 for w in self.words), np.uint8, len(hashes))
        order = np.argsort(hashes)
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        tokens = place[np.concatenate(self.tokens)]
        sizes = np.array([len(t) for t in self.tokens], np.int64)
        trained = tokens[~np.repeat(np.array(self.held), sizes)]
        return {
            "block": number,
            "doc_ids": self.ids,
            "held": np.array(self.held).tobytes(),
            "sizes": sizes.tobytes(),
            "tokens": tokens.tobytes(),
            "hashes": hashes[order].tobytes(),
            "endings": endings[order].tobytes(),
            "counts": np.bincount(trained, minlength=len(order)).tobytes(),
            "trained": len(trained),
        }


BLOCK_PARTS = ("held", "sizes", "tokens", "hashes", "endings", "counts")


def token_blocks(documents: DataFrame, held_out: Column) -> DataFrame:
    """Tokenise all documents into blocks of about BLOCK_BYTES of text."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_ids array<{kind}>, " + ", ".join(f"{p} binary" for p in BLOCK_PARTS) + ", trained long"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        numbers = counter(TaskContext.get().partitionId() << 32)
        block, kind = Block(), None
        for batch in batches:
            kind = pa.list_(batch.schema.field("doc_id").type)
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pydict()
                for row in zip(rows["doc_id"], rows["held"], rows["text"], strict=True):
                    block.add(*row)
                    if block.size >= BLOCK_BYTES:
                        yield _one_row(block.row(next(numbers)), kind)
                        block = Block()
        if block.ids:
            yield _one_row(block.row(next(numbers)), kind)

    held = F.coalesce(held_out, F.lit(False)).alias("held")
    return documents.select("doc_id", held, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(build, schema)


def _one_row(row: dict, ids: pa.DataType) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "doc_ids": ids, "trained": pa.int64()}
    return pa.RecordBatch.from_pydict({k: pa.array([v], kinds.get(k, pa.binary())) for k, v in row.items()})


class Tree(NamedTuple):
    """The shape of the word tree: 16^depth leaves, of which the first half are for single words."""

    depth: int

    @classmethod
    def for_tokens(cls, tokens: int) -> Tree:
        """About as many leaves as the square root of the training tokens."""
        return cls(max(1, round(math.log2(tokens + 1) / 8)))

    @property
    def single(self) -> int:
        return BRANCHES**self.depth // 2

    def shared_leaves(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Leaves of words without their own, counted from the first shared one: by ending, then by hash."""
        codes = endings.astype(np.int64) << 24 | (hashes >> np.uint64(40)).astype(np.int64)
        return codes >> (32 - self.single.bit_length() + 1)

    def branches(self, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """From the root down, the node that each leaf's path passes and the branch that it takes."""
        first = 0
        for level in range(self.depth):
            below = BRANCHES ** (self.depth - level - 1)
            yield first + leaves // (below * BRANCHES), leaves // below % BRANCHES
            first += BRANCHES**level


def word_totals(blocks: DataFrame, tree: Tree) -> DataFrame:
    """Add up the training counts of every word over all blocks.

    Each block asks for the words it holds: (block, bucket, totals), in the order of
    the block's word list. Each task also returns one row without block that sums up its
    words: tokens and distinct words by shared leaf, and its most frequent words.
    """

    def ask(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for row in batch.itertuples():
                hashes = np.frombuffer(row.hashes, np.uint64)
                counts, endings = np.frombuffer(row.counts, np.int64), np.frombuffer(row.endings, np.uint8)
                buckets = hashes >> np.uint64(64 - BUCKET_BITS)
                cuts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
                parts = [np.split(x, cuts[1:]) for x in (hashes, counts.astype(np.uint32), endings)]
                yield pd.DataFrame(
                    {"block": row.block, "bucket": buckets[cuts].astype(np.int32)}
                    | {n: [x.tobytes() for x in p] for n, p in zip(("hashes", "counts", "endings"), parts, strict=True)}
                )

    def answer(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = pd.concat([pd.DataFrame(columns=["block", "bucket", "hashes", "counts", "endings"]), *rows])
        if asked.empty:
            return
        hashes = np.frombuffer(b"".join(asked["hashes"]), np.uint64)
        words, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.frombuffer(b"".join(asked["counts"]), np.uint32)
        totals = np.bincount(place, counts, len(words)).astype(np.int64)
        leaves = tree.shared_leaves(words, np.frombuffer(b"".join(asked["endings"]), np.uint8)[first])
        stops = np.cumsum([len(h) // 8 for h in asked["hashes"]])
        answers = [x.tobytes() for x in np.split(totals[place], stops[:-1])]
        yield pd.DataFrame({"block": asked["block"].astype("int64"), "bucket": asked["bucket"], "totals": answers}).assign(
            summary=None
        )
        top = np.argsort(-totals, kind="stable")[: tree.single]
        top = top[totals[top] > 0]
        summary = np.concatenate(
            [
                np.bincount(leaves, totals, tree.single).astype(np.int64),
                np.bincount(leaves[totals > 0], minlength=tree.single),
                words[top].view(np.int64),
                totals[top],
                leaves[top],
            ]
        )
        yield pd.DataFrame({"block": [-1], "bucket": [len(top)], "totals": [None], "summary": [summary.tobytes()]})

    asked = blocks.select("block", "hashes", "counts", "endings").mapInPandas(
        ask, "block long, bucket int, hashes binary, counts binary, endings binary"
    )
    return asked.repartition("bucket").mapInPandas(answer, "block long, bucket int, totals binary, summary binary")


class Vocabulary(NamedTuple):
    """What all tasks need to know about the training text."""

    tree: Tree
    tokens: int
    words: int
    leaf_tokens: np.ndarray
    leaf_words: np.ndarray
    #: Words with a leaf of their own, by hash, and those leaves.
    single_hashes: np.ndarray
    single_leaves: np.ndarray

    def leaves(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The leaf of each word."""
        out = self.tree.single + self.tree.shared_leaves(hashes, endings)
        if len(self.single_hashes):
            at = np.minimum(np.searchsorted(self.single_hashes, hashes), len(self.single_hashes) - 1)
            out = np.where(self.single_hashes[at] == hashes, self.single_leaves[at], out)
        return out

    def shares(self, leaves: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's share of its leaf, one more word counting as unknown."""
        shared = np.log((counts + 1.0) / (self.leaf_tokens[leaves] + self.leaf_words[leaves] + 1.0))
        return np.where(leaves < self.tree.single, 0.0, shared)

    def branch_scores(self) -> np.ndarray:
        """Logarithm of how often each node's branches are taken, whatever the words before."""
        leaves = np.arange(2 * self.tree.single)
        mass = self.leaf_tokens + np.where(leaves < self.tree.single, 0, self.leaf_words + 1.0)
        nodes = (BRANCHES**self.tree.depth - 1) // (BRANCHES - 1)
        out = np.zeros(nodes * BRANCHES)
        for node, branch in self.tree.branches(leaves):
            out += np.bincount(node * BRANCHES + branch, mass, len(out))
        out = out.reshape(nodes, BRANCHES)
        with np.errstate(divide="ignore", invalid="ignore"):  # branches without a word have no probability
            return np.log(out / out.sum(axis=1, keepdims=True)).astype(np.float32)


def vocabulary(totals: DataFrame, tree: Tree) -> Vocabulary:
    """Sum up the tasks' summaries and give the most frequent words their own leaves."""
    single = tree.single
    tokens, words = np.zeros(2 * single, np.int64), np.zeros(2 * single, np.int64)
    top = np.zeros((3, 0), np.int64)
    for row in totals.filter("block = -1").select("bucket", "summary").toLocalIterator():
        parts = np.frombuffer(row["summary"], np.int64)
        tokens[single:] += parts[:single]
        words[single:] += parts[single : 2 * single]
        top = np.concatenate([top, parts[2 * single :].reshape(3, row["bucket"])], axis=1)
        top = top[:, np.lexsort((top[0], -top[1]))[:single]]
    hashes, counts, shared = top
    np.subtract.at(tokens, single + shared, counts)
    np.subtract.at(words, single + shared, 1)
    tokens[: len(counts)], words[: len(counts)] = counts, 1
    order = np.argsort(hashes.view(np.uint64))
    return Vocabulary(tree, int(tokens.sum()), int(words.sum()), tokens, words, hashes.view(np.uint64)[order], order)


def context_features(hashes: np.ndarray, endings: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of what stands before each token, one row for each kind of feature.

    The kinds are the word before, the word before that (skipping one), both as a
    pair, and the ending of the word before. Ends stand before a text.
    """
    starts = np.cumsum(sizes) - sizes
    words = hashes[tokens]
    before = np.append(END_HASH, words[:-1])
    before[starts] = END_HASH
    skip = np.append(END_HASH, before[:-1])
    skip[starts] = END_HASH
    pair = (skip ^ skip >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + before
    ending = np.append(np.uint64(256), endings[tokens[:-1]].astype(np.uint64))
    ending[starts] = 256
    return np.stack([before, ~skip, pair, (ending + np.uint64(1)) * np.uint64(0x94D049BB133111EB)])


class Model:
    """Weights of hashed features for the branches of the word tree."""

    def __init__(self, known: Vocabulary, weights: np.ndarray) -> None:
        self.tree = known.tree
        self.plain = known.branch_scores()
        self.weights = weights
        self.shift = np.uint64(64 - len(weights).bit_length() + 1)

    def choices(self, features: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All branchings on the way to each leaf: rows of the weight table, branch taken, odds of all branches, their sum."""
        paths = list(self.tree.branches(leaves))
        nodes = np.concatenate([node for node, _ in paths])
        salt = (nodes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (np.tile(features, self.tree.depth) ^ salt) * np.uint64(0x9E3779B97F4A7C15)
        rows = (mixed >> self.shift).astype(np.int64)
        odds = self.plain.take(nodes, axis=0)
        for kind in rows:
            odds += self.weights.take(kind, axis=0)
        np.exp(np.minimum(odds, 80, out=odds), out=odds)
        taken = np.arange(len(nodes)) * BRANCHES + np.concatenate([branch for _, branch in paths])
        return rows, taken, odds, odds @ np.ones(BRANCHES, np.float32)

    def log_probabilities(self, features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Natural logarithm of each leaf's probability after the words before it."""
        out = np.empty(len(leaves))
        for at in range(0, len(leaves), STEP_TOKENS):
            part = slice(at, at + STEP_TOKENS)
            _, taken, odds, total = self.choices(features[:, part], leaves[part])
            out[part] = np.log(odds.ravel().take(taken) / total).reshape(self.tree.depth, -1).sum(axis=0)
        return out

    def learn(self, features: np.ndarray, leaves: np.ndarray, moved: np.ndarray) -> None:
        """Move the weights along the gradient, the less the more a row has `moved` before."""
        for at in range(0, len(leaves), STEP_TOKENS):
            part = slice(at, at + STEP_TOKENS)
            rows, taken, odds, total = self.choices(features[:, part], leaves[part])
            odds *= (-1 / total)[:, None]
            odds.ravel()[taken] += 1
            # Sorting row and place as one number is much faster than argsort.
            keys = np.sort(rows.ravel() << 32 | np.tile(np.arange(len(taken)), len(rows)))
            rows = keys >> 32
            first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            missed = odds.take(keys & 0xFFFFFFFF, axis=0)
            # Adding up pairs of numbers as complex ones takes half the time.
            gradient = np.add.reduceat(missed.view(np.complex64), first, axis=0).view(np.float32)
            rows = rows[first]
            moved[rows] += np.einsum("ij,ij->i", gradient, gradient)
            self.weights[rows] += gradient * (RATE / np.sqrt(1 + moved[rows]))[:, None]


def train(blocks: DataFrame, known: Vocabulary) -> np.ndarray:
    """Fit the weights to all training documents in one pass.

    Every task learns from its own blocks. A row's weights are then averaged over
    the tasks, each counting as much as it moved them.
    """
    size = ROWS_PER_ROOT << round(math.log2(known.tokens + 1) / 2)
    part = min(size, 4096)

    def learn(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, moved = Model(known, np.zeros((size, BRANCHES), np.float32)), np.zeros(size, np.float32)
        for batch in rows:
            for row in batch.itertuples():
                hashes, endings = np.frombuffer(row.hashes, np.uint64), np.frombuffer(row.endings, np.uint8)
                tokens, sizes = np.frombuffer(row.tokens, np.uint32), np.frombuffer(row.sizes, np.int64)
                trained = ~np.repeat(np.frombuffer(row.held, bool), sizes)
                features = context_features(hashes, endings, tokens, sizes)[:, trained]
                model.learn(features, known.leaves(hashes, endings)[tokens[trained]], moved)
        for at in range(0, size, part):
            if moved[at : at + part].any():
                weights = model.weights[at : at + part].astype(np.float16).tobytes()
                yield pd.DataFrame({"at": [at], "weights": [weights], "moved": [moved[at : at + part].tobytes()]})

    def average(tables: pd.DataFrame) -> pd.DataFrame:
        total, moved = np.zeros((part, BRANCHES)), np.zeros(part)
        for row in tables.itertuples():
            by = np.frombuffer(row.moved, np.float32)
            total += np.frombuffer(row.weights, np.float16).reshape(part, BRANCHES) * by[:, None]
            moved += by
        mean = total / np.maximum(moved, 1e-30)[:, None]
        return pd.DataFrame({"at": [tables["at"].iloc[0]], "weights": [mean.astype(np.float32).tobytes()]})

    weights = np.zeros((size, BRANCHES), np.float32)
    learned = blocks.filter("trained > 0").select("held", "sizes", "tokens", "hashes", "endings")
    learned = learned.coalesce(blocks.sparkSession.sparkContext.defaultParallelism)
    learned = learned.mapInPandas(learn, "at long, weights binary, moved binary")
    for row in learned.groupBy("at").applyInPandas(average, "at long, weights binary").toLocalIterator():
        weights[row["at"] : row["at"] + part] = np.frombuffer(row["weights"], np.float32).reshape(part, BRANCHES)
    return weights


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents for which `held_out` is not true, and score all of them.

    Texts are lower-cased in ASCII, split at ASCII white space and closed by an end token.
    `base_score` is the log10 probability by single-word counts with add-one smoothing,
    `score` that of the model. NULL texts count as empty: their only token is the end. Rows are scored
    one by one, so ties, repeated rows and NULL ids need no rule; an empty table gives no rows.

    Documents become blocks of packed arrays in the checkpoint folder, so texts
    are split once. Words of any number are counted by hash in separate buckets,
    and every block gets back the totals of its own words only.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "token-blocks")
    token_blocks(documents, held_out).write.parquet(folder, compression=TABLE_CODEC)
    blocks = spark.read.parquet(folder)
    tree = Tree.for_tokens(blocks.agg(F.sum("trained")).first()[0] or 0)
    totals = word_totals(blocks, tree).checkpoint()
    known = vocabulary(totals, tree)
    weights = train(blocks, known)

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(known, weights)
        for batch in rows:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("held", "sizes", "tokens", "hashes", "endings", "answers")}
                sizes = np.frombuffer(row["sizes"], np.int64)
                tokens = np.frombuffer(row["tokens"], np.uint32)
                answers = sorted(row["answers"], key=lambda a: a["bucket"])
                count = np.frombuffer(b"".join(a["totals"] for a in answers), np.int64)
                hashes, endings = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["endings"], np.uint8)
                leaves = known.leaves(hashes, endings)
                starts = np.cumsum(sizes) - sizes
                context = context_features(hashes, endings, tokens, sizes)
                found = model.log_probabilities(context, leaves[tokens]) + known.shares(leaves, count)[tokens]
                base = np.log10((count + 1.0) / (known.tokens + known.words + 1))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_ids")[i].values,
                        "held_out": pa.array(np.frombuffer(row["held"], bool)),
                        "n_tokens": pa.array(sizes),
                        "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64)[tokens], starts)),
                        "train_tokens": pa.array(np.full(len(sizes), known.tokens)),
                        "base_score": pa.array(np.add.reduceat(base[tokens], starts)),
                        "score": pa.array(np.add.reduceat(found / np.log(10), starts)),
                    }
                )

    answers = totals.filter("block >= 0").groupBy("block").agg(F.collect_list(F.struct("bucket", "totals")).alias("answers"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return blocks.drop("counts", "trained").join(answers, "block").mapInArrow(
        score,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
