"""Pack tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rockledger.llm.rows import number_rows
from rockledger.llm.tokenizing import text_batches
from rockledger.session import checkpoint_root

REMEMBERED_CHUNKS = 800_000
#: Stands for the space in byte-level vocabularies.
SPACE = "\u0120"
PRICE_ROUNDS = 4
PRICE_STEP = 0.5
#: Sequences of one configuration that a row of the plan stands for.
PLAN_ROWS = 10_000
#: Steps in which the run of sequences is measured.
POSITIONS = 1 << 50


class ChunkIds:
    """The ids of texts by the tokenizers library, looked up chunk by chunk.

    Byte-level splitting never joins characters across a single space, so the
    chunks between single spaces can be encoded apart and remembered. Chunks next
    to further white space depend on their neighbours; texts with such chunks
    are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes | None] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, without added tokens."""
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk and the space before it; no chunk ends in white space.

        The chunks are encoded as one text, which costs less than one call for each. Its ids are
        cut at the tokens that start with a space.
        """
        if not chunks:
            return []
        ids = self.encode([" " + " ".join(chunks)])[0]
        starts = 4 * np.flatnonzero(self.after_space[np.frombuffer(ids, "<u4")])
        if len(starts) != len(chunks):  # a chunk spells the sign that stands for a space
            return self.encode([" " + c for c in chunks])
        cuts = [*starts.tolist(), len(ids)]
        return [ids[a:b] for a, b in pairwise(cuts)]

    def batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text of a batch."""
        if len(self.known) > REMEMBERED_CHUNKS:  # the first ones met are the most frequent
            self.known = dict(islice(self.known.items(), REMEMBERED_CHUNKS // 2))
        chunks = [t.split(" ") for t in texts]
        # difference() looks each chunk up; "- known.keys()" would walk through all known ones.
        new = list(set(chain.from_iterable(parts[1:] for parts in chunks)).difference(self.known))
        plain_ends = [c for c in new if c and not c[-1].isspace()]
        self.known.update(dict.fromkeys(new))
        self.known.update(zip(plain_ends, self.encode_chunks(plain_ends), strict=True))
        out: list[bytes | None] = []
        for parts in chunks:
            try:
                plain = parts[0] != "" and not parts[0][-1].isspace()
                out.append(b"".join(map(self.known.__getitem__, parts[1:])) if plain else None)
            except TypeError:
                out.append(None)
        whole = iter(self.encode([t for t, ids in zip(texts, out, strict=True) if ids is None]))
        heads = iter(self.encode([p[0] for p, ids in zip(chunks, out, strict=True) if ids is not None]))
        return [next(whole) if ids is None else next(heads) + ids for ids in out]


@lru_cache(maxsize=2)
def chunk_ids(path: str) -> ChunkIds:
    """The encoder of a tokenizer file, read once in each worker."""
    return ChunkIds(path)


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int, order: str | None = None
) -> DataFrame:
    """Tokenise each document, end it with `end_id`, and cut it if longer than `capacity`.

    All pieces of a cut document but the first are full. Returns doc_id, piece, start,
    length, ids_crc32, the CRC-32 of the piece's ids as little-endian
    unsigned 32-bit numbers, and place, the document's value of `order`.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches):
            rows = []
            for row, ids in enumerate(chunk_ids(tokenizer).batch(texts)):
                ids += end
                size = len(ids) // 4
                stops = range((size - 1) % capacity + 1, size + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity)
                    start = 0 if piece == 0 else start
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            row, piece, start, length, crc = zip(*rows, strict=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id").take(pa.array(row)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "place": part.column("place").take(pa.array(row)),
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    place = (F.col(order) if order else F.lit(None)).cast("long").alias("place")
    return documents.select("doc_id", "text", place).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, place long"
    )


def best_configurations(prices: np.ndarray, capacity: int) -> list[np.ndarray]:
    """For each length, the most valuable filling of a sequence that holds it.

    `prices[l]` is the value of a piece of length l (0: not on offer). One
    unbounded-knapsack table serves all lengths.
    """
    value = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=np.int64)
    offered = np.flatnonzero(prices)
    offered_prices = prices[offered]
    for room in range(1, capacity + 1):
        fits = np.searchsorted(offered, room, side="right")
        value[room] = value[room - 1]
        if fits:
            gains = value[room - offered[:fits]] + offered_prices[:fits]
            best = gains.argmax()
            if gains[best] > value[room]:
                value[room], last[room] = gains[best], offered[best]
    # Room that the best filling leaves unused leads on to the next smaller room.
    used = np.maximum.accumulate(np.where(last > 0, np.arange(capacity + 1), 0))
    out = []
    for length in offered:
        room, pieces = capacity - length, [length]
        while used[room]:
            room = used[room]
            pieces.append(last[room])
            room -= last[room]
        out.append(np.sort(pieces)[::-1])
    return out


def fractional_configurations(demand: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Approximately solve the configuration linear program by multiplicative weights.

    The program asks for the fewest sequences, counted in fractions of
    configurations, that cover `demand[l]` pieces of every length l. Each round
    prices the lengths, takes the best configuration for every length still in
    demand, and raises the price of lengths that the plan so far covers least.
    """
    lengths = np.flatnonzero(demand)
    prices = np.zeros(capacity + 1)
    prices[lengths] = lengths / capacity
    plan: dict[tuple[int, ...], float] = {}
    covered = np.zeros(capacity + 1)
    for turn in range(1, PRICE_ROUNDS + 1):
        missing = np.maximum(demand * turn / PRICE_ROUNDS - covered, 0)
        for config in reversed(best_configurations(prices, capacity)):
            kinds, copies = np.unique(config, return_counts=True)
            amount = (missing[kinds] / copies).min()
            if amount > 0:
                key = tuple(config.tolist())
                plan[key] = plan.get(key, 0.0) + amount
                covered[kinds] += amount * copies
                missing[kinds] -= amount * copies
        short = 1 - covered[lengths] / (demand[lengths] * turn / PRICE_ROUNDS)
        prices[lengths] *= np.exp(PRICE_STEP * short / turn**0.5)
    return plan


def best_fit(demand: np.ndarray, capacity: int) -> dict[tuple[int, ...], int]:
    """Best-fit decreasing over a histogram: equal sequences are filled as one group."""
    groups: dict[int, dict[tuple[int, ...], int]] = {}
    done: dict[tuple[int, ...], int] = {}

    def put(config: tuple[int, ...], count: int) -> None:
        room = capacity - sum(config)
        kept = groups.setdefault(room, {}) if room else done
        kept[config] = kept.get(config, 0) + count

    for length in np.flatnonzero(demand)[::-1].tolist():
        left = int(demand[length])
        for room in sorted(r for r in groups if r >= length):
            while left and groups[room]:
                config, count = groups[room].popitem()
                each = min(room // length, left)
                filled = min(count, left // each)
                put(config + (length,) * each, filled)
                if count > filled:
                    groups[room][config] = groups[room].get(config, 0) + count - filled
                left -= filled * each
            if not left:
                break
        each = capacity // length
        if left // each:
            put((length,) * each, left // each)
        if left % each:
            put((length,) * (left % each), 1)
    for kept in groups.values():
        for config, count in kept.items():
            done[config] = done.get(config, 0) + count
    return done


def plan_sequences(demand: np.ndarray, capacity: int) -> dict[tuple[int, ...], int]:
    """Whole numbers of sequences by configuration that hold exactly `demand[l]` pieces of length l.

    The fractional plan is rounded down, without the configurations that waste more
    than its average, and best-fit decreasing packs what is left.
    """
    fractions = fractional_configurations(demand, capacity)
    wasted = sum((capacity - sum(c)) * x for c, x in fractions.items())
    most = wasted / max(sum(fractions.values()), 1)
    whole = {c: int(x + 1e-9) for c, x in fractions.items() if x + 1e-9 >= 1 and capacity - sum(c) <= most}
    rest = demand.copy()
    for config, count in whole.items():
        np.subtract.at(rest, np.array(config), count)
    for config, count in best_fit(rest, capacity).items():
        whole[config] = whole.get(config, 0) + count
    return whole


def planned_seats(spark: SparkSession, plan: dict[tuple[int, ...], int]) -> DataFrame:
    """Every seat of every sequence: (length, seat, sequence_id, offset).

    The sequences of each configuration are spread evenly over the whole run, and ids
    follow that order. Seats of one length are numbered in the order of their sequences, so
    consecutive pieces of any length come to sit in sequences that are close together.
    Only the configurations come from the driver; their sequences are made in the tasks.
    """
    parts = [
        (list(config), [sum(config[:i]) for i in range(len(config))], first, min(first + PLAN_ROWS, count) - 1, count)
        for config, count in plan.items()
        for first in range(0, count, PLAN_ROWS)
    ]
    configs = spark.createDataFrame(parts, "lengths array<long>, offsets array<long>, first long, last long, count long")
    turns = configs.select("lengths", "offsets", "count", F.explode(F.sequence("first", "last")).alias("turn"))
    # Configurations start at different points, or all that occur once would meet in the middle.
    start = F.pmod(F.xxhash64("lengths"), F.lit(1 << 20)) / (1 << 20)
    spread = _evenly(((F.col("turn") + start) / F.col("count") * POSITIONS).cast("long"), POSITIONS)
    sequences = number_rows(turns.withColumn("spread", spread), [], "spread")
    seats = sequences.select(
        F.col("row_rank").alias("sequence_id"), F.inline(F.arrays_zip(F.col("lengths").alias("length"), F.col("offsets").alias("offset")))
    )
    total = sum(plan.values())
    return number_rows(seats.withColumn("spread", _evenly(F.col("sequence_id"), total)), ["length"], "spread").select(
        "length", F.col("row_rank").alias("seat"), "sequence_id", "offset"
    )


def _evenly(number: Column, end: int) -> Column:
    """Numbers from 0 to `end` as keys for number_rows(): in the same order, over all 64 bits."""
    return F.shiftleft(number * F.lit((1 << 62) // (end + 1)), 2)


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, order: str | None = None
) -> DataFrame:
    """Pack all documents into as few sequences of at most `capacity` tokens as possible.

    Documents are tokenised (`tokenizer` is the path of a byte-level tokenizer's JSON
    file, readable on every machine), ended by `end_id` and, only if longer than
    `capacity`, cut. The pieces are written once to the checkpoint folder. Only
    the histogram of their lengths, `capacity` numbers, goes to the driver, which
    plans how many sequences hold which lengths. Every piece then finds its place
    from its number among the pieces of its length.

    `order` names a column of whole numbers from 0: sequences then follow the documents in
    that order, so that a mixture of sources holds in every stretch of sequences. Without it,
    documents are shuffled by hash.

    NULL and empty texts are pieces of one token; repeated rows and rows without
    doc_id are packed like any other; an empty table gives no rows.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    pieces = token_pieces(documents, tokenizer, capacity, end_id, order).checkpoint()
    demand, end = np.zeros(capacity + 1, dtype=np.int64), 0
    for row in pieces.groupBy("length").agg(F.count("*").alias("pieces"), F.max("place").alias("last")).collect():
        demand[row["length"]] = row["pieces"]
        end = max(end, row["last"] or 0)
    seats = planned_seats(spark, plan_sequences(demand, capacity))
    spread = _evenly(F.col("place"), end) if order else F.xxhash64("doc_id", "piece", "ids_crc32")
    numbered = number_rows(pieces.withColumn("spread", spread), ["length"], "spread").withColumnRenamed("row_rank", "seat")
    return numbered.join(seats, ["length", "seat"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
