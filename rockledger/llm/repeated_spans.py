"""Byte spans that repeat across documents, found by a logarithmic family of suffix indexes.

Any 50 equal bytes hold the same anchor: the 20 bytes whose hash is smallest in
them. So only the suffixes around anchors are indexed, about one position in sixteen,
and no repeat of 50 bytes is missed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import count as counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rockledger.session import checkpoint_root

SPAN = 50
ANCHOR = 20
#: How many windows of SPAN bytes hold a given anchor.
WINDOWS = SPAN - ANCHOR + 1
REACH = SPAN - ANCHOR
#: Windows around an anchor are compared in pieces of text; all windows of a piece share its middle CORE bytes.
PIECE_WINDOWS = 16
PIECE = SPAN + PIECE_WINDOWS - 1
CORE = SPAN - PIECE_WINDOWS + 1
BLOCK_BYTES = 8 << 20
BUCKET_BITS = 10
ROWS_AT_ONCE = 1 << 12
#: Windows that form a batch of the index.
BATCH_WINDOWS = 1 << 20
#: Windows that a task indexes together; larger buckets are indexed in parts.
INDEXED_WINDOWS = 1 << 23
MIX, TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    return x ^ (x >> np.uint64(29))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of all windows of `width` bytes along the last axis.

    Hashes of 1, 2, 4, ... bytes are combined pairwise, so a window costs a few
    operations whatever its width.
    """
    powers = {1: _mixed(data.astype(np.uint64) + np.uint64(1))}
    size = 1
    while 2 * size <= width:
        h = powers[size]
        powers[2 * size] = _mixed(h[..., :-size] * TURN + h[..., size:])
        size *= 2
    total = data.shape[-1] - width + 1
    out, at = powers[size][..., :total], size
    while at < width:
        size = 1 << ((width - at).bit_length() - 1)
        out = _mixed(out * TURN + powers[size][..., at : at + total])
        at += size
    return out


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """64-bit hash of each row of bytes."""
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64)
    h = np.zeros(len(rows), np.uint64)
    for word in words.T:
        h = _mixed(h * TURN + word + np.uint64(1))
    return _mixed(h)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors: the places that are smallest in some window of SPAN bytes."""
    at, hashes = [], []
    step = 1 << 18
    for start in range(0, len(data) - SPAN + 1, step):
        # A stretch decides for the anchors of the windows that start in it.
        h = window_hashes(data[start : start + step + SPAN - 1], ANCHOR)
        low = _sliding(h, WINDOWS, np.minimum)
        edge = np.zeros(WINDOWS - 1, np.uint64)
        chosen = np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), WINDOWS, np.maximum) == h)
        at.append(chosen + start)
        hashes.append(h[chosen])
    if not at:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate(at), return_index=True)
    return places, np.concatenate(hashes)[first]


class Block:
    """The texts of some documents, one after another."""

    def __init__(self, text: bytes, sizes: np.ndarray) -> None:
        self.data = np.frombuffer(text, np.uint8)
        self.sizes = sizes
        self.ends = np.cumsum(sizes)
        places, hashes = anchors(self.data)
        self.doc = np.searchsorted(self.ends, places, side="right")
        whole = places + ANCHOR <= self.ends[self.doc]
        order = np.argsort(hashes[whole], kind="stable")
        self.places, self.hashes, self.doc = (x[whole][order] for x in (places, hashes, self.doc))

    def cuts(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash bucket starts in a sorted array of hashes."""
        buckets = hashes >> np.uint64(64 - BUCKET_BITS)
        return np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))[: len(hashes)]

    def room(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes before each chosen anchor, and from it on, its windows may use.

        A window belongs to the smallest anchor in it, so an anchor's windows end
        where the document does or where they would take in a smaller anchor. Equal
        windows have equal smallest anchors, so each is indexed once and none is missed.
        """
        doc = self.doc[chosen]
        after = self.ends[doc] - self.places[chosen]
        left, right = self.smaller_neighbours()
        before = np.minimum(self.sizes[doc] - after, left[chosen] - 1)
        return np.minimum(before, REACH), np.minimum(np.minimum(after, right[chosen] + ANCHOR - 1), SPAN)

    def smaller_neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Distances to the nearest anchor with a smaller hash on the left and on the right, REACH + 1 at most."""
        order = np.argsort(self.places, kind="stable")
        places, hashes = self.places[order], self.hashes[order]
        found = []
        for side in (-1, 1):
            distance = np.full(len(places), REACH + 1)
            waiting = np.arange(len(places))
            step = side
            while len(waiting):
                waiting = waiting[(waiting + step >= 0) & (waiting + step < len(places))]
                gap = np.abs(places[waiting + step] - places[waiting])
                waiting, gap = waiting[gap <= REACH], gap[gap <= REACH]
                smaller = hashes[waiting + step] < hashes[waiting]
                distance[waiting[smaller]] = gap[smaller]
                waiting = waiting[~smaller]
                step += side
            by_hash = np.empty_like(distance)
            by_hash[order] = distance
            found.append(by_hash)
        return found[0], found[1]


class Pieces:
    """The text pieces that hold the windows of a block's chosen anchors, equal ones asked about once.

    A piece goes to the bucket of its core. Equal windows lie at the same place of equal cores, so they
    meet there, while a frequent anchor in different surroundings spreads over many buckets.
    Of equal pieces in a block only the one in the first document is in question: the others repeat it.
    """

    def __init__(self, block: Block, chosen: np.ndarray, documents: np.ndarray) -> None:
        before, after = block.room(chosen)
        starts, first, last, owner = [], [], [], []
        for back in range(PIECE_WINDOWS - 1, REACH + PIECE_WINDOWS, PIECE_WINDOWS):
            low = np.maximum(back - before, 0)
            high = np.minimum(back - np.maximum(SPAN - after, 0), PIECE_WINDOWS - 1)
            some = low <= high
            starts.append(block.places[chosen[some]] - back)
            first.append(low[some])
            last.append(high[some])
            owner.append(documents[block.doc[chosen[some]]])
        self.starts, low, high, self.documents = (np.concatenate(x) for x in (starts, first, last, owner))
        padded = np.concatenate([np.zeros(PIECE, np.uint8), block.data, np.zeros(PIECE, np.uint8)])
        text = np.lib.stride_tricks.sliding_window_view(padded, PIECE)[self.starts + PIECE]
        column = np.arange(PIECE)
        text[(column < low[:, None]) | (column >= high[:, None] + SPAN)] = 0
        buckets = row_hashes(text[:, PIECE_WINDOWS - 1 :][:, :CORE]) >> np.uint64(64 - BUCKET_BITS)
        self.own = ((2 << high) - (1 << low)).astype(np.uint16)
        equal = row_hashes(np.column_stack([text, low.astype(np.uint8), high.astype(np.uint8)]))
        order = np.argsort(equal)
        order = order[np.argsort(buckets[order].astype(np.uint16), kind="stable")]
        new = np.append(True, equal[order][1:] != equal[order][:-1])[: len(order)]
        heads = np.flatnonzero(new)
        self.group = np.empty(len(order), np.int64)
        self.group[order] = np.cumsum(new) - 1
        self.asked = order[heads]
        self.earliest = np.minimum.reduceat(self.documents[order], heads) if len(heads) else self.documents
        self.text, self.buckets = text[self.asked], buckets[self.asked].astype(np.int32)

    def found(self, answers: np.ndarray) -> np.ndarray:
        """For every piece, which of its windows start in an earlier document, from the answers for those asked about."""
        return answers[self.group] | np.where(self.documents > self.earliest[self.group], self.own, np.uint16(0))


class IndexFamily:
    """Sorted window indexes of doubling sizes: (window hash, smallest document).

    A new batch becomes a level of its own; while the last level is at least half as
    large as the one before, the two are merged. So each entry is merged
    a logarithmic number of times, and a search visits few levels.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, documents: np.ndarray) -> None:
        """Take in windows; BATCH_WINDOWS of them make a batch."""
        self.waiting.append((hashes, documents))
        if sum(len(h) for h, _ in self.waiting) >= BATCH_WINDOWS:
            self.close_batch()

    def close_batch(self) -> None:
        """Index the windows taken in since the last batch, and merge levels."""
        if not self.waiting:
            return
        hashes, documents = (np.concatenate(x) for x in zip(*self.waiting, strict=True))
        self.waiting = []
        self.levels.append(self._index(hashes, documents))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) >= len(self.levels[-2][0]):
            (h1, d1), (h2, d2) = self.levels.pop(), self.levels.pop()
            self.levels.append(self._index(np.concatenate([h1, h2]), np.concatenate([d1, d2])))

    @staticmethod
    def _index(hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(hashes, kind="stable")
        hashes, documents = hashes[order], documents[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))[: len(hashes)]
        return hashes[starts], np.minimum.reduceat(documents, starts) if len(starts) else documents

    def seen_before(self, hashes: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Whether each window also starts in a document with a smaller number."""
        found = np.zeros(len(hashes), bool)
        for level, first in self.levels:
            if len(level):
                at = np.minimum(np.searchsorted(level, hashes), len(level) - 1)
                found |= (level[at] == hashes) & (first[at] < documents)
        return found


def text_blocks(documents: DataFrame) -> DataFrame:
    """Pack whole texts into blocks: block, doc_ids, sizes (bytes of each text), text (compressed)."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        numbers = counter(TaskContext.get().partitionId() << 32)
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            text = b"".join(texts)
            return pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([next(numbers)], pa.int64()),
                    "doc_ids": pa.array([ids], pa.list_(id_type)),
                    "sizes": pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                    "text": pa.array([pa.compress(text, codec="zstd", asbytes=True)], pa.binary()),
                }
            )

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pydict()
                for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                    ids.append(doc_id)
                    texts.append((text or "").encode())
                    size += len(texts[-1])
                    if size >= BLOCK_BYTES:
                        yield block()
                        ids, texts, size = [], [], 0
        if ids:
            yield block()

    return documents.select("doc_id", "text").mapInArrow(
        build, f"block long, doc_ids array<{kind}>, sizes array<long>, text binary"
    )


def _opened(row: object) -> Block:
    sizes = np.array(row.sizes, np.int64)
    text = pa.decompress(row.text, int(sizes.sum()), codec="zstd", asbytes=True) if sizes.sum() else b""
    return Block(text, sizes)


def _document_numbers(ids: list) -> np.ndarray:
    """Documents by doc_id; those without come after all others."""
    last = np.iinfo(np.int64).max
    return np.array([last if i is None or i != i else int(i) for i in ids], np.int64)


def shared_anchors(blocks: DataFrame) -> DataFrame:
    """Which anchors of each block occur in two documents at least: (block, bucket, shared)."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = _opened(row)
                hashes, first = np.unique(block.hashes, return_index=True)
                low = np.minimum.reduceat(block.doc, first) if len(first) else first
                high = np.maximum.reduceat(block.doc, first) if len(first) else first
                cuts = block.cuts(hashes)
                yield pd.DataFrame(
                    {
                        "block": row.block,
                        "bucket": (hashes[cuts] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32),
                        "hashes": [x.tobytes() for x in np.split(hashes, cuts[1:])][: len(cuts)],
                        "several": [x.tobytes() for x in np.split(low != high, cuts[1:])][: len(cuts)],
                    }
                )

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["block", "bucket", "hashes", "several"]), *batches])
        for bucket, asked in rows.groupby("bucket"):
            hashes = np.frombuffer(b"".join(asked["hashes"]), np.uint64)
            several = np.frombuffer(b"".join(asked["several"]), bool)
            _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
            shared = (times + np.bincount(place, several) > 1)[place]
            stops = np.cumsum([len(h) // 8 for h in asked["hashes"]])
            yield pd.DataFrame(
                {
                    "block": asked["block"].astype("int64"),
                    "bucket": np.int32(bucket),
                    "shared": [np.packbits(x).tobytes() for x in np.split(shared, stops[:-1])],
                }
            )

    asked = blocks.select("block", "sizes", "text").mapInPandas(
        ask, "block long, bucket int, hashes binary, several binary"
    )
    return asked.repartition("bucket").mapInPandas(answer, "block long, bucket int, shared binary")


def _chosen(block: Block, answers: list) -> np.ndarray:
    """The positions, in the block's anchor order, of the anchors that other documents share."""
    hashes, place = np.unique(block.hashes, return_inverse=True)
    cuts = block.cuts(hashes)
    sizes = np.diff(np.append(cuts, len(hashes)))
    parts = sorted(answers, key=lambda a: a["bucket"])
    bits = [np.unpackbits(np.frombuffer(a["shared"], np.uint8), count=n) for a, n in zip(parts, sizes, strict=True)]
    return np.flatnonzero(np.concatenate(bits)[place]) if bits else np.zeros(0, np.int64)


def earlier_windows(blocks: DataFrame) -> DataFrame:
    """For each piece around shared anchors, which of its windows start in a document with a smaller id.

    `blocks` also has `answers`, the block's rows of shared_anchors(). Returns
    (block, bucket, found) with one 16-bit mask per piece that the block asks about: bit i
    stands for the window that starts i bytes after the piece does.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = _opened(row)
                pieces = Pieces(block, _chosen(block, row.answers), _document_numbers(row.doc_ids))
                cuts = np.flatnonzero(np.append(True, pieces.buckets[1:] != pieces.buckets[:-1]))[: len(pieces.buckets)]
                parts = [np.split(x, cuts[1:]) for x in (pieces.text, pieces.own[pieces.asked], pieces.earliest)]
                packed = [
                    (len(p[0]), pa.compress(b"".join(x.tobytes() for x in p), codec="zstd", asbytes=True))
                    for p in zip(*parts, strict=True)
                ][: len(cuts)]
                sizes, packed = zip(*packed, strict=True) if packed else ((), ())
                yield pd.DataFrame({"block": row.block, "bucket": pieces.buckets[cuts], "pieces": sizes, "packed": packed})

    def opened(row: object) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = row.pieces
        raw = np.frombuffer(pa.decompress(row.packed, n * (PIECE + 10), codec="zstd", asbytes=True), np.uint8)
        own, documents = raw[n * PIECE :][: 2 * n].tobytes(), raw[n * (PIECE + 2) :].tobytes()
        return raw[: n * PIECE].reshape(n, PIECE), np.frombuffer(own, np.uint16), np.frombuffer(documents, np.int64)

    def windows(text: np.ndarray, own: np.ndarray, documents: np.ndarray) -> Iterator[tuple]:
        """Hashes of all windows, whether they are the piece's own, and the documents."""
        for at in range(0, len(text), ROWS_AT_ONCE):
            rows = slice(at, at + ROWS_AT_ONCE)
            inside = (own[rows, None] >> np.arange(PIECE_WINDOWS, dtype=np.uint16)) & 1 == 1
            yield window_hashes(text[rows], SPAN), inside, documents[rows]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["block", "bucket", "pieces", "packed"]), *batches])
        weights = np.uint16(1) << np.arange(PIECE_WINDOWS, dtype=np.uint16)
        for _, bucket in rows.groupby("bucket"):
            text, own, documents = (np.concatenate(x) for x in zip(*map(opened, bucket.itertuples()), strict=True))
            masks = np.zeros(len(text), np.uint16)
            # Pieces with equal cores stay together, so every piece is indexed in one part only.
            parts = 1 + PIECE_WINDOWS * len(text) // INDEXED_WINDOWS
            part_of = row_hashes(text[:, PIECE_WINDOWS - 1 :][:, :CORE]) % np.uint64(parts) if parts > 1 else np.zeros(len(text))
            for part in range(parts):
                chosen = np.flatnonzero(part_of == part)
                family = IndexFamily()
                for hashes, inside, owner in windows(text[chosen], own[chosen], documents[chosen]):
                    family.add(hashes[inside], np.repeat(owner, inside.sum(axis=1)))
                family.close_batch()
                found = []
                for hashes, inside, owner in windows(text[chosen], own[chosen], documents[chosen]):
                    earlier = np.zeros(inside.shape, np.uint16)
                    earlier[inside] = family.seen_before(hashes[inside], np.repeat(owner, inside.sum(axis=1)))
                    found.append(earlier @ weights)
                masks[chosen] = np.concatenate([np.zeros(0, np.uint16), *found])
            stops = np.cumsum(bucket["pieces"].to_numpy(np.int64))
            found = [m.tobytes() for m in np.split(masks, stops[:-1])]
            yield pd.DataFrame({"block": bucket["block"], "bucket": bucket["bucket"], "found": found})

    sent = blocks.mapInPandas(send, "block long, bucket int, pieces int, packed binary")
    return sent.repartition("bucket").mapInPandas(search, "block long, bucket int, found binary")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    Texts are UTF-8 bytes; NULL counts as empty. Repeats inside one document stay, as do
    those shared only by rows with the same doc_id; rows without doc_id come last.
    Matches are judged on the input, by 64-bit hashes of the 50 bytes. An empty table gives no rows.

    Texts are packed into blocks once, in a table bucketed by block, so that later steps
    join it without moving texts. Blocks then exchange packed arrays with hash buckets: first
    anchors, to find those in several documents, then the pieces of text around these (see Pieces),
    which each bucket indexes batch by batch (see IndexFamily).

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes).
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    name = f"text_blocks_{uuid.uuid4().hex[:12]}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text_blocks(documents).write.bucketBy(parts, "block").saveAsTable(name)
    blocks = spark.table(name)

    def gathered(rows: DataFrame, value: str, to: str) -> DataFrame:
        return rows.groupBy("block").agg(F.collect_list(F.struct("bucket", value)).alias(to))

    answers = gathered(shared_anchors(blocks), "shared", "answers").checkpoint()
    found = gathered(earlier_windows(blocks.join(answers, "block")), "found", "windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pandas().iloc[0]
                block = _opened(row)
                gone = np.zeros(len(block.data) + 1, np.int64)
                if row["windows"] is not None:
                    numbers = _document_numbers(batch.column("doc_ids")[i].as_py())
                    pieces = Pieces(block, _chosen(block, row["answers"]), numbers)
                    ordered = sorted(row["windows"], key=lambda w: w["bucket"])
                    masks = pieces.found(np.frombuffer(b"".join(w["found"] for w in ordered), np.uint16))
                    for at in range(PIECE_WINDOWS):
                        starts = pieces.starts[(masks >> np.uint16(at)) & 1 == 1] + at
                        np.add.at(gone, starts, 1)
                        np.add.at(gone, starts + SPAN, -1)
                covered = np.cumsum(gone[:-1]) > 0
                out = []
                for start, end in zip(block.ends - block.sizes, block.ends, strict=True):
                    inside = covered[start:end]
                    kept = block.data[start:end][~inside].tobytes()
                    spans = np.count_nonzero(np.diff(inside.astype(np.int8), prepend=0) == 1)
                    out.append((end - start, end - start - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
                names = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_ids")[i].values} | dict(zip(names, map(pa.array, zip(*out, strict=True)), strict=True))
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        blocks.join(answers, "block", "left")
        .join(found, "block", "left")
        .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )
