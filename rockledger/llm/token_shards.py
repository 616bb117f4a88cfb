"""Token ids in searchable compressed files: a wavelet matrix per shard.

A shard file holds the ids of a range of documents in the order of their ids. Each of its
blocks is a wavelet matrix: one bit-plane for every bit of a token's code, each sorted
by the bits before it. The planes serve reading, counting and finding tokens, so no
second index is needed. A block is laid out as:

    8 bytes  WAVELET1
    4 bytes  length of the directory; 4 bytes each: length of every plane that the directory lists
    the directory: an Arrow stream with the columns and metadata of `Block`
    the planes, compressed, then a line feed
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from rockledger.llm.packing import ChunkIds
from rockledger.session import checkpoint_root

MAGIC = b"WAVELET1"
#: Tokens in one wavelet matrix; bounds the memory of a task.
BLOCK_TOKENS = 1 << 22
#: Bytes of text in one shard file.
SHARD_BYTES = 1 << 25
LEAST_SHARD_BYTES = 1 << 20
#: Bytes of text that are tokenised at a time, and words whose ids a worker remembers.
BATCH_BYTES = 1 << 22
REMEMBERED_WORDS = 700_000
#: New words that are encoded as one text.
WORDS_AT_ONCE = 1 << 15
CODEC = pa.Codec("zstd", compression_level=1)
STRIDE = 1 << 15
#: Bits that a rank directory entry covers, and a mask for each place in them.
SPAN = 512
BELOW = np.packbits(np.tri(SPAN, k=-1, dtype=bool), axis=1, bitorder="little").view("<u8")


class WordIds:
    """The ids of texts by the tokenizers library, gathered from those of their words.

    Every distinct word of a batch is looked up once. As ids never join characters across a single space,
    unknown words are encoded together, as one text; texts with further white space at
    the ends of words are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.encoder = ChunkIds(path)
        self.known: dict[str, int] = {}
        self.pool = np.array([], "<u4")
        self.ends = np.zeros(1, np.int64)

    def entries(self, words: list[str]) -> np.ndarray:
        """The number of each of some distinct words; new ones are encoded and remembered."""
        if len(self.known) > REMEMBERED_WORDS:  # the first ones met are the most frequent
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
            self.ends = self.ends[: len(self.known) + 1].copy()
            self.pool = self.pool[: self.ends[-1]].copy()
        found = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            found[missing] = np.arange(len(missing)) + len(self.known)
            self.learn([words[i] for i in missing.tolist()])
        return found

    def learn(self, new: list[str]) -> None:
        """Add new words with their ids; words that end in white space have none."""
        plain = np.array([w != "" and not w[-1].isspace() for w in new])
        sizes = np.zeros(len(new), np.int64)
        if plain.any():
            words = [w for w, fits in zip(new, plain.tolist(), strict=True) if fits]
            parts = [self.encode(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
            sizes[plain] = [n for _, part in parts for n in part]
            self.pool = np.concatenate([self.pool, *(ids for ids, _ in parts)])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """All ids of some words, each with a space before it, and how many each has."""
        ids = np.frombuffer(self.encoder.encode([" " + " ".join(words)])[0], "<u4")
        starts = np.flatnonzero(self.encoder.after_space[ids])
        if len(words) == 1:
            return ids, [len(ids)]
        if len(starts) == len(words):
            return ids, np.diff(starts, append=len(ids)).tolist()
        half = len(words) // 2  # one of them holds a special token or the sign for a space
        (left, a), (right, b) = self.encode(words[:half]), self.encode(words[half:])
        return np.concatenate([left, right]), a + b

    def batch(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        words = pc.split_pattern(texts, " ")
        named = words.flatten().dictionary_encode()
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        entry = self.entries(named.dictionary.to_pylist())[named.indices.to_numpy()]
        first = self.ends[entry]
        sizes = self.ends[entry + 1] - first
        joined = np.add.reduceat(sizes == 0, bounds[:-1]) > 0
        heads = bounds[:-1]
        sizes[heads] = 0
        stops = np.cumsum(sizes)
        ids = self.pool[np.repeat(first - stops + sizes, sizes) + np.arange(stops[-1])]
        tails = np.split(ids, stops[bounds[1:-1] - 1])
        whole = np.flatnonzero(joined)
        starts = [w.as_py() for w in named.dictionary.take(named.indices.take(pa.array(heads)))]
        for row in whole.tolist():
            starts[row] = texts[row].as_py()
            tails[row] = ids[:0]
        encoded = self.encoder.encode(starts)
        return [np.concatenate([np.frombuffer(h, "<u4"), t]) for h, t in zip(encoded, tails, strict=True)]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of a tokenizer file, read once in each worker."""
    return WordIds(path)


def tokenised(batches: Iterable[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    """The id of every document and its token ids; NULL texts are empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            limit = (ends[start - 1] if start else 0) + BATCH_BYTES
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            ids = word_ids(tokenizer).batch(texts.slice(start, stop - start))
            yield from zip(batch.column("doc_id").slice(start, stop - start), ids, strict=True)
            start = stop


def stable_partition(ones: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values whose bit is 0, then those whose bit is 1, each in their order."""
    out = np.empty_like(values)
    low, high = 0, len(ones) - int(np.count_nonzero(ones))
    for start in range(0, len(ones), STRIDE):  # short stretches stay in the processor's cache
        bits, part = ones[start : start + STRIDE], values[start : start + STRIDE]
        zero, one = np.flatnonzero(~bits), np.flatnonzero(bits)
        out[low : low + len(zero)] = part.take(zero)
        out[high : high + len(one)] = part.take(one)
        low, high = low + len(zero), high + len(one)
    return out


class Plane:
    """One packed row of bits that counts and finds them."""

    def __init__(self, packed: np.ndarray, size: int) -> None:
        self.packed, self.size = packed, size

    @cached_property
    def spans(self) -> np.ndarray:
        padded = np.zeros(-(-(self.size + 1) // SPAN) * SPAN // 8, np.uint8)
        padded[: len(self.packed)] = self.packed
        return padded.view("<u8").reshape(-1, SPAN // 64)

    @cached_property
    def before(self) -> np.ndarray:
        """Ones before each span, and in all."""
        return np.concatenate([[0], np.cumsum(np.bitwise_count(self.spans).sum(axis=1, dtype=np.int64))])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    def get(self, places: np.ndarray) -> np.ndarray:
        return (self.packed[places >> 3] >> (places & 7).astype(np.uint8)) & 1

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many ones come before each place."""
        span = places // SPAN
        return self.before[span] + np.bitwise_count(self.spans[span] & BELOW[places % SPAN]).sum(axis=1, dtype=np.int64)

    def select(self, numbers: np.ndarray, bit: int) -> np.ndarray:
        """The places of the ones (or zeros) with these numbers, counted from 0."""
        before = self.before if bit else np.arange(len(self.before)) * SPAN - self.before
        span = np.searchsorted(before, numbers, side="right") - 1
        out = np.empty(len(numbers), np.int64)
        for start in range(0, len(numbers), STRIDE):
            part = span[start : start + STRIDE]
            bits = np.unpackbits(self.spans[part].view(np.uint8), axis=1, bitorder="little") == bit
            within = numbers[start : start + STRIDE] - before[part]
            out[start : start + STRIDE] = part * SPAN + (np.cumsum(bits, axis=1) > within[:, None]).argmax(axis=1)
        return out


class WaveletMatrix:
    """A sequence of token ids as bit-planes over their codes.

    `tokens` lists the distinct ids by falling frequency, so that a token's code is its index
    there and the first planes are nearly empty; `counts` says how often each occurs.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, planes: list[np.ndarray]) -> None:
        self.tokens, self.counts = tokens, counts
        self.size = int(counts.sum())
        self.planes = [Plane(p, self.size) for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids)
        tokens = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        code = np.zeros(len(counts), np.uint16 if len(tokens) <= 1 << 16 else np.uint32)
        code[tokens] = np.arange(len(tokens))
        codes, planes = code[ids], []
        for bit in reversed(range(int(len(tokens) - 1).bit_length())):
            ones = (codes & code.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            if bit:
                codes = stable_partition(ones, codes)
        return cls(tokens, counts[tokens], planes)

    @cached_property
    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """The codes in the order below the last plane, and where each starts there."""
        codes = np.arange(len(self.tokens))
        turned = np.zeros_like(codes)
        for bit in range(len(self.planes)):
            turned |= (codes >> bit & 1) << (len(self.planes) - 1 - bit)
        order = np.argsort(turned)
        starts = np.empty_like(order)
        starts[order] = np.cumsum(self.counts[order]) - self.counts[order]
        return order, starts

    def values(self) -> np.ndarray:
        """The whole sequence."""
        places = np.arange(self.size, dtype=np.uint32)
        for plane in self.planes:
            places = stable_partition(plane.bits(), places)
        order, _ = self.leaves
        out = np.empty(self.size, "<u4")
        out[places] = np.repeat(self.tokens[order], self.counts[order])
        return out

    def access(self, places: np.ndarray) -> np.ndarray:
        """The tokens at some places."""
        codes = np.zeros(len(places), np.int64)
        for plane in self.planes:
            bits, ones = plane.get(places), plane.rank(places)
            codes = codes << 1 | bits
            places = np.where(bits, self.size - plane.before[-1] + ones, places - ones)
        return self.tokens[codes]

    def count(self, token: int, stop: int | None = None) -> int:
        """How often a token occurs, before place `stop` if it is given."""
        code = np.flatnonzero(self.tokens == token)
        if not len(code):
            return 0
        if stop is None:
            return int(self.counts[code[0]])
        place = np.array([stop])
        for bit, plane in zip(reversed(range(len(self.planes))), self.planes, strict=True):
            ones = plane.rank(place)
            place = self.size - plane.before[-1] + ones if code[0] >> bit & 1 else place - ones
        return int(place[0] - self.leaves[1][code[0]])

    def find(self, token: int) -> np.ndarray:
        """The places of a token, in order."""
        code = np.flatnonzero(self.tokens == token)
        if not len(code):
            return np.array([], np.int64)
        places = self.leaves[1][code[0]] + np.arange(self.counts[code[0]])
        for bit, plane in enumerate(reversed(self.planes)):
            one = int(code[0] >> bit & 1)
            places = plane.select(places - (self.size - plane.before[-1]) * one, one)
        return places


class Block:
    """A wavelet matrix and its documents: their ids, how many tokens each has here, and whether the
    first one began in the block before."""

    def __init__(self, shard: int, doc_ids: pa.Array, lengths: np.ndarray, continued: bool, matrix: WaveletMatrix) -> None:
        self.shard, self.doc_ids, self.lengths, self.continued, self.matrix = shard, doc_ids, lengths, continued, matrix

    def to_bytes(self) -> bytes:
        columns = {"doc_id": self.doc_ids, "length": pa.array(self.lengths, pa.int64())}
        tokens = {"token": pa.array(self.matrix.tokens, pa.int64()), "count": pa.array(self.matrix.counts, pa.int64())}
        planes = [CODEC.compress(p.packed, asbytes=True) for p in self.matrix.planes]
        note = {"shard": str(self.shard), "continued": str(int(self.continued)), "tokens": _table_bytes(tokens, {})}
        directory = _table_bytes(columns, note)
        sizes = [len(directory), len(planes), *map(len, planes)]
        return b"".join([MAGIC, struct.pack(f"<{len(sizes)}I", *sizes), directory, *planes])

    @classmethod
    def read_all(cls, content: bytes) -> Iterator[Block]:
        """The blocks of a shard file."""
        at = 0
        while at < len(content):
            if content[at : at + 8] != MAGIC:
                raise ValueError("not a token shard")
            length, number = struct.unpack_from("<2I", content, at + 8)
            sizes = struct.unpack_from(f"<{number}I", content, at + 16)
            at += 16 + 4 * number
            table = pa.ipc.open_stream(content[at : at + length]).read_all()
            note = table.schema.metadata
            tokens = pa.ipc.open_stream(note[b"tokens"]).read_all()
            counts = tokens["count"].to_numpy()
            at += length
            planes = []
            for size in sizes:
                packed = CODEC.decompress(content[at : at + size], -(-int(counts.sum()) // 8), asbytes=True)
                planes.append(np.frombuffer(packed, np.uint8))
                at += size
            at += 1  # the line feed
            matrix = WaveletMatrix(tokens["token"].to_numpy(), counts, planes)
            ids = table["doc_id"].combine_chunks()
            yield cls(int(note[b"shard"]), ids, table["length"].to_numpy(), note[b"continued"] == b"1", matrix)


def _table_bytes(columns: dict[str, pa.Array], note: dict[str, str | bytes]) -> bytes:
    table = pa.table(columns).replace_schema_metadata(note)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _blocks(documents: Iterable[tuple[pa.Scalar, np.ndarray]], end_id: int) -> Iterator[Block]:
    """Cut a stream of tokenised documents into blocks."""
    shard, end = TaskContext.get().partitionId(), np.array([end_id], "<u4")
    ids: list[np.ndarray] = []
    doc_ids: list[pa.Scalar] = []
    lengths: list[int] = []
    held, continued = 0, False

    def block() -> Block:
        array = pa.array([d.as_py() for d in doc_ids], doc_ids[0].type)
        return Block(shard, array, np.array(lengths), continued, WaveletMatrix.build(np.concatenate(ids)))

    for doc_id, tokens in documents:
        rest, first = np.concatenate([tokens, end]), True
        while len(rest):
            taken = rest[: BLOCK_TOKENS - held]
            ids.append(taken)
            doc_ids.append(doc_id)
            lengths.append(len(taken))
            held, rest = held + len(taken), rest[len(taken) :]
            if len(ids) == 1:
                continued = not first
            first = False
            if held == BLOCK_TOKENS:
                yield block()
                ids, doc_ids, lengths, held = [], [], [], 0
    if ids:
        yield block()


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> None:
    """Tokenise all documents and write their ids, in the order of doc_id, as shard files.

    Every document is followed by `end_id`. Rows are dealt out by ranges of doc_id, NULL first;
    rows with equal ids follow each other in the order of a hash of their text. Each task writes one file
    through Spark, so the folder may be in any file system and a repeated task leaves no second copy. NULL texts
    are empty; an empty table gives no documents. The folder must not exist.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    even = 4 * documents.sparkSession.sparkContext.defaultParallelism
    shards = max(size // SHARD_BYTES, min(even, size // LEAST_SHARD_BYTES)) + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(tokenised(batches, tokenizer), end_id):
            yield pa.RecordBatch.from_pydict({"content": pa.array([block.to_bytes()], pa.binary())})

    ranges = documents.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(shards, "doc_id", "tie")
    blocks = ranges.sortWithinPartitions("doc_id", "tie").select("doc_id", "text").mapInArrow(write, "content binary")
    # The text writer puts the bytes of a string down as they are.
    blocks.select(F.col("content").cast("string").alias("value")).write.text(folder)


def _shard_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).filter("length > 0").select("content")


def _id_type(spark: SparkSession, folder: str) -> str:
    """The type of doc_id in the shards, from one of them."""

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for b in batches for c in b.column("content")):
            kind = from_arrow_type(next(Block.read_all(content.as_py())).doc_ids.type)
            yield pa.RecordBatch.from_pydict({"kind": [kind.simpleString()]})
            return

    # No limit(): it would gather a file of every partition in one task.
    found = _shard_files(spark, folder).mapInArrow(kinds, "kind string").first()
    return found["kind"] if found else "long"


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of shards: shard, first (ids before it in the shard), doc_id, ids.

    `ids` holds little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for b in batches for c in b.column("content")):
            first, open_id, open_ids = 0, None, []
            for block in Block.read_all(content.as_py()):
                ids = np.split(block.matrix.values(), np.cumsum(block.lengths)[:-1])
                for row, (doc_id, tokens) in enumerate(zip(block.doc_ids, ids, strict=True)):
                    if open_ids and not (row == 0 and block.continued):
                        yield document(block.shard, first, open_id, open_ids)
                        first += sum(map(len, open_ids))
                        open_ids = []
                    open_id = doc_id
                    open_ids.append(tokens)
            yield document(block.shard, first, open_id, open_ids)

    def document(shard: int, first: int, doc_id: pa.Scalar, parts: list[np.ndarray]) -> tuple:
        return shard, first, doc_id, b"".join(p.tobytes() for p in parts)

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in read(batches):
            rows.append(row)
            size += len(row[3])
            if len(rows) == 1000 or size > 1 << 24:
                yield as_batch(rows)
                rows, size = [], 0
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        shard, first, doc_id, ids = zip(*rows, strict=True)
        return pa.RecordBatch.from_pydict(
            {
                "shard": pa.array(shard, pa.int32()),
                "first": pa.array(first, pa.int64()),
                "doc_id": pa.array([d.as_py() for d in doc_id], doc_id[0].type),
                "ids": pa.array(ids, pa.binary()),
            }
        )

    kind = _id_type(spark, folder)
    return _shard_files(spark, folder).mapInArrow(batched, f"shard int, first long, doc_id {kind}, ids binary")


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the whole run of ids, read back from the shards.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32.
    """
    checkpoint_root(spark)
    read = read_tokens(spark, folder).select(
        "doc_id", "shard", "first", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    found = read.checkpoint()
    earlier = Window.orderBy("in_shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy(F.col("shard").alias("in_shard")).agg(F.sum("n_tokens").alias("size"))  # one row for each file
    starts = sizes.select("in_shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))
    start = (F.col("shard_start") + F.col("first")).alias("start")
    return found.join(starts, F.col("shard") == F.col("in_shard")).select("doc_id", start, "n_tokens", "ids_crc32")


def find_tokens(spark: SparkSession, folder: str, tokens: list[int]) -> DataFrame:
    """Every occurrence of some token ids: token, doc_id, position in the document.

    Only their bits are followed through the planes; texts are not decoded.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for b in batches for c in b.column("content")):
            earlier = 0  # tokens of the open document in blocks before
            for block in Block.read_all(content.as_py()):
                starts = np.cumsum(block.lengths) - block.lengths
                shift = np.zeros_like(starts)
                shift[0] = earlier if block.continued else 0
                for token in tokens:
                    places = block.matrix.find(token)
                    row = np.searchsorted(starts, places, side="right") - 1
                    if len(places):
                        yield pa.RecordBatch.from_pydict(
                            {
                                "token": pa.array(np.full(len(places), token)),
                                "doc_id": block.doc_ids.take(pa.array(row)),
                                "position": pa.array(places - starts[row] + shift[row]),
                            }
                        )
                earlier = int(block.lengths[-1] + shift[-1])

    return _shard_files(spark, folder).mapInArrow(find, f"token long, doc_id {_id_type(spark, folder)}, position long")
