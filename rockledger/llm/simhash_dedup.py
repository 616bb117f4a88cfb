"""Near-duplicate documents: SimHash fingerprints joined over a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rockledger.llm.components import connected_components
from rockledger.llm.rows import only_rows, text_key
from rockledger.llm.tokenizing import text_batches
from rockledger.session import checkpoint_root

BITS = 64
HASH_SEED = 42
#: Node pairs that a task looks at together.
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased; words are runs of anything but ASCII white space. Bit i
    is set if it is set in over half of the shingles' XXH64 hashes. A text with fewer words
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()  # of bytes, only ASCII characters change or separate
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(np.append(0, sizes[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = (starts + sizes)[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends.tolist(), strict=True)), "<u8", n
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 4096):
        part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_key and `bits`, the fingerprint as a signed 64-bit number."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_batches(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            columns = {c: part.column(c) for c in ("doc_id", "text_key")}
            yield pa.RecordBatch.from_pydict(columns | {"bits": pa.array(bits.view(np.int64))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(
        sketch, f"doc_id {kind}, text_key long, bits long"
    )


def trie_links(codes: np.ndarray, top_bits: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in `codes` at most `distance` bits apart, below equal top nodes.

    `codes` is sorted and without repeats, so the nodes of its binary trie are ranges. The
    walk starts from each node at depth `top_bits` paired with itself and goes
    down both nodes of a pair together. Where they take different branches the
    number of differing bits grows, and beyond `distance` the pair is dropped with
    all below it. Pairs of single codes are settled by their remaining bits.
    """
    shift = np.uint64(BITS - top_bits)
    starts = np.flatnonzero(np.append(True, np.diff(codes >> shift) != 0)) if len(codes) else np.array([], int)
    ends = np.append(starts[1:], len(codes)) if len(codes) else starts
    many = ends - starts > 1
    root = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, many]
    todo = [(top_bits, root)]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            todo += [(depth, pairs[:, PAIRS_AT_ONCE:]), (depth, pairs[:, :PAIRS_AT_ONCE])]
            continue
        a, a_end, b, b_end, apart = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            left, right = a[single], b[single]
            near = (left != right) & (np.bitwise_count(codes[left] ^ codes[right]) <= distance)
            yield left[near], right[near]
            a, a_end, b, b_end, apart = pairs[:, ~single]
        if not len(a) or depth == BITS:
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)

        def middle(start: np.ndarray, end: np.ndarray, bit: np.uint64 = bit) -> np.ndarray:
            """The first position in each range whose code has the bit set."""
            wanted = (codes[start] & ~(bit | (bit - np.uint64(1)))) | bit
            return np.clip(np.searchsorted(codes, wanted), start, end)

        a_mid, b_mid, same = middle(a, a_end), middle(b, b_end), a == b
        branches = [
            np.stack([a, a_mid, b, b_mid, apart]),
            np.stack([a_mid, a_end, b_mid, b_end, apart]),
            np.stack([a, a_mid, b_mid, b_end, apart + 1]),
            np.stack([a_mid, a_end, b, b_mid, apart + 1])[:, ~same],
        ]
        down = np.concatenate(branches, axis=1)
        alone = (down[0] == down[2]) & (down[1] - down[0] == 1)
        down = down[:, (down[1] > down[0]) & (down[3] > down[2]) & (down[4] <= distance) & ~alone]
        if down.shape[1]:
            todo.append((depth + 1, down))


def spanning_links(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of `size` positions, the smallest position that the links connect it to."""
    label = np.arange(size)
    for left, right in links:
        while True:
            low = np.minimum(label[left], label[right])
            high = np.maximum(label[left], label[right])
            if (low == high).all():
                break
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label = label[label]
    return label


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints `bits` at most `distance` bits apart.

    The 64 bits are cut into distance + 1 segments. Two near fingerprints agree
    in one segment at least, so each fingerprint enters one trie per segment,
    turned so that this segment leads, and only nodes below an equal leading
    segment are paired. Subtrees are dealt to tasks by trie and leading segment.
    A task returns each fingerprint once per trie at most, linked to the first of
    its local group, however many pairs the group has.
    """
    segments = distance + 1
    turns = [BITS * i // segments for i in range(segments)]
    widths = [b - a for a, b in zip(turns, [*turns[1:], BITS], strict=True)]
    turned = F.array(
        *(
            F.struct(
                F.lit(i).alias("trie"),
                F.shiftleft("bits", t).bitwiseOR(F.shiftrightunsigned("bits", BITS - t) if t else F.lit(0)).alias("code"),
            )
            for i, t in enumerate(turns)
        )
    )
    subtree = F.shiftrightunsigned("code", BITS - min(widths))
    tries = distinct.select(F.inline(turned)).repartition("trie", subtree)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"trie": [], "code": []}, dtype="int64"), *batches])
        for trie, group in rows.groupby("trie"):
            codes = np.sort(group["code"].to_numpy(np.int64).view(np.uint64))
            first = spanning_links(len(codes), trie_links(codes, widths[trie], distance))
            linked = np.flatnonzero(first != np.arange(len(codes)))
            turn, back = np.uint64(turns[trie]), np.uint64((BITS - turns[trie]) % BITS)
            bits = (codes >> turn) | (codes << back) if turn else codes
            yield pd.DataFrame({"a": bits[first[linked]].view(np.int64), "b": bits[linked].view(np.int64)})

    return tries.mapInPandas(join, "a long, b long")


def near_copies(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most `distance` bits.

    Returns doc_id, text_key, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable. NULL and empty texts have fingerprint 0 and are linked like
    any other; repeated rows share their component; a component without any
    doc_id has a NULL id; an empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(classes.select("bits"), distance))
    joined = classes.join(roots, classes["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    names = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = joined.join(names, "root").select(F.col("bits").alias("class_bits"), "component_id")
    return prints.join(components, F.col("bits") == F.col("class_bits")).select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The documents with one of each group of near copies, with all their columns.

    The document with the smallest doc_id stays. Where a group has no doc_id at
    all, or several texts under its smallest, the text with the smallest hash stays.
    """
    groups = near_copies(documents, shingle_words, distance)
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    unnamed = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    stay = groups.groupBy("component_id", unnamed.alias("unnamed_group")).agg(F.min(first).alias("stay"))
    return only_rows(documents, stay.select("stay.doc_id", "stay.text_key"))
