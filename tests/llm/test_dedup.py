"""Exact copies, near copies and repeated spans against brute force on small tables."""

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rockledger.llm import exact_dedup, repeated_spans, simhash_dedup
from rockledger.llm.components import connected_components


def test_exact_copies_match_plain_grouping(documents, odd_rows):
    rng = random.Random(3)
    rows = odd_rows + [(100 + i, f"copy {rng.choice('aaaaaaabcdefg')}") for i in range(300)]
    got = exact_dedup.exact_copies(documents(rows), counters=4).collect()
    groups = {}
    for row in rows:
        normal = re.sub(r"[ \t-\r]+", " ", row[1] or "")
        groups.setdefault(hashlib.sha256(normal.encode()).hexdigest(), []).append(row[0])
    assert len(got) == len(rows)
    for row in got:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
    kept = [r for r in got if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_dropping_exact_copies_keeps_all_columns_and_one_row_per_text(documents, odd_rows):
    table = documents(odd_rows).withColumn("kept", F.lit("mine")).withColumn("digest", F.lit(1))
    got = exact_dedup.drop_exact_copies(table)
    assert got.columns == table.columns
    texts = [re.sub(r"[ \t-\r]+", " ", r.text or "") for r in got.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[ \t-\r]+", " ", r[1] or "") for r in odd_rows})


def test_misra_gries_keeps_every_frequent_value():
    import pandas as pd

    rng = random.Random(1)
    values = [b"hot"] * 400 + [bytes([rng.randrange(256), rng.randrange(256)]) for _ in range(1000)]
    rng.shuffle(values)
    batches = (pd.DataFrame({"digest": values[i : i + 50]}) for i in range(0, len(values), 50))
    (summary,) = exact_dedup.misra_gries(batches, 4)
    assert len(summary) <= 4 and b"hot" in set(summary["digest"])


def test_fingerprint_follows_its_definition():
    text = "The quick BROWN fox\njumps over the lazy dog, É stays"
    words = re.findall(r"[^ \t-\r]+", text.replace("T", "t").replace("BROWN", "brown"))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(text) == bits
    assert simhash_dedup.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash_dedup.fingerprint(" \n") == 0


def _groups(codes, distance):
    label = list(range(len(codes)))
    for i, code in enumerate(codes):
        for j in np.flatnonzero(np.bitwise_count(codes ^ code) <= distance):
            a, b = label[i], label[j]
            label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def test_trie_join_finds_every_group(spark):
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 2**63, 60).astype(np.uint64)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False)) for c in codes for _ in range(3)]
    codes = np.unique(np.concatenate([codes, np.array([*near, 0, 1, 3, 7, 15, 2**64 - 1], np.uint64)]))
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "bits long")
    for distance in (0, 1, 2, 3):
        found = connected_components(simhash_dedup.near_links(table, distance)).toPandas()
        got = {frozenset(g) for g in found.groupby("root")["node"].apply(list)}
        label = _groups(codes, distance)
        members = {}
        for code, group in zip(codes.view(np.int64).tolist(), label, strict=True):
            members.setdefault(group, set()).add(code)
        assert got == {frozenset(g) for g in members.values() if len(g) > 1}


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(chain).collect()
    assert len(rows) == 501 and {r.root for r in rows} == {0}
    assert connected_components(chain.limit(0)).count() == 0


def test_near_copies_of_odd_rows(documents, odd_rows):
    got = simhash_dedup.near_copies(documents(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    component = {r.doc_id: r.component_id for r in got}
    assert component[2] == 1 and component[8] == 7
    assert component[3] == component[4] == component[5] == 3
    assert {r.fingerprint for r in got if r.doc_id in (3, 4, 5)} == {"0" * 16}
    table = documents(odd_rows)
    kept = simhash_dedup.drop_near_copies(table)
    assert kept.columns == table.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 2 not in ids and 8 not in ids and ids.count(9) == 1 and None in ids


def _removed(rows):
    """The bytes that stay, by comparing all strings of 50 bytes."""
    first = {}
    order = sorted((2**63 if i is None else i, (t or "").encode()) for i, t, *_ in rows)
    for doc_id, text in order:
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], doc_id)
    out = []
    for doc_id, text in order:
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < doc_id:
                gone[p : p + 50] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return sorted(out)


def test_repeated_spans_match_brute_force(documents, odd_rows, monkeypatch):
    rng = random.Random(9)
    passages = ["".join(rng.choices("ab cdé", k=rng.randint(45, 120))) for _ in range(12)]
    rows = [(i, "".join(rng.choice([*passages, "xyz", str(rng.random())]) for _ in range(rng.randint(0, 6)))) for i in range(200)]
    rows += [(500, "a" * 49), (501, "a" * 50), (502, "a" * 300), (503, "b" + "a" * 50)]
    rows += [(i and i + 600, text and text[:3000]) for i, text, *_ in odd_rows]
    for block in (4_000, 8 << 20):
        monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", block)
        got = repeated_spans.remove_repeats(documents(rows)).collect()
        assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == _removed(rows)
        assert all(r.kept_sha256 == hashlib.sha256(bytes(r.kept)).hexdigest() for r in got)


def test_a_frequent_phrase_in_different_surroundings_spreads_over_buckets(documents):
    rng = random.Random(4)

    def around() -> str:
        return "".join(rng.choices("abcdefghij", k=60))

    blocks = repeated_spans.text_blocks(documents([(i, around() + "one phrase that all texts hold" + around()) for i in range(300)]))
    shared = repeated_spans.shared_anchors(blocks.checkpoint())
    answers = shared.groupBy("block").agg(F.collect_list(F.struct("bucket", "shared")).alias("answers"))
    found = repeated_spans.earlier_windows(blocks.join(answers, "block"))
    assert found.select("bucket").distinct().count() > 100


def test_empty_tables_give_no_rows(documents):
    empty = documents([(1, "x")]).filter("false")
    assert exact_dedup.exact_copies(empty).count() == 0
    assert simhash_dedup.near_copies(empty).count() == 0
    assert repeated_spans.remove_repeats(empty).count() == 0
