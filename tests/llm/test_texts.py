"""Token counts, packing, quality rules, mixing, shards, page texts and the language model."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rockledger.llm import language_model, main_text, packing, quality_rules, sharding, source_mixing, tokenizing

SYMBOLS = [*"aabbccth  ''sdtTΣσçÇé12٣½İı\n\t\x1c\x85\xa0中😀~!?.,ﬁ", "<|endoftext|>", "<|startoftext|>", "the", "'re", "aaaa", "ing", "  "]


def _random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(SYMBOLS, k=rng.randint(0, 40))) for _ in range(count)]


def test_token_counts_equal_the_library(documents, odd_rows):
    path = tokenizing.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(i, t) for i, t in enumerate([*_random_texts(3000), "a" * 5000, *(r[1] for r in odd_rows)])]
    got = {r.doc_id: r for r in tokenizing.count_tokens(documents(rows), path).collect()}
    for doc_id, text in rows:
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        row = got[doc_id]
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (expected, len((text or "").encode()), expected > 2048)


def test_packing_places_every_token_once(documents, odd_rows):
    path = tokenizing.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*_random_texts(600), *(r[1] for r in odd_rows)]
    got = packing.pack_documents(documents(list(enumerate(texts))), path, capacity=256).toPandas()
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = got[got["doc_id"] == doc_id].sort_values("piece")
        assert pieces["piece"].tolist() == list(range(len(pieces)))
        assert pieces["length"].sum() == len(ids) and len(pieces) == -(-len(ids) // 256)
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    seated = got.sort_values(["sequence_id", "offset"])
    ends = seated.groupby("sequence_id")["length"].cumsum()
    assert (seated["offset"] == ends - seated["length"]).all() and ends.max() <= 256
    assert got["sequence_id"].nunique() <= 1.01 * -(-got["length"].sum() // 256) + 1


def test_sequences_follow_the_mixture(spark, documents):
    rng = random.Random(3)
    table = documents([(i, "word " * rng.randint(1, 60), "big" if i % 5 else "small") for i in range(4000)])
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = source_mixing.mixed_documents(table, weights, position="place")
    path = tokenizing.tokenizer_file("byte_bpe_50k.json")
    packed = packing.pack_documents(mixed, path, capacity=256, order="place").join(table.select("doc_id", "source"), "doc_id").toPandas()
    assert len(packed) == 4000
    first = packed[packed["sequence_id"] < packed["sequence_id"].max() // 4]
    assert abs((first["source"] == "small").mean() - 0.5) < 0.05


def test_packing_plan_serves_the_demand_exactly():
    rng = np.random.default_rng(2)
    demand = np.bincount(rng.integers(20, 101, 3000), minlength=101)
    plan = packing.plan_sequences(demand, 100)
    held = np.zeros(101, int)
    for config, count in plan.items():
        assert sum(config) <= 100
        np.add.at(held, np.array(config), count)
    assert (held == demand).all()


def test_quality_measures_match_plain_python(documents, odd_rows):
    rng = random.Random(4)
    made = [(100 + i, "".join(rng.choices(["a ", "b ", "c#", "\n", " d", "<e>", "é\t"], k=rng.randint(0, 60)))) for i in range(200)]
    rows = odd_rows + made
    got = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in quality_rules.judge_documents(documents(rows)).collect()}
    expected = set()
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if times[w] > 1:
                covered.update(range(i, i + 5))
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected.add((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed))
    assert got == expected


def test_host_boilerplate_is_removed_and_depleted_documents_go(documents):
    notice = "This notice stands on every page of the host and says nothing at all"
    own = [f"Page {i} tells its own story with words{i} that no other page{i} has, in full length{i}" for i in range(40)]
    rows = [(i, f"{text}\n{notice}", "host") for i, text in enumerate(own)]
    rows += [(100, f"{notice}\nend", "host"), (101, notice, "other host"), (102, None, None)]
    rows += [(200 + i, "A text with copies counts once for its lines however many there are", "host") for i in range(30)]
    table = documents(rows).withColumn("kept", F.lit("mine")).withColumn("removed", F.lit(0))
    got = {r.doc_id: r for r in quality_rules.clean_documents(table).collect()}
    assert quality_rules.clean_documents(table).columns == table.columns
    assert [got[i].text for i in range(40)] == own
    assert all(got[i].n_chars == len(own[i]) for i in range(40))
    assert 100 not in got and 101 in got and 102 not in got and all(200 + i in got for i in range(30))


def test_long_notices_are_boilerplate_too(documents):
    own = [" ".join(f"own{i}x{k}" for k in range(30)) for i in range(40)]
    long_line = " ".join(f"term{i}" for i in range(60))
    rows = [(i, f"{text}\n{long_line}", "host") for i, text in enumerate(own)]
    rows.append((100, f"{long_line}\nend", "host"))
    got = {r.doc_id: r.text for r in quality_rules.clean_documents(documents(rows)).collect()}
    assert got == dict(enumerate(own))


def test_boilerplate_does_not_hide_in_a_large_source(documents):
    menu = "Home News Contact"
    texts = [" ".join(f"own{i}x{k}" for k in range(12)) for i in range(6000)]
    rows = [(i, f"{text}\n{menu}" if i < 15 else text, "large" if i < 2000 else f"host {i % 40}") for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in quality_rules.clean_documents(documents(rows)).collect()}
    assert got == dict(enumerate(texts))


def test_slots_stay_within_one_block_of_every_exact_share(spark):
    shares = {"a": 5.0, "b": 3.3, "c": 0.01, None: 1.0, "d": 1.7}
    weights = spark.createDataFrame(list(shares.items()), "source string, weight double")
    blocks = source_mixing.lane_timing(weights).crossJoin(spark.range(30_000).withColumnRenamed("id", "block"))
    table = blocks.select("source", source_mixing.block_slot(F.col("block")).alias("slot")).orderBy("slot").limit(50_000).toPandas()
    assert table["slot"].is_unique
    for source, weight in shares.items():
        served = np.cumsum(table["source"].isna() if source is None else table["source"] == source)
        assert np.abs(served - np.arange(1, len(table) + 1) * weight / sum(shares.values())).max() < 1


def test_every_source_has_its_own_weight(spark, documents):
    table = documents([(i, f"text {i}", f"host {i % 150}") for i in range(600)])
    weights = source_mixing.tempered_weights(table)
    assert {(r.source, r.weight) for r in weights.collect()} == {(f"host {i}", 2.0) for i in range(150)}
    order = source_mixing.mix_sources(table, weights, block_rows=1).orderBy("position").toPandas()
    served = np.array([np.cumsum(order["source"] == f"host {i}") for i in range(150)])
    assert len(order) == 600 and np.abs(served - np.arange(1, 601) / 150).max() < 1.01
    with pytest.raises(Exception, match="no weight for source host"):
        source_mixing.mix_sources(table, weights.filter("source != 'host 7'")).collect()


def test_mixing_keeps_every_document_and_the_weights(spark, documents, odd_rows):
    rows = [(i, f"text {i}", "big" if i % 3 else "small") for i in range(3000)] + odd_rows
    table = documents(rows).withColumn("lane", F.lit(1)).withColumn("slot", F.lit(2))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 0.5)], "source string, weight double")
    mixed = source_mixing.mix_sources(table, weights, block_rows=4)
    order = mixed.orderBy("position").toPandas()
    assert len(order) == len(rows) and order["position"].is_unique
    first = order["source"].head(500).value_counts()
    assert abs(first["big"] - first["small"]) <= 8
    out = source_mixing.mixed_documents(table, weights, block_rows=4)
    assert out.columns == table.columns and out.count() == len(rows)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 100, 1000])
def test_shards_have_equal_rows_and_no_gaps(documents, count):
    table = documents([(i if i % 50 else None, f"t{i % 90}") for i in range(count + 1)]).limit(count) if count else documents([(1, "")]).limit(0)
    got = sharding.shard_documents(table, 8).toPandas()
    assert len(got) == count
    sizes = [sorted(got[got["shard"] == s]["slot"]) for s in range(8)]
    assert all(s == list(range(len(s))) for s in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1


def test_shards_do_not_depend_on_partitions(documents, odd_rows):
    table = documents([(i, f"t{i}") for i in range(500)])
    first = sharding.shard_documents(table, 8).orderBy("doc_id").collect()
    assert first == sharding.shard_documents(table.repartition(7), 8).orderBy("doc_id").collect()


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News of the day</a></li></ul></nav>
<div class="ad">Buy this now</div><article><h1>A title</h1><p>First &amp; second <b>bo</b>ld
words.<br>After a break.</p><aside>Not this</aside><p>The end &eacute;.</article>
<div class="comments"><p>I liked this page a lot, thank you for it</p></div><footer>Imprint</footer></body></html>"""


def test_main_text_of_made_up_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "<p>only text"), (1, "u", PAGE)], "page_id long, url string, html string")
    weights = main_text.learn_weights(pages)
    got = main_text.extract_main_text(pages, weights).collect()
    text = "A title First & second bold words. After a break. The end é."
    assert sorted(r.text for r in got) == ["", "", text, text, "only text"]
    assert all(r.n_chars == len(r.text) for r in got)
    unmarked = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert main_text.main_text(unmarked, weights) == text
    assert main_text.extract_main_text(pages.limit(0), {}).count() == 0


def test_rare_containers_keep_their_weight(spark):
    parts = "".join(f'<div class="part{i}">{"word " * 9}</div>' for i in range(6000))
    terms = '<div class="terms">These made-up terms hold</div>'
    pages = spark.createDataFrame([(1, "u", f"<article>{parts}</article>{terms}")], "page_id long, url string, html string")
    weights = main_text.learn_weights(pages)
    assert weights.get("text div terms", 1.0) < 0 < weights.get("text div part5999", -1.0)
    assert main_text.main_text(f'<div class="part7">Some news of today</div>{terms}', weights) == "Some news of today"


def test_names_of_sections_do_not_decide(spark):
    parts = "".join(f'<section class="{c}"><p>About {c} and more of it.</p></section>' for c in ("related-work", "side-effects", "share-price"))
    notes = '<p class="comment">Great post, I agree with it all!</p><p class="cookie-notice">We use cookies on this made-up site.</p>'
    page = f"<body><article><p>First words of it.</p>{parts}</article>{notes}</body>"
    pages = spark.createDataFrame([(1, "u", page)] * 3, "page_id long, url string, html string")
    weights = main_text.learn_weights(pages)
    text = "First words of it. About related-work and more of it. About side-effects and more of it. About share-price and more of it."
    assert main_text.main_text(page, weights) == text
    assert main_text.main_text(page.replace("article>", "div>"), weights) == text


def test_best_run_equals_trying_all_runs():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.randrange(-4, 5) for _ in range(rng.randrange(9))]
        start, end = main_text.best_run(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))])


def test_headings_stay_and_menus_go(spark):
    rows = [(i, f"text {i} says something of its own\n" + ("Results\n" if i < 11 else "") + ("Home | About\n" if i % 20 == 0 else "")) for i in range(2000)]
    lines = quality_rules.hashed_lines(spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s")))
    found = {r["hash"] for r in quality_rules.boilerplate_lines(lines).collect()}
    hashes = spark.range(1).select(*(F.xxhash64(quality_rules.normalised_line(F.lit(t))) for t in ("Results", "Home | About"))).first()
    assert found == {hashes[1]}


def test_language_model_beats_single_words_on_held_out_texts(documents, odd_rows):
    rng = random.Random(8)
    french, english = ["le", "la", "de", "chat", "eau"], ["the", "of", "cat", "water", "and"]
    rows = [(i, " ".join(rng.choices(rng.choice([french, english]), k=60))) for i in range(100, 500)] + odd_rows
    held_out = F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))
    got = language_model.score_documents(documents(rows), held_out).collect()
    counts = Counter()
    for doc_id, text, *_ in rows:
        if doc_id is None or doc_id % 7 != 2:
            counts.update([*(text or "").encode().lower().split(), b"\n"])
    total, kinds = sum(counts.values()), len(counts)
    texts = {(i, len((t or "").encode().split()) + 1): (t or "").encode().lower().split() + [b"\n"] for i, t, *_ in rows}
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id, r.n_tokens]
        assert r.train_tokens == total and r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
    held = [r for r in got if r.held_out and 100 <= (r.doc_id or 0) < 500]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert language_model.score_documents(documents(rows).limit(0), held_out).count() == 0


def test_language_model_learns_which_word_follows_which(documents):
    """In these made-up texts each word has two successors; all end alike, so that endings tell nothing."""
    rng = random.Random(5)
    rows = []
    for i in range(1000):
        at, words = rng.randrange(200), []
        for _ in range(60):
            words.append(f"w{at}xx")
            at = (at * 7 + rng.choice([1, 90])) % 200
        rows.append((i, " ".join(words)))
    held = language_model.score_documents(documents(rows), F.col("doc_id") % 7 == 2).filter("held_out").collect()
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_language_model_probabilities_add_up_to_one(documents):
    """Every known word as a held-out text's first word, and one unknown word for each shared leaf."""
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in range(20)]
    blocks = language_model.token_blocks(documents([(i, " ".join(rng.choices(words, k=50))) for i in range(200)]), F.lit(False))
    blocks = blocks.checkpoint()
    tree = language_model.Tree.for_tokens(200 * 51)
    known = language_model.vocabulary(language_model.word_totals(blocks, tree), tree)
    model = language_model.Model(known, language_model.train(blocks, known))
    leaves = np.flatnonzero(known.leaf_words + (np.arange(2 * tree.single) >= tree.single))
    before = np.repeat(rng.getrandbits(60) * np.ones((4, 1), np.uint64), len(leaves), axis=1)
    assert known.words == len(words) + 1 and known.tokens == 200 * 51
    assert np.exp(model.log_probabilities(before, leaves)).sum() == pytest.approx(1, abs=1e-4)
    shared = leaves[leaves >= tree.single]
    unknown = np.exp(known.shares(shared, np.zeros(len(shared))))
    assert unknown * (known.leaf_tokens + known.leaf_words + 1)[shared] == pytest.approx(1)
