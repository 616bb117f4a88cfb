"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

from rockledger.llm import spelling_variants as variants


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter, by trying all of them."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    low = Counter("".join(c.lower() if c < "\x80" else c for c in r) for r in runs)
    words = {w: n for w, n in low.items() if len(w) >= 5 and n >= 3}
    forms, out = {}, {}
    for w, n in words.items():
        close = sorted((-words[v], v) for v in words if near(v, w))
        best = close[0] if close and -close[0][0] >= 2 * n else None
        forms[w] = best and best[1]
        out[w] = (n, len(close), best and -best[0])
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *out[w])
    return out


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    base = ["".join(rng.choice("abcqéÉ") for _ in range(rng.randrange(4, 8))) for _ in range(60)]
    long = "xy" * 20 + "z" * 30
    base += [long, long[:-1], long[:50] + "q" + long[51:], long + "q", "z" * 31, "z" * 32, "z" * 33, "z" * 34]
    base += [w[:i] + w[i + 1 :] for w in base[:20] for i in (1, 3)] + [w[:2] + "b" + w[2:] for w in base[:20]]
    shares = [1 / (1 + i) for i in range(len(base))]
    texts = [" ".join(w.replace("a", rng.choice("aA")) for w in rng.choices(base, shares, k=90)) for _ in range(60)]
    return [*texts, None, "", "12 ,.", texts[0], texts[0], "z" * 20_000]


def test_variants_equal_brute_force(spark, documents):
    texts = made_up_texts(1)
    want = expected(texts)
    table = documents([(i, t) for i, t in enumerate(texts)]).withColumnRenamed("lang", "word").withColumnRenamed("source", "n")
    assert {r.word: tuple(r[1:]) for r in variants.spelling_variants(table).collect()} == want
    assert any(root != form for form, root, *_ in want.values() if form) and len(want) > 60


def test_subtrees_in_blocks(spark, monkeypatch):
    words = expected(made_up_texts(2))
    table = spark.createDataFrame([(w, r[2]) for w, r in words.items()], "word string, n long")
    monkeypatch.setattr(variants, "TASK_WORDS", 4)
    got = sorted((r.word, r.near, r.near_n) for r in variants.near_words(table).collect())
    assert got == sorted((a, b, words[b][2]) for a in words for b in words if near(a, b))


def test_no_words(documents):
    assert variants.spelling_variants(documents([])).count() == 0
    assert variants.spelling_variants(documents([(1, "one two"), (None, None)])).count() == 0
