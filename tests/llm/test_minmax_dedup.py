import random

import numpy as np

from medalla.llm import minmax_dedup

DOCS = "doc_id long, text string, row string, root string"


def brute_set(text, k):
    words = bytes(text or "", "utf-8").lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_groups(texts, k, percent):
    sets, root = [brute_set(t, k) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [len(s) for s in sets], root


def found(spark, texts, percent=85, ids=None):
    """Texts made up for the test, with extra columns whose names clash with inner ones."""
    rows = [(k if ids is None else ids[k], text, "x", "y") for k, text in enumerate(texts)]
    return minmax_dedup.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(5), 5, percent).collect()


def edited(words, rng, count):
    words = list(words)
    for _ in range(count):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_are_those_of_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \t", "one", "ONE", "one two three", "One two  three", "one two three four five"]
    for size in (6, 20, 60, 200):
        for _ in range(6):
            base = [f"w{rng.randrange(500)}" for _ in range(size)]
            texts += [edited(base, rng, n) for n in (0, 0, 1, 1, 2, 3, 5)]
    # One crowd around a text, whose members are mostly near it but not near each other.
    base = [f"c{k}" for k in range(150)]
    texts += [edited(base, rng, n % 4) for n in range(150)]
    sizes, roots = brute_groups(texts, 5, 85)
    assert len(set(roots)) > 60
    rows = {r.doc_id: r for r in found(spark, texts)}
    assert [rows[k].n_shingles for k in range(len(texts))] == sizes
    assert [rows[k].component_id for k in range(len(texts))] == roots


def test_two_crowds_in_one_band_are_told_apart(spark):
    """Two groups are half alike, so they share bands, but only a text between them would connect them."""
    rng = random.Random(1)
    same, left, right = ([f"{part}{k}" for k in range(100)] for part in "abc")
    texts = [edited(same + left, rng, n % 3) for n in range(60)] + [edited(same + right, rng, n % 3) for n in range(60)]
    assert [r.component_id for r in sorted(found(spark, texts), key=lambda r: r.doc_id)] == [0] * 60 + [60] * 60


def test_odd_tables(spark):
    assert found(spark, [], ids=[]) == []
    text = "a b c d e f g"
    rows = found(spark, [text, text, text, text, "other", None, None], ids=[7, 7, None, 3, None, None, 9])
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, rows), key=key) == [(3, 3, 3), (7, 3, 3), (7, 3, 3), (9, 0, 9), (None, 0, None), (None, 1, None), (None, 3, 3)]
    long = " ".join(f"w{k}" for k in range(200_000))
    assert sorted((r.n_shingles, r.component_id) for r in found(spark, [long, long + " more"])) == [(199_996, 0), (199_997, 0)]


def test_bands_of_similar_sets(spark):
    """Sets at the least similarity hardly ever miss each other: expected are below one in a million."""
    rng, missed = np.random.default_rng(3), 0
    for _ in range(300):
        hashes = rng.integers(0, 1 << 63, 374, dtype=np.uint64)
        a, b = minmax_dedup.signature(hashes[:346]), minmax_dedup.signature(hashes[28:])
        same = (a == b)[: minmax_dedup.BANDS * minmax_dedup.BAND_VALUES].reshape(minmax_dedup.BANDS, -1)
        missed += not same.all(axis=1).any()
    assert missed == 0
