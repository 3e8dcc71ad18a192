import hashlib
import os
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medalla.llm import near_dedup, packing, queries, sharding

DOCS = "doc_id long, text string, shard string, length string"


def docs(spark, texts):
    """Texts made up for the test, with extra columns whose names clash with results."""
    return spark.createDataFrame([(k, text, "x", "y") for k, text in enumerate(texts)], DOCS)


@pytest.mark.parametrize("total", [0, 1, 2, 5, 17, 101, 1000])
def test_permutation_is_one_to_one(spark, total):
    got = [r[0] for r in spark.range(total).select(sharding.permuted(F.col("id"), total, 7)).collect()]
    assert sorted(got) == list(range(total))
    assert total < 100 or got != sorted(got)


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = spark.range(100).selectExpr("if(id % 3 = 0, null, id) doc_id", "id other", "'x' shard")
    first = sharding.assign_shards(rows, ["doc_id"], 7, seed=3).collect()
    assert len(first) == 100
    slots = {s: sorted(r.slot for r in first if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} <= {14, 15}
    again = sharding.assign_shards(rows.repartition(5), ["doc_id"], 7, seed=3).collect()
    place = lambda found: {r.doc_id: (r.shard, r.slot) for r in found if r.doc_id is not None}
    assert place(first) == place(again)
    assert sharding.assign_shards(rows.limit(0), ["doc_id"], 7).count() == 0


def brute_fingerprint(text, k):
    words = bytes(text or "", "utf-8").lower().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(v >> bit & 1 for v in values) * 2 > len(values))


def brute_groups(prints, distance):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(prints):
        for j in range(i):
            if (x ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprint_follows_its_definition():
    for text in [None, "", "One", "a b c", "ÀB c D e\x0bf\tg", "x y " * 40, "the cat sat on the mat and the dog sat too"]:
        assert near_dedup.simhash(text, 4) % 2**64 == brute_fingerprint(text, 4)


@pytest.mark.parametrize("distance", [1, 3, 4, 7])
def test_close_pairs_are_complete(spark, distance):
    rng = np.random.default_rng(distance)
    values = [int(x) for x in rng.integers(0, 2**63, 60)]
    for x in values[:50]:
        for _ in range(2):
            for bit in rng.choice(63, rng.integers(1, distance + 3), replace=False):
                x ^= 1 << int(bit)
            values.append(x)
    values = sorted(set(values))
    prints = spark.createDataFrame([(v, v) for v in values], "fingerprint long, crowd long")
    got = {frozenset((r.a, r.b)) for r in near_dedup.close_pairs(prints, distance).collect()}
    assert got == {frozenset((x, y)) for x in values for y in values if 0 < (x ^ y).bit_count() <= distance}


def test_repeated_fingerprints_are_not_gathered_for_a_join(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("crowd")).checkpoint()
    plan = near_dedup.close_pairs(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_values_around_crowded_fingerprints_are_not_gathered_for_a_join(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "checkpointed", lambda df: df)
    prints = spark.range(1000).select(F.col("id").alias("fingerprint")).checkpoint()
    plan = near_dedup._crowds(prints, 4)._jdf.queryExecution().executedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join [value" in line)
    assert "SortMergeJoin" in join


def test_crowded_and_chained_fingerprints_form_one_group(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "with_fingerprint", lambda docs, words: docs.select("doc_id", "fingerprint"))
    around = [0b1011 << 40 ^ (1 << i) ^ (1 << j) for i in range(30) for j in range(i)]  # 435 values around one
    chain = [sum(1 << bit for bit in range(k)) << 20 for k in range(0, 40, 4)]
    prints = around + chain + [-1, -1, (1 << 62) | 77]
    rows = spark.createDataFrame([(1000 - k, x) for k, x in enumerate(prints)], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows, 4, 4).collect()}
    groups = brute_groups([x % 2**64 for x in prints], 4)
    least = {}
    for k, g in enumerate(groups):
        least[g] = min(least.get(g, 9999), 1000 - k)
    assert got == {1000 - k: least[g] for k, g in enumerate(groups)}


def test_near_duplicate_groups_of_texts(spark):
    base = " ".join(f"w{k}" for k in range(400))
    texts = [base, base.upper(), base + " end", None, "", " \n", "another text here", "another text here", "x" * 100_000]
    got = near_dedup.near_duplicates(docs(spark, texts), 4, 4).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == [0, 0, 0, 3, 3, 3, 6, 6, 8]
    assert near_dedup.near_duplicates(docs(spark, texts).limit(0), 4, 4).count() == 0
    twice = docs(spark, texts[:2]).withColumn("doc_id", F.lit(None).cast("long"))
    assert [tuple(r) for r in near_dedup.near_duplicates(twice, 4, 4).select("component_id").collect()] == [(None,)] * 2


ODD_TEXTS = ["", None, " \n ", "it's DON'T x'sabc.", "áb é, ≠ a", "x<|endoftext|>y, <|startoftext|>", "İΣΑΣ ß 123 4a5b \x85 　z \x1c q",
             "日本語。 ok...", "\x00 \t\r\x0b", "ÀÉ!? ×÷ a-b_c'", "a" * 300 + ".", "word " * 9000, "$$$ ### 12.5%"]


def test_pieces_hold_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.token_pieces(docs(spark, ODD_TEXTS), queries.tokenizer_text(), 1, 4096, keep_ids=True).collect()
    for k, text in enumerate(ODD_TEXTS):
        mine = sorted((r for r in got if r.doc_id == k), key=lambda r: r.piece)
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(r.ids for r in mine) == ids.tobytes()
        assert [r.piece for r in mine] == list(range(len(mine)))
        assert [r.start for r in mine] == [4096 * r.piece for r in mine]
        assert all(r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) for r in mine)


def best_place(gaps, size, capacity):
    """The least sum of squared counts over all places, open sequences and a new one."""
    def cost(after):
        counts = {g: after.count(g) for g in after if g}
        return sum(n * n for n in counts.values())
    options = [cost([*gaps[:k], g - size, *gaps[k + 1 :]]) for k, g in enumerate(gaps) if g >= size]
    return min([*options, cost([*gaps, capacity - size])])


def test_each_document_goes_where_the_sum_of_squares_is_least():
    lengths = np.random.default_rng(1).integers(1, 21, 150)
    sequence, offset = packing.pack_lengths(lengths, 20)
    gaps = []
    for i in np.argsort(-lengths, kind="stable"):
        least = best_place(gaps, int(lengths[i]), 20)
        if sequence[i] == len(gaps):
            gaps.append(20)
        assert gaps[sequence[i]] == 20 - offset[i]
        gaps[sequence[i]] -= int(lengths[i])
        assert min(gaps) >= 0
        assert sum(gaps.count(g) ** 2 for g in set(gaps) if g) == least


def test_sequences_are_filled_without_gaps(spark):
    digest = lambda k: int(hashlib.md5(str(k).encode()).hexdigest(), 16)
    rows = spark.createDataFrame([(1, digest(k) % 300 + 1) for k in range(2000)], "doc_id long, length long")
    got = packing.pack(rows, 1000, rows_per_task=700).collect()
    assert sorted(r.length for r in got) == sorted(r.length for r in rows.collect())
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1000
    assert len(sequences) <= -(-sum(r.length for r in got) // 1000) + 3
    assert packing.pack(rows.limit(0), 1000).count() == 0
