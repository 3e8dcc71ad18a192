"""Finds passages of benchmark items in documents, by SimHash windows of each item's size.

A window that resembles an item shares at least one shingle with it. So windows are laid only where a document has a
shingle of some item, at that shingle's place in the item. Their fingerprints are looked up in an index of the items'
fingerprints, and similarity of the shingles themselves decides.

All work is on arrays inside each document's row; only windows with a shared shingle leave it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.llm.common import checkpointed, let

SHINGLE_WORDS = 5
_NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"
#: The low bits of a word's or shingle's number hold its letters, the others its hash.
_WEIGHT = 255
#: 64 bits in 8 blocks: within 23 differing bits, some block has 2 at most.
_BLOCKS, _BLOCK_BITS, _BLOCK_ERRORS = 8, 8, 2
RADIUS = _BLOCKS * (_BLOCK_ERRORS + 1) - 1
#: Items and item shingles that are broadcast at once (under 100 MB); larger sets are searched in blocks.
_ITEMS_AT_ONCE, _SHINGLES_AT_ONCE = 5_000, 500_000
#: Shingles in a part of a document, at least.
_PART = 256


def _weight(value: Column) -> Column:
    return F.coalesce(value.bitwiseAND(_WEIGHT), F.lit(0))


def _numbered(weight: Column, *hashed: Column) -> Column:
    return F.xxhash64(*hashed).bitwiseAND(~_WEIGHT).bitwiseOR(weight)


def with_shingles(rows: DataFrame, key: str) -> DataFrame:
    """`key` and `shingles`: the numbers of a text's five-word shingles, in order.

    Words are runs of letters and digits, whatever their case. A text with fewer words is one shingle; one without
    words has none.
    """
    longest = _WEIGHT // SHINGLE_WORDS

    def numbers(words: Column) -> Column:
        return F.transform(words, lambda w: _numbered(F.least(F.length(w), F.lit(longest)).cast("long"), w))

    def shingles(words: Column) -> Column:
        def at(start: Column) -> Column:
            parts = [F.get(words, start + k) for k in range(SHINGLE_WORDS)]
            return _numbered(sum((_weight(p) for p in parts[1:]), _weight(parts[0])), *parts)

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))), at)

    words = F.array_remove(F.split(F.lower("text"), _NOT_WORD), "")
    found = let(numbers(words), lambda found: F.when(F.size(found) > 0, shingles(found)))
    return rows.select(key, found.alias("shingles"))


def fingerprint(shingles: Column) -> Column:
    """SimHash: a bit is set if it is set in more than half of the shingles (hashed again, as low bits hold weights)."""

    def majority(hashes: Column) -> Column:
        def with_bit(made: Column, place: Column) -> Column:
            count = F.aggregate(hashes, F.lit(0), lambda n, x: n + F.getbit(x, place).cast("int"))
            return F.when(2 * count > F.size(hashes), made.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))).otherwise(made)

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)

    return let(F.transform(shingles, lambda x: F.xxhash64(x)), majority)


def similarity(a: Column, b: Column) -> Column:
    """Letters of the shingles in both, as a share of the letters of the shingles in either."""
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda n, x: n + x.bitwiseAND(_WEIGHT))
    return total(F.array_intersect(a, b)) / total(F.array_union(a, b))


def _block(value: Column, k: int) -> Column:
    return F.shiftrightunsigned(value, k * _BLOCK_BITS).bitwiseAND((1 << _BLOCK_BITS) - 1)


def _index(items: DataFrame) -> DataFrame:
    """Each item under every block value that differs from its own in few bits."""
    near = [sum(1 << b for b in bits) for n in range(_BLOCK_ERRORS + 1) for bits in combinations(range(_BLOCK_BITS), n)]
    keys = F.array(*[F.struct(F.lit(k).alias("block"), _block(F.col("item_print"), k).bitwiseXOR(F.lit(x)).alias("value")) for k in range(_BLOCKS) for x in near])
    return items.select("item_id", "item_print", F.size("shingles").alias("size"), F.inline(keys))


def _matches(documents: DataFrame, items: DataFrame, longest: int, least: float) -> DataFrame:
    """doc_id, item_id and similarity of the windows that resemble one of `items`, whose size is bounded.

    Documents are looked through in parts, so that a very long one is never copied for each of its shingles. A part also
    holds what follows it up to the size of the longest item; a window belongs to the part in which it starts.
    """
    places = items.select(F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "shingle")).distinct()
    stride = max(longest, _PART)
    parts = let(F.col("shingles"), lambda all_: F.transform(F.sequence(F.lit(0), F.size(all_) - 1, F.lit(stride)), lambda at: F.slice(all_, at + 1, stride + longest)))
    cut = documents.where("shingles is not null").select("doc_id", F.posexplode(parts).alias("number", "part"))
    found = cut.select("doc_id", "number", "part", F.posexplode("part").alias("place", "shingle")).join(F.broadcast(places), "shingle")
    start = F.col("place") - F.col("at")
    own = found.where((start < stride) & ((start >= 0) | (F.col("number") == 0)))
    windows = own.select("doc_id", "size", F.slice("part", F.greatest(start, F.lit(0)) + 1, F.col("size")).alias("window")).distinct()
    printed = windows.withColumn("print", fingerprint(F.col("window")))
    blocks = F.array(*[F.struct(F.lit(k).alias("block"), _block(F.col("print"), k).alias("value")) for k in range(_BLOCKS)])
    sought = printed.select("*", F.inline(blocks))
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    # A pair that several blocks find counts once, at the first of them.
    first = F.coalesce(*[F.when(F.bit_count(_block(differing, k)) <= _BLOCK_ERRORS, k) for k in range(_BLOCKS)])
    pairs = sought.join(F.broadcast(_index(items)), ["size", "block", "value"]).where((F.bit_count(differing) <= RADIUS) & (F.col("block") == first))
    pairs = pairs.join(F.broadcast(items.select("item_id", "item_print", F.col("shingles").alias("item"))), ["item_id", "item_print"])
    alike = pairs.select("doc_id", "item_id", similarity(F.col("window"), F.col("item")).alias("similarity"))
    return alike.where(F.col("similarity") >= least)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, item_id and similarity (`least` to 1) for each document that holds a passage like a benchmark item.

    docs has doc_id and text, benchmark item_id and text. Null texts and texts without words match nothing, nor do
    items without an id. An item of
    fewer than five words matches only documents that consist of the same words. Rows that repeat an id count as one
    document or item, with the best similarity of any.
    """
    items = checkpointed(with_shingles(benchmark, "item_id").where("item_id is not null and shingles is not null").distinct().withColumn("item_print", fingerprint(F.col("shingles"))))
    size = items.agg(F.count("*"), F.coalesce(F.sum(F.size("shingles")), F.lit(0)), F.coalesce(F.max(F.size("shingles")), F.lit(1))).first()
    documents, parts = with_shingles(docs, "doc_id"), max(size[0] // _ITEMS_AT_ONCE, size[1] // _SHINGLES_AT_ONCE) + 1
    found = None
    for part in range(parts):
        some = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(parts)) == part)
        matches = _matches(documents, some, size[2], least)
        found = matches if found is None else found.unionByName(matches)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
