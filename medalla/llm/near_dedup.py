"""Near-duplicate groups by SimHash, with candidates from the pigeonring principle.

Cut the bits of two fingerprints that differ in at most D places into m segments on a ring. Then some segment starts
a chain in which the first k segments together differ in at most k D / m places, for every k up to m. Candidates are
found by the first two segments of such a chain, and each longer part of the chain rejects more of them before the
full distance is looked at.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.llm.common import checkpointed, free_name, stored

_SEED = 42
#: Shingles whose bits are counted at once, for very long texts.
_AT_ONCE = 1 << 16
#: Fingerprints that share two segments before they first meet by way of close neighbours.
_CROWDED = 64


def simhash(text: str | None, words: int) -> int:
    """64-bit fingerprint of a text's word shingles, as a signed integer.

    Words are what ASCII white space separates, with A-Z lower-cased. A bit is set if it is set in more than half of
    the shingles' XXH64 values. A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    import xxhash

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        bits = np.unpackbits(hashes[at : at + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint (long) of every document."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, words) for text in texts], dtype="int64")

    return docs.select("doc_id", fingerprints("text").alias("fingerprint"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of distance + 1 segments of nearly equal width."""
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _part(value: Column, segment: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(value, segment[0]).bitwiseAND((1 << segment[1]) - 1)


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of `prints` that differ in 1 … distance bits and in `crowd`, some pairs more than once.

    prints: distinct `fingerprint`, with `crowd`: what is known to be linked already. With distance + 1 segments, a
    chain's first segment is equal in both, and its first two differ in one bit at most. So each fingerprint is stored
    under its two segments for every start, and looked up under these and all their variants by one bit.
    """
    ring = _segments(distance)
    kept, sought = [], []
    for start in range(len(ring)):
        first, second = ring[start], ring[(start + 1) % len(ring)]
        key = lambda flipped: F.shiftleft(_part(F.col("fingerprint"), first), second[1]).bitwiseOR(_part(F.col("fingerprint"), second).bitwiseXOR(F.lit(flipped)))
        kept.append(F.struct(F.lit(start).alias("start"), key(0).alias("key")))
        sought += [F.struct(F.lit(start).alias("start"), key(flipped).alias("key")) for flipped in [0, *(1 << k for k in range(second[1]))]]
    left = prints.select(F.col("fingerprint").alias("a"), F.col("crowd").alias("crowd_a"), F.inline(F.array(*kept)))
    right = prints.select(F.col("fingerprint").alias("b"), F.col("crowd").alias("crowd_b"), F.inline(F.array(*sought)))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for start in range(len(ring)):
        chain, so_far = F.col("start") == start, F.lit(0)
        for k in range(len(ring)):
            so_far = so_far + F.bit_count(_part(differing, ring[(start + k) % len(ring)]))
            if k:
                chain = chain & (so_far <= (k + 1) * distance // len(ring))
        within = within | chain
    # Spark takes the repeated fingerprints for as few bytes as the table has, and would send them to every executor.
    return left.join(right.hint("merge"), ["start", "key"]).where((F.col("crowd_a") != F.col("crowd_b")) & within).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """node and root for every node of the undirected links (a, b); nodes have one root if links connect them.

    In each round every node joins its neighbour that comes first in an order by hash, new in each round, and links
    move to the joined nodes. A round removes a constant share of the nodes on average, whatever the links' shape.
    """
    links, found, turn = stored(links.where("a != b").distinct()), None, 0
    while not links.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("b")).select(F.col("a").alias("node"), F.least(rank("a"), "b")["node"].alias("root"))
        first = stored(first)
        moved = links.join(first.select(F.col("node").alias("a"), F.col("root").alias("x")), "a").join(first.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
        links = stored(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if found is None:
            found = first
        else:
            later = first.select(F.col("node").alias("root"), F.col("root").alias("_next"))
            found = stored(found.join(later, "root", "left").select("node", F.coalesce("_next", "root").alias("root")))
        turn += 1
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _crowds(prints: DataFrame, distance: int) -> DataFrame:
    """fingerprint and crowd: for crowded fingerprints, the least one within two one-bit steps.

    Copies with small edits give many fingerprints around one value. They mostly share the least one around it, and only
    pairs of different crowds are then looked at. That needs 65 rows for each of them, where all pairs would be too many.
    """
    if distance < 2:
        return prints.where("false").select("fingerprint", F.col("fingerprint").alias("crowd"))
    ring = _segments(distance)
    place = [F.struct(F.lit(k).alias("start"), _part(F.col("fingerprint"), ring[k]).alias("x"), _part(F.col("fingerprint"), ring[(k + 1) % len(ring)]).alias("y")) for k in range(len(ring))]
    placed = prints.select("fingerprint", F.inline(F.array(*place)))
    full = placed.groupBy("start", "x", "y").count().where(F.col("count") > _CROWDED).drop("count")
    crowded = placed.join(full, ["start", "x", "y"], "left_semi").select("fingerprint").distinct()
    around = F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(bit)) for bit in [0, *(1 << k for k in range(63)), -(1 << 63)]])
    near = crowded.select("fingerprint", F.explode(around).alias("value"))
    least = near.groupBy("value").agg(F.min("fingerprint").alias("crowd"))
    return checkpointed(near.join(least.hint("merge"), "value").groupBy("fingerprint").agg(F.min("crowd").alias("crowd")))


def near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    Documents are linked if their fingerprints differ in `distance` bits at most (1 to 15); component_id is the
    smallest doc_id that links reach, the document's own included. Null and empty texts have fingerprint 0 and are
    linked like others. Rows that repeat a doc_id stay. Rows with a null doc_id are linked too; their component_id is
    null only if no document of the group has an id.
    """
    if not 1 <= distance <= 15:
        raise ValueError("distance must be from 1 to 15")
    marked = stored(with_fingerprint(docs, words))
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    crowds = _crowds(prints, distance)
    grouped = prints.select("fingerprint").join(crowds, "fingerprint", "left").withColumn("crowd", F.coalesce("crowd", "fingerprint"))
    links = close_pairs(grouped, distance).unionByName(crowds.select(F.col("fingerprint").alias("a"), F.col("crowd").alias("b")))
    roots = components(links).withColumnRenamed("node", "fingerprint")
    # Most fingerprints have no link; only the others need their group's smallest id.
    linked = prints.join(roots, "fingerprint")
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(least, "root").select("fingerprint", "component_id")
    named = prints.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """The rows of `docs` with one of each group of near duplicates, as `near_duplicates` groups them.

    Of each group, the row with the smallest doc_id stays; a null id comes after all others. Rows are told apart by id
    and text, so rows that share an id but not a text are judged each by its own text. Of rows that share both, one stays.
    """
    row = free_name(docs, "row")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.withColumn(row, key)
    groups = near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"), words, distance)
    rows = stored(groups.groupBy("doc_id", "component_id").count())
    named = lambda some: some.select(F.col("doc_id").alias(row))
    repeated = named(rows.where("doc_id = component_id and count > 1"))
    once = keyed.join(named(rows.where("doc_id != component_id or count > 1")), row, "left_anti")
    return once.unionByName(keyed.join(repeated, row, "left_semi").dropDuplicates([row])).select(docs.columns)
