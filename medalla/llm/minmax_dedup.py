"""Near-duplicate groups by the similarity of word shingles, with candidates from min-max hashing.

Each permutation of the shingles' hashes gives two signature values, its least and its greatest one. Documents with an
equal band of values are candidates, and full shingle sets decide. A crowded band is never expanded into all its pairs:
its members are first compared with one of them, and later only those that are not known to be connected with each other.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medalla.llm.common import stored
from medalla.llm.near_dedup import components

PERMUTATIONS, BANDS, BAND_VALUES = 128, 36, 7
#: Odd factors permute the 64-bit numbers.
_FACTORS = np.random.default_rng(20250613).integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASHES_AT_ONCE = 1024
#: Rounds in which a band's members are compared with one of them, at most.
_LEADERS = 4
#: Another such round follows while the last one left at most this share of the pairs that are still open.
_LEFT = 0.5
#: Sets that have a rare shingle, at most.
_RARE = 32


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """The different 64-bit hashes of a text's word shingles, rising.

    Words are what ASCII white space separates, with A-Z lower-cased. A text with fewer words is one shingle; one without
    words has none.
    """
    import xxhash

    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(0)), np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash under each permutation, then the greatest under each."""
    least, greatest = np.full(PERMUTATIONS, ~np.uint64(0)), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        permuted = hashes[at : at + _HASHES_AT_ONCE, None] * _FACTORS
        np.minimum(least, permuted.min(axis=0), out=least)
        np.maximum(greatest, permuted.max(axis=0), out=greatest)
    return np.concatenate([least, greatest])


def with_bands(rows: DataFrame, words: int) -> DataFrame:
    """Adds n_shingles, key (equal for equal shingle sets), bands (numbers that similar sets share) and bits.

    bits holds the lowest bit of every signature value, and then the next one of every value.
    """

    @F.pandas_udf("n_shingles long, key binary, bands array<long>, bits array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sketch, texts), columns=["n_shingles", "key", "bands", "bits"])

    def sketch(text: str | None) -> tuple[int, bytes, np.ndarray, np.ndarray]:
        import xxhash

        hashes = shingle_hashes(text, words)
        values = signature(hashes)
        cut = values[: BANDS * BAND_VALUES].reshape(BANDS, -1) if len(hashes) else []
        bands = np.array([xxhash.xxh64_intdigest(band.tobytes(), k) for k, band in enumerate(cut)], np.uint64)
        # Products with odd factors keep a hash's low bits, so those above the middle are taken.
        bits = np.packbits([values >> np.uint64(k) & np.uint64(1) for k in (40, 41)]).view(np.int64)
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), bands.view(np.int64), bits

    return rows.withColumn("_found", sketched("text")).select(*rows.columns, "_found.*")


def with_hashes(rows: DataFrame, words: int) -> DataFrame:
    """Adds the hashes of a text's shingles, as bytes."""
    found = F.pandas_udf(lambda texts: pd.Series([shingle_hashes(text, words).tobytes() for text in texts], dtype=object), "binary")
    return rows.withColumn("hashes", found("text"))


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and signature bits of two sets allow `percent` similarity.

    Bits of similar sets differ more often than this allows in one of a hundred million cases.
    """
    longs = 2 * PERMUTATIONS // 64
    differing = lambda k: F.get(f"{a}.bits", F.lit(k)).bitwiseXOR(F.get(f"{b}.bits", F.lit(k)))
    equal = 2 * PERMUTATIONS - sum((F.bit_count(differing(k).bitwiseOR(differing(k + longs))) for k in range(longs)), F.lit(0))
    share = percent / 100 + (1 - percent / 100) / 4
    least = 2 * PERMUTATIONS * share - 6 * (2 * PERMUTATIONS * share * (1 - share)) ** 0.5
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (equal >= int(least))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets (set, n_shingles, bits, hashes) have an intersection of `percent` of their union at least."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: bytes, b: bytes) -> bool:
            common = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            return 100 * common >= percent * ((len(a) + len(b)) // 8 - common)

        return pd.Series(map(one, left, right), dtype=bool)

    about = sets.select("set", "n_shingles", "bits")
    both = pairs.join(about.alias("x"), F.col("a") == F.col("x.set")).join(about.alias("y"), F.col("b") == F.col("y.set"))
    possible = both.where(may_be_similar("x", "y", percent)).select("a", "b")
    side = lambda name: sets.select(F.col("set").alias(name), F.col("hashes").alias(f"_{name}"))
    possible = possible.join(side("a"), "a").join(side("b"), "b")
    return possible.where(similar("_a", "_b")).select("a", "b")


def _rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(set, hash, times, place) of the shingles that at most _RARE of the members' sets have, by their place in the set.

    Shingles are placed by how many sets have them, the rarest first.
    """
    numbers = F.pandas_udf(lambda found: found.map(lambda h: np.frombuffer(h, np.int64)), "array<long>")
    shingles = sets.join(members.select("set").distinct(), "set", "left_semi").select("set", F.explode(numbers("hashes")).alias("hash"))
    times = shingles.groupBy("hash").agg(F.count("*").alias("times")).where(F.col("times") <= _RARE)
    place = F.row_number().over(Window.partitionBy("set").orderBy("times", "hash"))
    return stored(shingles.join(times, "hash").select("set", "hash", "times", place.alias("place")))


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (set, other) of different components that may be similar.

    Copies with edits of their own can be alike, but not alike enough, in great numbers. If two sets are similar, the rarest
    shingle they share is among the first few of both. Either it is rare, and leads to few pairs; or they share no rare
    one at all, and then they can only be similar if they have few of them.
    """
    rare = _rare_shingles(members, sets)
    sizes = members.select("set", "root").distinct().join(sets.select("set", "n_shingles", "bits"), "set")
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    sought = rare.where("times > 1").join(sizes.drop("bits"), "set").where(F.col("place") <= first).select("hash", "set", "root", "n_shingles")
    near = (F.col("x.hash") == F.col("y.hash")) & (F.col("x.set") < F.col("y.set")) & (F.col("x.root") != F.col("y.root"))
    alike = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    by_shingle = sought.alias("x").join(sought.alias("y"), near & alike).select("x.set", F.col("y.set").alias("other"))

    shared = F.col("n_shingles") - F.coalesce("rare", F.lit(0))
    about = sizes.join(rare.groupBy("set").agg(F.count("*").alias("rare")), "set", "left").withColumn("shared", shared)
    placed = members.select("band", "set").join(about, "set")
    smallest = placed.groupBy("band").agg(F.min("n_shingles").alias("smallest"))
    possible = (100 + percent) * F.col("shared") >= percent * (F.col("n_shingles") + F.col("smallest"))
    placed = stored(placed.join(smallest, "band").where(possible).drop("smallest"))
    # Sets outside a band's largest component meet all that are not in their own, each pair in the first band that both have.
    largest = placed.groupBy("band", "root").count().groupBy("band").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    bands = placed.groupBy("set").agg(F.collect_set("band").alias("bands"))
    placed = placed.join(bands, "set").join(largest, "band").withColumn("few", F.col("root") != F.col("largest"))
    common = (100 + percent) * F.least("x.shared", "y.shared") >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    once = ~F.col("y.few") | (F.col("x.set") < F.col("y.set"))
    first_band = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.root") != F.col("y.root")) & once & common
    possible = apart & may_be_similar("x", "y", percent) & first_band
    by_band = placed.where("few").alias("x").join(placed.alias("y"), possible).select("x.set", F.col("y.set").alias("other"))
    return by_shingle.unionByName(by_band)


def links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of similar sets that connect whatever similar pairs with a common band connect.

    members: band, set and root (the set itself), each once; sets: set, n_shingles, bits and hashes.
    """
    found, before = None, _open_pairs(members)
    for turn in range(_LEADERS):
        leaders = members.groupBy("band").agg(F.min_by(F.struct("set", "root"), F.xxhash64("set", F.lit(turn))).alias("leader"))
        # Those that are connected with the leader already need no comparison.
        apart = members.join(leaders, "band").where("root != leader.root").select("set", F.col("leader.set").alias("other"))
        new = _linked(apart, sets, percent)
        found = new if found is None else found.unionByName(new)
        members = _open(_joined(members, new))
        after = _open_pairs(members)
        if not after:
            return found
        if after > _LEFT * before:
            break
        before = after
    return found.unionByName(_linked(_remaining_pairs(members, sets, percent), sets, percent))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The similar ones of the pairs (set, other), as (a, b) with a < b."""
    ordered = pairs.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()
    return stored(similar_pairs(ordered, sets, percent))


def _joined(members: DataFrame, new: DataFrame) -> DataFrame:
    """members with one root for all components that the new links connect."""
    roots = members.select("set", "root").distinct()
    side = lambda name: roots.select(F.col("set").alias(name), F.col("root").alias(f"_{name}"))
    between = new.join(side("a"), "a").join(side("b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    moved = components(between).select(F.col("node").alias("root"), F.col("root").alias("_root"))
    return members.join(moved, "root", "left").select("band", "set", F.coalesce("_root", "root").alias("root"))


def _open(members: DataFrame) -> DataFrame:
    """The bands that hold sets of several components, and so can still connect some."""
    several = members.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("greatest")).where("least < greatest")
    return stored(members.join(several, "band", "left_semi"))


def _open_pairs(members: DataFrame) -> float:
    """About how many pairs of components the bands hold; 0 if there are none."""
    roots = members.groupBy("band").agg(F.count_distinct("root").cast("double").alias("roots"))
    return roots.agg(F.sum(F.col("roots") * (F.col("roots") - 1) / 2)).first()[0] or 0.0


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked if the intersection of their shingle sets is at least `percent` of the union; component_id is
    the smallest doc_id that links reach, the document's own included. Two sets at 85 percent share no band, and so are
    not compared, once in a million times; more similar ones still less often. Null and empty texts have no shingles and
    are linked with nothing. Rows that repeat a doc_id stay. Rows with a null doc_id are linked too; their component_id
    is null only if no document of the group has an id.
    """
    rows = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row"))
    marked = stored(with_bands(rows, words).drop("text"))
    some = marked.where("n_shingles > 0")
    # Equal sets have equal bands, so one document stands for all of them.
    grouped = some.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.min_by(F.struct("row", "n_shingles", "bands", "bits"), "row").alias("one"))
    sets = stored(grouped.select("key", "first_id", "one.*", F.monotonically_increasing_id().alias("set")))
    members = _open(sets.select("set", F.explode(F.array_distinct("bands")).alias("band"), F.col("set").alias("root")))
    compared = sets.join(members.select("set").distinct(), "set").select("set", "row", "n_shingles", "bits")
    texts = rows.join(compared, "row").dropDuplicates(["set"])
    hashed = stored(with_hashes(texts, words).select("set", "n_shingles", "bits", "hashes"))
    roots = components(links(members, hashed, percent))
    placed = sets.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "root").select("key", "component_id")
    linked = some.join(named, "key").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
