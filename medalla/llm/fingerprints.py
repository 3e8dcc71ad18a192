"""Document fingerprints as Merkle trees over paragraphs and sections.

A paragraph is a line; longer ones count as several. Sixteen paragraphs form a section. Each node is the hash of its
children, so equal roots mean equal texts, and descending only where hashes differ finds what was edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.llm.common import let, number_rows

#: Paragraphs of at most 128 characters, the line feed included; together they are the whole text.
_PARAGRAPH = r"[^\n]{0,127}\n|[^\n]{1,128}"
_SECTION = 16


def tree(text: Column) -> Column:
    """Struct of root (hex), sections (hashes) and paragraphs (hashes shortened to 64 bits, to compare). Null: empty."""

    def above(leaves: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(leaves), F.lit(_SECTION)), lambda at: at < F.size(leaves))
        sections = F.transform(starts, lambda at: F.md5(F.concat_ws("", F.slice(leaves, at + 1, _SECTION)).cast("binary")))
        short = F.transform(leaves, lambda leaf: F.xxhash64(leaf))
        return let(sections, lambda found: F.struct(F.sha2(F.concat_ws("", found), 256).alias("root"), found.alias("sections"), short.alias("paragraphs")))

    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH), F.lit(0))
    return let(F.transform(pieces, lambda piece: F.md5(piece.cast("binary"))), above)


def likeness(one: Column, other: Column) -> Column:
    """Share of different paragraphs that two trees have in common, of those of the richer one; 1 for two empty texts."""
    a, b = one["paragraphs"], other["paragraphs"]
    most = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def first_difference(one: Column, other: Column) -> Column:
    """Number (from 0) of the first paragraph in which two trees differ, null if their texts are equal.

    Only the first section with different hashes is searched.
    """

    def differing(a: Column, b: Column, start: Column, end: Column) -> Column:
        places = F.filter(F.sequence(start, end), lambda at: ~F.get(a, at).eqNullSafe(F.get(b, at)))
        return F.get(places, F.lit(0))

    longest = F.greatest(F.size(one["sections"]), F.size(other["sections"]))
    section = differing(one["sections"], other["sections"], F.lit(0), longest)
    within = let(section * _SECTION, lambda at: differing(one["paragraphs"], other["paragraphs"], at, at + _SECTION - 1))
    return F.when(one["root"] != other["root"], within)


def _next_documents(trees: DataFrame) -> DataFrame:
    """For each doc_id: the tree of the next one in ascending order, and the start of its text.

    The start is as long as a quarter of the longest text of that doc_id. The last id is followed by the first.
    """
    ids = number_rows(trees.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("length")), ["doc_id"], "number")
    total = F.lit(ids.count())
    before = ids.select(F.col("doc_id").alias("for_id"), F.floor(F.col("length") / 4).cast("int").alias("take"), F.pmod(F.col("number") + 1, total).alias("number"))
    wanted = ids.select(F.col("doc_id").alias("next_id"), "number").join(before, "number").drop("number")
    found = trees.join(wanted, trees["doc_id"].eqNullSafe(wanted["next_id"]))
    start = F.struct(F.substr("text", F.lit(1), F.col("take")).alias("start"), F.col("tree").alias("next_tree"))
    return found.groupBy("for_id").agg(F.min(start).alias("next"))


def with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, to measure how well fingerprints show edits.

    The copy's last quarter is replaced by the start of the next document. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next (see `likeness`) and edited_paragraph. Null texts are
    empty. Rows that repeat a doc_id stay, and share the next id's least text as their next document.
    """
    trees = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tree", tree(F.col("text")))
    following = _next_documents(trees)
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.char_length("text") - quarter), F.substr(F.col("next.start"), F.lit(1), quarter))
    both = trees.join(following, trees["doc_id"].eqNullSafe(following["for_id"])).withColumn("edited", edited)
    both = both.withColumn("edited_tree", tree(F.col("edited")))
    own, changed = F.col("tree"), F.col("edited_tree")
    return both.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        own["root"].alias("fingerprint"),
        changed["root"].alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("next.next_tree")).alias("near_next"),
        first_difference(own, changed).alias("edited_paragraph"),
    )
