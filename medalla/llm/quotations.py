"""Conversations from messages that quote each other.

Lines that start with > are quoted, once more for each further >. Each quoted passage and each of its paragraphs and
lines is looked up, by the hash of its words, among those that earlier messages wrote themselves. So quotes are also found
if they are cut, or if answers stand between them. The message that most of the outermost quote leads to is the one that
is answered, and answers connect messages into conversations, which keep only what each message says itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.llm.common import checkpointed, let

_MARKS = r"^\s*(?:>\s?)+"
_NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"


def passages(text: Column) -> Column:
    """Array of (level, text): neighbouring lines of one quote level, without their marks. Level 0 is not quoted."""

    def grouped(lines: Column) -> Column:
        level = lambda at: F.get(lines, at)["level"]
        starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda at: (at == 0) | (level(at) != F.when(at > 0, level(at - 1))))

        def joined(starts: Column) -> Column:
            def passage(start: Column, k: Column) -> Column:
                end = F.coalesce(F.get(starts, k + 1), F.size(lines))
                said = F.array_join(F.transform(F.slice(lines, start + 1, end - start), lambda line: line["text"]), "\n")
                return F.struct(level(start).alias("level"), F.regexp_replace(said, r"^\s+|\s+$", "").alias("text"))

            return F.transform(starts, passage)

        return let(starts, joined)

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, r"\s", "")).alias("level"), F.substr(line, F.length(marks) + 1).alias("text"))

    return let(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), parsed), grouped)


def _digest(text: Column) -> Column:
    """Hash of a text's words, whatever their case and what stands between them; null without words."""
    words = F.trim(F.regexp_replace(F.lower(text), _NOT_WORD, " "))
    return F.md5(F.nullif(words, F.lit("")).cast("binary"))


def _digests(passage: Column) -> Column:
    """Different hashes of a passage, its paragraphs and its lines."""
    parts = F.concat(F.array(passage), F.split(passage, r"\n\s*\n"), F.split(passage, "\n"))
    return F.array_compact(F.array_distinct(F.transform(F.array_distinct(parts), _digest)))


def _answered(parts: DataFrame) -> DataFrame:
    """For each message that quotes an earlier one: the message it answers, and how many of its quotes were found."""
    # A part that several messages wrote says little about which of them is quoted.
    said = parts.where("level = 0").groupBy("_thread", "digest").agg(F.min("_order").alias("_source"), (1 / F.count("*")).alias("vote"))
    quotes = parts.where("level > 0").join(said, ["_thread", "digest"]).where("_source < _order")
    sources = quotes.groupBy("_thread", "_order", "level", "_source").agg(F.round(F.sum("vote"), 6).alias("votes"), F.collect_set("passage").alias("found"))
    # The outermost quote counts, and the latest message if several have the most votes.
    most = F.max(F.struct((-F.col("level")).alias("outer"), "votes", F.col("_source").alias("parent")))["parent"]
    return sources.groupBy("_thread", "_order").agg(most.alias("_parent"), F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("linked_quotes"))


def _ancestors(answers: DataFrame) -> DataFrame:
    """Adds to each answer the first message of its conversation and the number of answers down from there.

    Each round doubles how far up a message has looked, so a chain of n answers takes about log2(n) rounds. Only messages
    that moved up go on.
    """
    waiting = checkpointed(answers.select("_thread", "_order", F.col("_parent").alias("_top"), F.lit(1).alias("depth")))
    done = waiting.where("false")
    while not waiting.isEmpty():
        above = waiting.unionByName(done).select("_thread", F.col("_order").alias("_top"), F.col("_top").alias("_higher"), F.col("depth").alias("_more"))
        further = waiting.join(above, ["_thread", "_top"], "left")
        moved = checkpointed(further.select("_thread", "_order", F.coalesce("_higher", "_top").alias("_top"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.col("_more").isNotNull().alias("_moved")))
        waiting, done = moved.where("_moved").drop("_moved"), done.unionByName(moved.where("not _moved").drop("_moved"))
    return done


def link_conversations(messages: DataFrame, within: list[str], order: str) -> DataFrame:
    """Every message without its quotes, with its place in a conversation.

    `within` names the columns in which quotes are looked for, such as a mailing list; `order` tells which messages
    there are earlier, and identifies them. Returns these columns, role, text (null if nothing is left), quotes (passages
    quoted), linked_quotes (those found, whole or in part), reply_to (`order` of the message answered), conversation (`order` of its first
    message) and depth. Sorted by conversation, depth and `order`, answers follow what they answer.

    The smallest part that is found is a line. What several messages wrote belongs to the first of them. Messages without order answer nothing. Rows that
    repeat a message stay. Null and empty texts quote nothing.
    """
    keyed = messages.select(*within, order, "role", "text", F.to_json(F.struct(*within)).alias("_thread"), F.col(order).alias("_order"))
    found = keyed.withColumn("_passages", passages(F.col("text")))
    cut = found.where("_order is not null").select("_thread", "_order", F.posexplode("_passages").alias("passage", "_said"))
    parts = cut.select("_thread", "_order", "passage", "_said.level", F.explode(_digests(F.col("_said.text"))).alias("digest"))
    answers = checkpointed(_answered(parts))
    places = answers.join(_ancestors(answers), ["_thread", "_order"])
    own = F.transform(F.filter("_passages", lambda p: (p["level"] == 0) & (p["text"] != "")), lambda p: p["text"])
    said = F.array_join(own, "\n")
    return found.join(places, ["_thread", "_order"], "left").select(
        *within,
        order,
        "role",
        F.when(said != "", said).alias("text"),
        F.size(F.filter("_passages", lambda p: (p["level"] > 0) & (p["text"] != ""))).alias("quotes"),
        F.coalesce("linked_quotes", F.lit(0)).alias("linked_quotes"),
        F.col("_parent").alias("reply_to"),
        F.coalesce("_top", "_order").alias("conversation"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
