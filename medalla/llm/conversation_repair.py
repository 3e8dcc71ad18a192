"""Repairs the order of conversations by the cheapest edits, found by a Viterbi search that runs in parallel.

Long conversations are cut into pieces. Each piece first assumes that nothing follows it, and so starts from speculative
costs. Later passes add the costs that other pieces really hand over, until none are new; within a piece, such a pass stops
where its costs differ from known ones only by a constant. The costs stitched together this way then lead a trace
through every piece at once. See `turn_costs` for the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.llm import turn_costs
from medalla.llm.common import checkpointed, number_rows

_PIECE = 4096
_SPACE = " \t\n\x0b\x0c\r"
#: Edits at one message: inserts before it, the message itself, and inserts after the last one.
_PLACES = 8
_DONE = r"^([ua]*)([DKR])([ua]?)$"


def _faulty(messages: DataFrame) -> DataFrame:
    """Messages numbered by conversation and turn, with `fault`, `misplaced` and a key of the conversation."""
    rows = number_rows(messages.select("conv_id", "turn", "role", "text"), ["conv_id", "turn", "role", "text"], "row")
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    marked = rows.select(
        F.to_json(F.struct("conv_id")).alias("conversation"), "row", "role",
        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"),
        (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))
    marked = checkpointed(marked)
    first = marked.groupBy("conversation", "role", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    before = marked.select((F.col("row") + 1).alias("row"), F.col("conversation").alias("_last"), F.col("role").alias("_role"))
    initials = F.concat(F.substring(F.coalesce("_role", F.lit("")), 1, 1), F.substring(F.coalesce("role", F.lit("")), 1, 1))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut_off"), "truncated")
    found = marked.join(first, "row", "left").join(before, "row", "left").select(
        "row", "conversation", fault.alias("fault"), (F.coalesce(F.col("_last") == F.col("conversation"), F.lit(False)) & ~initials.isin("su", "ua", "au")).alias("misplaced"))
    return rows.join(found, "row")


def _kind(role: Column, cut_off: Column) -> Column:
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(cut_off, F.upper(known)).otherwise(known)


def _text(costs: turn_costs.Costs) -> str:
    return " ".join(map(str, costs))


def _costs(text: str) -> turn_costs.Costs:
    return tuple(map(int, text.split()))


def _outcomes(pieces: DataFrame, ends: list[str]) -> DataFrame:
    """For each piece and each of the costs `ends` after it: the costs before it, and the last state for each first one."""

    @F.pandas_udf("array<struct<end: string, start: string, states: array<int>>>")
    def outcomes(kinds: pd.Series) -> pd.Series:
        def one(kinds: str) -> list[dict]:
            known, found = None, []
            for end in ends:
                known = turn_costs.costs_after(kinds, _costs(end), known)
                states = [turn_costs.edits(kinds, known, state)[1] for state in range(4)]
                found.append({"end": end, "start": _text(turn_costs.before(kinds[0], known[0])), "states": states})
            return found

        return kinds.map(one)

    return pieces.withColumn("outcomes", outcomes("kinds"))


def _stitched(pieces: DataFrame) -> DataFrame:
    """Adds to the pieces of long conversations the costs after each (`end`) and the state before it (`state`)."""
    ends, new = [], [_text(turn_costs.END)]
    while new:
        ends += new
        tried = checkpointed(_outcomes(pieces, ends))
        # There are 30 different costs, whatever the messages.
        new = [row.start for row in tried.select(F.explode("outcomes.start").alias("start")).distinct().orderBy("start").collect() if row.start not in ends]

    def stitch(rows: pd.DataFrame) -> pd.DataFrame:
        rows, end, state = rows.sort_values("piece"), _text(turn_costs.END), 0
        found = []
        for outcomes in reversed(rows["outcomes"].to_list()):
            found.append(next(o for o in outcomes if o["end"] == end))
            end = found[-1]["start"]
        places = []
        for outcome in reversed(found):
            places.append((outcome["end"], state))
            state = outcome["states"][state]
        return rows[["conversation", "piece"]].assign(end=[p[0] for p in places], state=[p[1] for p in places])

    # One narrow row for thousands of messages.
    narrow = tried.select("conversation", "piece", "outcomes").groupBy("conversation")
    return pieces.join(narrow.applyInPandas(stitch, "conversation string, piece long, end string, state int"), ["conversation", "piece"])


def _traced(pieces: DataFrame) -> DataFrame:
    """For each message in a piece what is done there (see `turn_costs.edit`), and for each piece what follows it."""

    @F.pandas_udf("done array<string>, following string")
    def traced(kinds: pd.Series, ends: pd.Series, states: pd.Series) -> pd.DataFrame:
        found = []
        for kind, end, state in zip(kinds, ends, states):
            done, state = turn_costs.edits(kind, turn_costs.costs_after(kind, _costs(end)), state)
            found.append((done, turn_costs.last_inserts(state)))
        return pd.DataFrame(found, columns=["done", "following"])

    return pieces.withColumn("found", traced("kinds", "end", "state")).select("conversation", "piece", "last", "rows", "found.*")


def repair_conversations(messages: DataFrame, piece: int = _PIECE) -> DataFrame:
    """Every edit that repairs the conversations, in the order of `place`.

    Messages (conv_id, turn, role, text) are ordered by turn (nulls first), then role and text. A fault is the first of:
    blank (nothing but white space), duplicate (role and text occurred earlier in the conversation), truncated (does not end with . ! or ?).
    misplaced tells that the role cannot follow the one before. Each message is kept (K), given another role (R) or
    deleted (D), as blank and duplicate ones always are; inserted ones (I) have an empty text. role and text are those
    after the repair, null for deleted messages. Together they cost as little as possible, where keeping a truncated
    message has its price too, and leave a conversation that is empty, or has at most one system message and then user
    and assistant in turn. Among equally cheap ways, that with the first letters is taken.

    Null roles count as unknown ones, null texts as blank. Rows that repeat a message are duplicates. Rows with a null
    conv_id are one conversation. No messages give no edits.
    """
    rows = _faulty(messages)
    sound = rows.where("fault is null or fault = 'truncated'")
    kinds = sound.select("conversation", "row", F.floor(F.col("row") / piece).alias("piece"), _kind(F.coalesce("role", F.lit("")), F.col("fault").isNotNull()).alias("kind"))
    sorted_ = F.array_sort(F.collect_list(F.struct("row", "kind")))
    pieces = kinds.groupBy("conversation", "piece").agg(sorted_.alias("_all")).select("conversation", "piece", "_all.row", F.array_join("_all.kind", "").alias("kinds"))
    bounds = pieces.groupBy("conversation").agg(F.min("piece").alias("first"), F.max("piece").alias("last"))
    pieces = checkpointed(pieces.withColumnRenamed("row", "rows").join(bounds, "conversation"))
    short = pieces.where("first = last").select("*", F.lit(_text(turn_costs.END)).alias("end"), F.lit(0).alias("state"))
    traced = checkpointed(_traced(short.unionByName(_stitched(pieces.where("first < last")))))

    done = traced.select(F.inline(F.arrays_zip("rows", "done"))).withColumnRenamed("rows", "row")
    part = lambda k: F.regexp_extract("done", _DONE, k)
    role = lambda initial: F.when(initial == "u", "user").otherwise("assistant")
    both = rows.join(done, "row", "left").withColumn("done", F.coalesce("done", F.lit("D")))
    letter, inserted = part(2), lambda texts: F.transform(F.filter(F.split(texts, ""), lambda x: x != ""), lambda x, k: _edit(k, F.lit("I"), role(x), F.lit("")))
    own = _edit(F.lit(2), letter, F.when(letter == "R", role(part(3))).when(letter == "K", F.col("role")), F.when(letter != "D", F.coalesce("text", F.lit(""))))
    edits = both.select("conv_id", "conversation", "row", "turn", "fault", "misplaced", F.inline(F.concat(inserted(part(1)), F.array(own))))
    ends = rows.groupBy("conversation").agg(F.max("row").alias("row"), F.first("conv_id").alias("conv_id"))
    last = traced.where("piece = last and following != ''").join(ends, "conversation")
    nothing = lambda kind: F.lit(None).cast(kind)
    closing = last.select("conv_id", "conversation", "row", nothing(dict(rows.dtypes)["turn"]).alias("turn"), nothing("string").alias("fault"), F.lit(False).alias("misplaced"), F.inline(inserted(F.col("following"))))
    closing = closing.withColumn("at", F.col("at") + 3)
    is_own = F.col("edit") != "I"
    price = F.expr(f"case edit when 'D' then {turn_costs.DELETE} when 'I' then {turn_costs.INSERT} when 'R' then {turn_costs.REROLE} else {turn_costs.KEEP} end")
    kept_cut_off = F.when((F.col("fault") == "truncated") & F.col("edit").isin("K", "R"), turn_costs.CUT_OFF).otherwise(0)
    return edits.unionByName(closing).select(
        "conv_id", "conversation", (F.col("row") * _PLACES + F.col("at")).alias("place"), "edit", "role", "text",
        F.when(is_own, F.col("turn")).alias("turn"), F.when(is_own, F.col("fault")).alias("fault"), (is_own & F.col("misplaced")).alias("misplaced"),
        (price + kept_cut_off).cast("long").alias("cost"))


def _edit(at: Column, letter: Column, role: Column, text: Column) -> Column:
    return F.struct(at.cast("int").alias("at"), letter.alias("edit"), role.alias("role"), text.alias("text"))


def conversation_report(messages: DataFrame, piece: int = _PIECE) -> DataFrame:
    """What `repair_conversations` finds in each conversation, and a checksum of the repaired one.

    Returns conv_id, gaps (turns missing between the first and the last), blank, duplicate, truncated, illegal (misplaced
    messages), cost, audit (letters of the edits in order) and repaired_sha256 (of `role:text` lines).
    """
    edits = checkpointed(repair_conversations(messages, piece))
    turns = edits.where("turn is not null").groupBy("conversation").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    counts = edits.groupBy("conversation").agg(F.first("conv_id").alias("conv_id"), *faults, F.count_if("misplaced").alias("illegal"), F.sum("cost").alias("cost"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A checksum needs a conversation's texts in order, so they pass through one task, a batch at a time.
        last, letters, digest = None, [], None
        result = lambda: pd.DataFrame({"conversation": [last], "audit": ["".join(letters)], "repaired_sha256": [digest.hexdigest()]})
        for batch in batches:
            for conversation, letter, role, text in zip(batch["conversation"], batch["edit"], batch["role"], batch["text"]):
                if conversation != last:
                    if last is not None:
                        yield result()
                    last, letters, digest, between = conversation, [], hashlib.sha256(), b""
                letters.append(letter)
                if letter != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
        if last is not None:
            yield result()

    ordered = edits.select("conversation", "place", "edit", "role", "text").repartition("conversation").sortWithinPartitions("conversation", "place")
    sums = ordered.mapInPandas(summed, "conversation string, audit string, repaired_sha256 string")
    found = counts.join(sums, "conversation").join(turns, "conversation", "left")
    return found.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
