"""Packing of tokenized documents into training sequences by the sum-of-squares rule.

Each document goes where the sum, over all gaps, of the squared number of open sequences with that gap becomes
smallest. That keeps gaps varied, so later documents find one that they fill. Only documents longer than a
sequence are cut.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalla.llm.common import checkpointed

#: Words whose ids a worker keeps at once, and the longest word that it keeps.
_KEPT_WORDS, _KEPT_LENGTH = 500_000, 64
_TEXTS_AT_ONCE, _WORDS_AT_ONCE = 200, 1000
_LETTERS = "a-z\u00df-\u00f6\u00f8-\u00ff"
#: Letter runs, digits and runs of marks, for texts without the characters below.
_TOKEN = re.compile(rf"[{_LETTERS}]+|[0-9]|[^\s0-9{_LETTERS}]+")
#: Anything but ASCII and Latin letters; also apostrophes, which join 's or 't, and the start of special tokens.
_UNUSUAL = re.compile(rf"[^\n -&(-~{_LETTERS}\u00c0-\u00d6\u00d8-\u00de]|<\|")
_NO_PLACE = np.iinfo(np.int64).max


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    For tokenizers that ignore case and white space, split letters, single digits and marks from each other, and end
    each such word with a token that says so. The ids of a text are then those of its words in a row, so a worker
    tokenizes a word once while it keeps it. Texts with unusual characters go to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = json.loads(tokenizer_json)["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), _WORDS_AT_ONCE):
            some = words[at : at + _WORDS_AT_ONCE]
            ids = self._ids(" ".join(some))
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) != len(some):
                raise ValueError("the tokenizer does not end each word with one end-of-word token")
            raw = ids.tobytes()
            self.known.update(zip(some, [raw[a:b] for a, b in zip([0, *ends], ends)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > _KEPT_WORDS:
            self.known = {}
        split = [None if _UNUSUAL.search(text) else _TOKEN.findall(text.lower()) for text in texts]
        new = list(set().union(*filter(None, split)).difference(self.known))
        if new:
            self._learn(new)
        out = [self._ids(text).tobytes() if words is None else b"".join(map(self.known.__getitem__, words)) for text, words in zip(texts, split)]
        for word in new:
            if len(word) > _KEPT_LENGTH:
                del self.known[word]
        return out


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """The token sequence of each document and its end token, cut every `capacity` tokens.

    One row per piece: doc_id, piece (from 0), start, length, ids_crc32 and, with `keep_ids`, ids (binary,
    little-endian unsigned 32-bit). A null or empty text is its end token alone.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_json)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                some = batch.iloc[at : at + _TEXTS_AT_ONCE]
                rows = []
                for doc_id, ids in zip(some["doc_id"], encoder.encode([x or "" for x in some["text"]])):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        rows.append((doc_id, k, start // 4, len(part) // 4, zlib.crc32(part), *[part] * keep_ids))
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": some["doc_id"].dtype})

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (1 … capacity), by the sum-of-squares rule, longest first."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap = np.zeros(capacity + 1, np.int64)
    having: dict[int, list[int]] = {}
    made = 0
    for i in order:
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 (n[g - size] - n[g] + 1); a full one leaves it.
        change = 2 * (open_by_gap[: capacity - size] - open_by_gap[size:capacity] + 1)
        change[:1] -= 1
        change[open_by_gap[size:capacity] == 0] = _NO_PLACE
        fresh = 2 * open_by_gap[capacity - size] + 1 if size < capacity else 0
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] <= fresh:
            gap = best + size
            at = having[gap].pop()
            open_by_gap[gap] -= 1
        else:
            gap, at, made = capacity, made, made + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            having.setdefault(gap - size, []).append(at)
            open_by_gap[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, rows_per_task: int = 100_000) -> DataFrame:
    """Adds sequence_id and offset to rows that have a `length` from 1 to `capacity`.

    The rows are dealt evenly, whatever their keys, to tasks of about `rows_per_task`; each task packs its own, which
    costs at most a few part-filled sequences per task. No rows give no rows. Offsets in a sequence have no gaps.
    """
    pieces = checkpointed(pieces)
    tasks = -(-pieces.count() // rows_per_task) or 1

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        parts = list(batches)
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
            yield rows.assign(sequence_id=sequence + (TaskContext.get().partitionId() << 40), offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name not in ("sequence_id", "offset"))
    return pieces.drop("sequence_id", "offset").repartition(tasks).mapInPandas(packed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Every document's pieces (see `token_pieces`) with the sequence and the offset that hold them."""
    return pack(token_pieces(docs, tokenizer_json, end_id, capacity), capacity)
