"""Probability of texts under a unigram model, summed over all ways to cut each word into pieces.

The pieces are those of an existing tokenizer's vocabulary; a word seen in training is also a piece of its own. The
model learns from every word of the training documents: word counts give whole words their probability, less a
discount, and the discounted share goes to the vocabulary's pieces, which are fitted to the distinct words.

Only the most frequent words are broadcast. The others are joined by word, so no word is frequent in that join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalla.llm.common import checkpointed
from medalla.llm.token_counts import byte_vocabulary

#: Follows each word; pieces that end a word contain it.
_END = "Ā"
#: Words that are broadcast with their scores, at most.
_FREQUENT_WORDS = 200_000
#: Passes over the distinct words that fit the pieces, and what each piece has before them.
_PASSES, _PRIOR = 2, 0.01
#: Characters of text, and words, that a task looks at together.
_CHARACTERS_AT_ONCE, _WORDS_AT_ONCE = 4_000_000, 4_096
#: Longer words are cut one by one.
_LONG = 128
#: Below this, a word's probability is found from logarithms.
_LEAST = 1e-250


@lru_cache(maxsize=1)
def _tree(pieces: tuple[str, ...]) -> dict:
    """The pieces by their symbols, with a piece's number under the empty key. Kept for the next task of a worker."""
    root: dict = {}
    for number, piece in enumerate(pieces):
        node = root
        for symbol in piece:
            node = node.setdefault(symbol, {})
        node[""] = number
    return root


@lru_cache(maxsize=1)
def _table(pieces: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """The same tree as arrays, to follow many words at once. Node 1 is the root, and 0 stands for none.

    Returns each node's piece (or -1), its only or first symbol and the node there, its row in the last array (or 0),
    and in that the next node by symbol. Only nodes with several symbols have a row.
    """
    piece, symbol, child, row, rows = [-1, -1], [-1, -1], [0, 0], [0, 0], [{}]
    waiting = [(1, _tree(pieces))]
    while waiting:
        number, node = waiting.pop()
        after = {}
        for key, value in node.items():
            if key == "":
                piece[number] = value
                continue
            after[ord(key)] = len(piece)
            waiting.append((len(piece), value))
            for column, empty in ((piece, -1), (symbol, -1), (child, 0), (row, 0)):
                column.append(empty)
        if after:
            symbol[number], child[number] = next(iter(after.items()))
        if len(after) > 1:
            row[number] = len(rows)
            rows.append(after)
    follow = np.zeros((len(rows), ord(_END) + 2), np.int32)
    for number, after in enumerate(rows):
        follow[number, list(after)] = list(after.values())
    return *(np.array(column, np.int32) for column in (piece, symbol, child, row)), follow


def _symbols(words: list[bytes]) -> np.ndarray:
    """A column of symbols for each word: its own, the end mark, and then one that no piece has."""
    sizes = np.fromiter(map(len, words), int, len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    out = np.full((sizes.max() + 1, len(words)), ord(_END) + 1, np.int32)
    out[np.arange(len(word)) - (np.cumsum(sizes) - sizes)[word], word] = np.frombuffer(b"".join(words), np.uint8)
    out[sizes, np.arange(len(words))] = ord(_END)
    return out


class PieceLattice:
    """Pieces with log probabilities, for sums over all segmentations of a word."""

    def __init__(self, pieces: list[str], logs: list[float]):
        self.pieces, self.logs = tuple(pieces), logs

    @cached_property
    def root(self) -> dict:
        return _tree(self.pieces)

    @cached_property
    def chances(self) -> np.ndarray:
        return np.exp(self.logs)

    def _together(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, tuple, list]]:
        """Groups of words of similar length: their places, the summed probability of each prefix, where in that the whole
        words are, and (start, end, words, pieces) of every piece in them, by start. Long words are left out."""
        sizes = np.fromiter(map(len, words), int, len(words))
        order = np.argsort(sizes, kind="stable")
        order = order[: np.searchsorted(sizes[order], _LONG, "right")]
        piece_at, symbol_at, child_at, row_at, follow = _table(self.pieces)
        for first in range(0, len(order), _WORDS_AT_ONCE):
            places = order[first : first + _WORDS_AT_ONCE]
            symbols = _symbols([words[k] for k in places])
            reached, arcs = np.zeros((len(symbols) + 1, len(places))), []
            reached[0] = 1
            for start in range(len(symbols)):
                word = np.flatnonzero(reached[start])
                node = np.ones(len(word), np.int32)
                for end in range(start, len(symbols)):
                    symbol = symbols[end, word]
                    node = np.where(symbol_at[node] == symbol, child_at[node], follow[row_at[node], symbol])
                    there = np.flatnonzero(node)
                    if not len(there):
                        break
                    word, node = word[there], node[there]
                    piece = piece_at[node]
                    whole = np.flatnonzero(piece >= 0)
                    found, piece = word[whole], piece[whole]
                    reached[end + 1, found] += reached[start, found] * self.chances[piece]
                    arcs.append((start, end + 1, found, piece))
            yield places, reached, (sizes[places] + 1, np.arange(len(places))), arcs

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """`log_probability` of each word."""
        logs, alone = np.zeros(len(words)), np.ones(len(words), bool)
        for places, reached, whole, _ in self._together(words):
            chance = reached[whole]
            enough = chance >= _LEAST
            logs[places[enough]], alone[places[enough]] = np.log(chance[enough]), False
        for place in np.flatnonzero(alone):
            logs[place] = self.log_probability(words[place])
        return logs

    def expected(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in all the words together."""
        totals, alone = np.zeros(len(self.pieces)), np.ones(len(words), bool)
        for places, reached, whole, arcs in self._together(words):
            enough = reached[whole] >= _LEAST
            alone[places[enough]] = False
            left, times = np.zeros(reached.shape), []
            left[whole] = np.divide(1, reached[whole], out=np.zeros(len(places)), where=enough)
            for start, end, word, piece in reversed(arcs):
                through = self.chances[piece] * left[end, word]
                left[start, word] += through
                times.append(reached[start, word] * through)
            if arcs:
                totals += np.bincount(np.concatenate([piece for *_, piece in reversed(arcs)]), np.concatenate(times), len(totals))
        others = [0.0] * len(totals)
        chances = self.chances.tolist() if alone.any() else []
        for place in np.flatnonzero(alone):
            self.add_expected(words[place], others, chances)
        return totals + others

    def _arcs(self, word: str) -> list[tuple[int, int, int]]:
        """(start, end, piece) of every piece in the word, by start."""
        found, root = [], self.root
        for start in range(len(word)):
            node = root
            for end, symbol in enumerate(word[start:], start + 1):
                node = node.get(symbol)
                if node is None:
                    break
                if "" in node:
                    found.append((start, end, node[""]))
        return found

    def forward(self, word: str, arcs: list[tuple[int, int, int]]) -> list[float]:
        """Log of the summed probability of all segmentations of each prefix."""
        logs, exp = self.logs, math.exp
        incoming: list[list[float]] = [[] for _ in range(len(word) + 1)]
        reached = [-math.inf] * (len(word) + 1)
        reached[0], now = 0.0, 0
        for start, end, piece in arcs:
            while now < start:
                now += 1
                if terms := incoming[now]:
                    most = max(terms)
                    reached[now] = most + math.log(sum([exp(x - most) for x in terms])) if len(terms) > 1 else most
                    incoming[now] = []
            if reached[start] > -math.inf:
                incoming[end].append(reached[start] + logs[piece])
        if terms := incoming[-1]:
            most = max(terms)
            reached[-1] = most + math.log(sum([exp(x - most) for x in terms]))
        return reached

    def log_probability(self, word: bytes) -> float:
        text = word.decode("latin-1") + _END
        return self.forward(text, self._arcs(text))[-1]

    def add_expected(self, word: bytes, totals: list[float], chances: list[float]) -> None:
        """Adds to `totals` how often each piece is expected in the word. `chances` are the pieces' probabilities.

        Plain products are enough for all but very long words, whose probability is too small for them.
        """
        text = word.decode("latin-1") + _END
        arcs = self._arcs(text)
        reached, left = [0.0] * (len(text) + 1), [0.0] * (len(text) + 1)
        reached[0] = 1.0
        for start, end, piece in arcs:
            reached[end] += reached[start] * chances[piece]
        if reached[-1] < _LEAST:
            self._add_expected_of_long(text, arcs, totals)
            return
        left[-1] = 1 / reached[-1]
        for start, end, piece in reversed(arcs):
            through = chances[piece] * left[end]
            left[start] += through
            totals[piece] += reached[start] * through

    def _add_expected_of_long(self, text: str, arcs: list[tuple[int, int, int]], totals: list[float]) -> None:
        reached = self.forward(text, arcs)
        left = [-math.inf] * (len(text) + 1)
        left[-1] = 0.0
        for start, end, piece in reversed(arcs):
            if left[end] > -math.inf:
                through = self.logs[piece] + left[end]
                high, low = max(left[start], through), min(left[start], through)
                left[start] = high + math.log1p(math.exp(low - high))
                totals[piece] += math.exp(reached[start] + through - reached[-1])


@dataclass(frozen=True)
class UnigramModel:
    """What training counted: documents, word tokens, distinct words; and the fitted pieces."""

    documents: int
    words: int
    distinct: int
    discount: float
    lattice: PieceLattice

    @property
    def tokens(self) -> int:
        """Words, and one end a document."""
        return self.words + self.documents

    def base(self, counts: np.ndarray | int) -> np.ndarray:
        """log10 probability of tokens with these counts, by adding one to every count."""
        return np.log10((counts + 1) / (self.tokens + self.distinct + bool(self.documents) + 1))

    def end(self) -> float:
        """log10 probability that a text ends after a word."""
        return math.log10((self.documents + 1) / (self.tokens + 2))

    def score(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """log10 probability of each word, given its count in training."""
        logs = self.lattice.log_probabilities(words)
        if self.words:
            # Either the whole word, or any way through the pieces.
            logs += math.log(self.discount * self.distinct / self.words)
            known = counts > 0
            logs[known] = np.logaddexp(logs[known], np.log((counts[known] - self.discount) / self.words))
        return logs / math.log(10) + math.log10((self.words + 1) / (self.tokens + 2))


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows again, a bounded length of text at a time."""
    for batch in batches:
        before = np.cumsum([len(text or "") for text in batch["text"]])
        for _, part in batch.groupby(before // _CHARACTERS_AT_ONCE):
            yield part


def _words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's text and its place among the distinct words; and these, as binary.

    Words are what ASCII white space separates, with A-Z lower-cased.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string(), from_pandas=True).fill_null("")))
    words, text = split.flatten(), pc.list_parent_indices(split)
    # White space at either end of a text leaves an empty word there.
    full = pc.not_equal(words, "")
    coded = words.filter(full).dictionary_encode()
    return text.filter(full).to_numpy(), coded.indices.to_numpy(), coded.dictionary.cast(pa.binary())


def count_words(docs: DataFrame) -> DataFrame:
    """word (binary) and count, over all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            _, place, distinct = _words(part["text"])
            yield pd.DataFrame({"word": distinct.to_pandas(), "count": np.bincount(place, minlength=len(distinct))})

    return docs.select("text").mapInPandas(counted, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def fit_pieces(words: DataFrame, pieces: list[str]) -> PieceLattice:
    """Fits piece probabilities to the distinct words, by expectation and maximisation from their vocabulary order."""
    order = 1 / (np.arange(len(pieces)) + 10.0)
    logs = np.log(order / order.sum()).tolist()
    for _ in range(_PASSES):

        def expected(batches: Iterator[pd.DataFrame], logs: list[float] = logs) -> Iterator[pd.DataFrame]:
            lattice, totals = PieceLattice(pieces, logs), np.zeros(len(pieces))
            for batch in batches:
                totals += lattice.expected(batch["word"].tolist())
            used = np.flatnonzero(totals)
            yield pd.DataFrame({"piece": used, "expected": totals[used]})

        found = words.select("word").mapInPandas(expected, "piece int, expected double").groupBy("piece").agg(F.sum("expected").alias("expected")).toPandas()
        totals = np.full(len(pieces), _PRIOR)
        totals[found["piece"].to_numpy(int)] += found["expected"].to_numpy(float)
        logs = np.log(totals / totals.sum()).tolist()
    return PieceLattice(pieces, logs)


def _least_frequent(words: DataFrame) -> int:
    """The smallest count from which on there are at most _FREQUENT_WORDS words."""
    level = F.floor(4 * F.log2("count")).cast("int")
    sizes = words.groupBy(level.alias("level")).agg(F.min("count").alias("least"), F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    least, total = 1 << 62, 0
    for row in sizes:
        total += row["words"]
        if total > _FREQUENT_WORDS:
            break
        least = row["least"]
    return least


def score_texts(docs: DataFrame, training: DataFrame, tokenizer_json: str) -> DataFrame:
    """Log10 probability of every document under a model of the `training` texts.

    Returns doc_id, n_tokens (words and one end), n_known (those with a count in training), train_tokens, base_score
    (words as units, one added to every count) and score. Null texts are empty: their end alone is scored. Without
    training texts every word is cut into pieces. Rows that repeat a doc_id stay.
    """
    words = checkpointed(count_words(training))
    size = words.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    discount = min(0.9, max(0.1, size[2] / max(1, size[2] + 2 * size[3])))
    model = UnigramModel(training.count(), size[1], size[0], discount, fit_pieces(words, byte_vocabulary(tokenizer_json, _END)))
    context = docs.sparkSession.sparkContext
    shared_model = context.broadcast(model)

    def frequent_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared_model.value
        for batch in batches:
            counts = batch["count"].to_numpy()
            yield pd.DataFrame({"word": batch["word"], "base": model.base(counts), "score": model.score(batch["word"].tolist(), counts)})

    frequent = words.where(F.col("count") >= _least_frequent(words)).mapInPandas(frequent_part, "word binary, base double, score double").toPandas()
    # The scores end with those of a word that isn't among them.
    shared_scores = context.broadcast((pa.array(frequent["word"].map(bytes), pa.binary()), *(np.append(frequent[c].to_numpy(float), 0.0) for c in ("base", "score"))))

    def known_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each document with its frequent words' sums, and one for each other word in it."""
        model, (frequent, base, score) = shared_model.value, shared_scores.value
        for part in _parts(batches):
            text, place, distinct = _words(part["text"])
            at = pc.index_in(distinct, frequent).fill_null(len(frequent)).to_numpy()[place]
            rare = at == len(frequent)
            total = lambda values: np.bincount(text, values, len(part))
            yield pd.DataFrame({
                "row": part["row"], "doc_id": part["doc_id"], "word": None, "n": np.bincount(text, minlength=len(part)) + 1,
                "known": total(~rare).astype(int) + (model.documents > 0),
                "base": total(base[at]) + model.base(model.documents), "score": total(score[at]) + model.end()})
            pairs, times = np.unique(text[rare].astype(int) * len(distinct) + place[rare], return_counts=True)
            if len(pairs):
                text, place = np.divmod(pairs, len(distinct))
                yield pd.DataFrame({
                    "row": part["row"].to_numpy()[text], "doc_id": None, "word": distinct.take(pa.array(place)).to_pandas(), "n": times,
                    "known": 0, "base": 0.0, "score": 0.0})

    def rare_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Scores of the other words; equal ones come together."""
        model = shared_model.value
        for batch in batches:
            counts, n = batch["count"].to_numpy(), batch["n"]
            first = np.flatnonzero(batch["word"] != batch["word"].shift())
            scores = model.score(batch["word"].iloc[first].tolist(), counts[first])
            yield pd.DataFrame({
                "row": batch["row"], "known": n * (counts > 0), "base": n * model.base(counts),
                "score": n * np.repeat(scores, np.diff(first, append=len(batch)))})

    # Rows are numbered, so that repeated ids stay apart.
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = checkpointed(numbered.mapInPandas(known_part, f"row long, doc_id {kind}, word binary, n long, known long, base double, score double"))
    others = parts.where("word is not null").select("row", "word", "n").join(words, "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    scored = others.sortWithinPartitions("word").mapInPandas(rare_part, "row long, known long, base double, score double")
    both = parts.where("word is null").drop("word").unionByName(scored, allowMissingColumns=True)
    sums = both.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n", "known", "base", "score")])
    return sums.select(
        "doc_id",
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )
