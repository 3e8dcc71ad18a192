"""Text quality by nearest-neighbour voting among labelled latent-semantic vectors.

Terms are pairs of neighbouring bytes, which show letter case, markup and noise in any language, and words that repeat
the word before. Their weights in the labelled sample span a latent space. A document is compared with every labelled
vector there, and the nearest vote for their labels in proportion to a power of their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TERMS = 1024
#: Weight of the term for repeated words beside that of a byte pair.
_REPEATS = 4
_BYTES_AT_ONCE = 1 << 20
_DOCS_AT_ONCE = 512


def term_weights(text: str | None) -> np.ndarray:
    """Square roots of a whole text's term counts; the last term is words that repeat the word before."""
    data = (text or "").encode()
    codes = np.frombuffer(data, np.uint8)
    counts = np.zeros(_TERMS + 1)
    for at in range(0, len(codes) - 1, _BYTES_AT_ONCE):
        some = codes[at : at + _BYTES_AT_ONCE + 1].astype(np.int32)
        counts[:_TERMS] += np.bincount(((some[:-1] * 257 + some[1:]) * 31 >> 3) % _TERMS, minlength=_TERMS)
    words = data.split()
    counts[_TERMS] = _REPEATS**2 * sum(map(eq, words, words[1:]))
    return np.sqrt(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVotes:
    """A fitted classifier: `space` maps term weights to latent vectors, `vectors` are the labelled ones."""

    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 25
    power: int = 8

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 in the votes for each row; the share in the sample where a text is like no labelled one."""
        if not len(self.labels):
            return np.ones(len(terms))
        share = float(self.labels.mean())
        cosine = _unit(terms @ self.space) @ self.vectors.T
        count = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** self.power
        # The small constant is a vote of the whole sample.
        return ((votes * self.labels[nearest]).sum(axis=1) + 1e-3 * share) / (votes.sum(axis=1) + 1e-3)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 8_000, dimensions: int = 64) -> NeighbourVotes:
    """Fits on `sample` different labelled texts at most, those whose hashes come first.

    docs has doc_id and text, labels doc_id and label (0 or 1; others do not count). Copies of a text count once for each
    label they have. The sample bounds what reaches the driver, about 2 KB a text, and what each document is compared
    with. Only ids and hashes are shuffled to choose it. Without any labelled text, every score is 1.
    """
    terms = F.pandas_udf(lambda texts: pd.Series([term_weights(x).astype(np.float16).tobytes() for x in texts]), "binary")
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    known = hashed.select("doc_id", "hash").join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id")
    chosen = known.select("hash", "label").distinct().orderBy("hash", "label").limit(sample)
    texts = hashed.select("hash", "text").join(F.broadcast(chosen), "hash").dropDuplicates(["hash", "label"])
    rows = texts.select("hash", terms("text").alias("terms"), "label").toPandas().sort_values(["hash", "label"])
    if rows.empty:
        return NeighbourVotes(np.zeros((_TERMS + 1, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    found = np.stack([np.frombuffer(x, np.float16) for x in rows["terms"]]).astype(np.float32)
    rarity = np.log((1 + len(found)) / (1 + (found > 0).sum(axis=0))) + 0.1
    weighted = _unit(found * rarity)
    # The leading eigenvectors of the terms' products are the right singular vectors of the weights.
    basis = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, :dimensions]
    space = (rarity[:, None] * basis).astype(np.float32)
    return NeighbourVotes(space, _unit(found @ space), rows["label"].to_numpy(np.float32))


def with_quality(docs: DataFrame, model: NeighbourVotes, name: str = "quality_score") -> DataFrame:
    """Adds a score in column `name` (0 to 1, higher: label 1 likelier) to every row. Null texts count as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        parts = [texts.iloc[at : at + _DOCS_AT_ONCE] for at in range(0, len(texts), _DOCS_AT_ONCE)]
        return pd.Series(np.concatenate([shared.value.score(np.stack([term_weights(x) for x in part])) for part in parts]), dtype="float64")

    return docs.withColumn(name, scores("text"))
