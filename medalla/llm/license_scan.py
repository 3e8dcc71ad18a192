"""Licence notices in texts, found by the places of their rarest words.

Each notice has a key phrase that must stand in the text. Document frequencies over the whole corpus tell which words
of the phrase are rarest. The places of these words in a text, less their places in the phrase, must agree; there the
whole phrase is verified, and the rest of the notice is compared word by word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalla.llm.common import let

#: Runs of digits, letters and anything beyond ASCII, in lower-cased text.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a phrase whose places are intersected.
_RARE_WORDS = 2


@dataclass(frozen=True)
class Notice:
    """A licence notice, its mandatory phrase, and whether the phrase's places are reported."""

    label: str
    words: str
    phrase: str
    counted: bool = False

    @property
    def key(self) -> list[str]:
        return self.phrase.split()

    @property
    def before(self) -> int:
        """Words of the notice before the phrase."""
        return len(self.words.partition(self.phrase)[0].split())


NOTICES = (
    Notice("mit", "released under the mit license", "mit license", counted=True),
    Notice("apache", "licensed under the apache license version 2 0", "apache license", counted=True),
    Notice("gpl", "licensed under the gnu general public license version 3", "general public license", counted=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("all-rights-reserved", "copyright all rights reserved", "all rights reserved"),
)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0))


def document_frequencies(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """In how many texts each word of the notices' phrases occurs; words that never occur are left out."""
    known = sorted({word for notice in notices for word in notice.key})
    present = F.array_distinct(F.filter(_words(F.col("text")), lambda word: word.isin(known)))
    return {r["word"]: r["count"] for r in docs.select(F.explode(present).alias("word")).groupBy("word").count().collect()}


def _starts_by(words: Column, spots: Column, word: str, place: int) -> Column:
    """Where a phrase would start whose word number `place` is `word`."""
    return F.transform(F.filter(spots, lambda i: F.get(words, i) == word), lambda i: i - place)


def _phrase_starts(words: Column, spots: Column, notice: Notice, frequency: dict[str, int]) -> Column:
    """Where the notice's phrase stands. spots: the places of all rare words."""
    rarest = sorted(range(len(notice.key)), key=lambda k: (frequency.get(notice.key[k], 0), k))[:_RARE_WORDS]
    starts = [_starts_by(words, spots, notice.key[k], k) for k in rarest]
    phrase = lambda start: reduce(lambda a, b: a & b, [F.get(words, start + k).eqNullSafe(F.lit(w)) for k, w in enumerate(notice.key)])
    return F.filter(reduce(F.array_intersect, starts), phrase)


def _agreement(words: Column, starts: Column, notice: Notice) -> Column:
    """The largest share of the notice's words that stand at their places around one of the phrase's."""
    expected = notice.words.split()

    def share(start: Column) -> Column:
        same = [F.get(words, F.when(start >= notice.before - k, start - notice.before + k)).eqNullSafe(F.lit(w)).cast("int") for k, w in enumerate(expected)]
        return sum(same[1:], same[0]) / len(expected)

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence notices of every document.

    Returns doc_id, n_words, n_base, first_word and last_word (number of the counted phrases' places, the first and the
    last, in words from 0; null if there is none), base_labels and labels (of the counted and of all notices; sorted
    and comma-joined, empty if there is none) and score: the largest share of a notice's words around its phrase. Null
    texts are empty. Rows that repeat a doc_id stay.
    """
    frequency = document_frequencies(docs, notices)
    rare = sorted({w for n in notices for w in sorted(n.key, key=lambda w: (frequency.get(w, 0), n.key.index(w)))[:_RARE_WORDS]})

    def found(words: Column) -> Column:
        spots = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.get(words, i).isin(rare))
        starts = lambda spots: F.struct(*[_phrase_starts(words, spots, n, frequency).alias(f"_{k}") for k, n in enumerate(notices)])
        # Most texts have none of the rare words.
        place = let(spots, lambda spots: F.when(F.size(spots) > 0, starts(spots)))
        return let(place, lambda place: F.struct(F.size(words).alias("n_words"), place.alias("starts"), F.greatest(*[_agreement(words, place[f"_{k}"], n) for k, n in enumerate(notices)]).alias("score")))

    scanned = docs.select("doc_id", let(_words(F.col("text")), found).alias("found")).select("doc_id", "found.*")
    no_places, at = F.array().cast("array<int>"), lambda k: F.col("starts")[f"_{k}"]
    counted = F.coalesce(F.flatten(F.array(*[at(k) for k, n in enumerate(notices) if n.counted])), no_places)
    labels = lambda chosen: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(F.size(at(k)) > 0, n.label) for k, n in chosen])))), ",")
    return scanned.withColumn("counted", counted).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("counted").cast("long").alias("n_base"),
        F.array_min("counted").cast("long").alias("first_word"),
        F.array_max("counted").cast("long").alias("last_word"),
        labels([(k, n) for k, n in enumerate(notices) if n.counted]).alias("base_labels"),
        labels(list(enumerate(notices))).alias("labels"),
        "score",
    )
