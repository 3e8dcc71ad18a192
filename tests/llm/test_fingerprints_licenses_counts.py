import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from medalla.llm import fingerprints, license_scan, token_counts

DOCS = "doc_id long, text string, tree string, found string"


def docs(spark, texts, first=0):
    """Texts made up for the test, with extra columns whose names clash with inner ones."""
    return spark.createDataFrame([(first + k, text, "x", "y") for k, text in enumerate(texts)], DOCS)


LONG = "\n".join(f"paragraph number {k} has its own words" for k in range(100))
TEXTS = ["", None, "a", "one line 👩‍👩 of text", LONG, LONG.replace("number 40 ", "number forty "), LONG, "é" * 5000, "\n\n\n", "end " * 300]


def test_fingerprints_of_documents_and_edited_copies(spark):
    got = fingerprints.with_edits(docs(spark, TEXTS, first=-3)).orderBy("doc_id").collect()
    texts = [t or "" for t in TEXTS]
    for r, text, after in zip(got, texts, [*texts[1:], texts[0]], strict=True):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
        assert (r.edited_paragraph is None) == (text == edited)
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    prints = [r.fingerprint for r in got]
    assert all((prints[i] == prints[j]) == (texts[i] == texts[j]) for i in range(len(texts)) for j in range(i))
    assert got[4].near_next == 0.99 and got[4].near_edited >= 0.75
    assert got[4].edited_paragraph == LONG[: len(LONG) * 3 // 4].count("\n")


def test_the_first_different_paragraph_is_located(spark):
    pair = spark.createDataFrame([(LONG, TEXTS[5]), (LONG, LONG), (LONG, LONG + "\nmore"), ("", "x")], "a string, b string")
    trees = pair.select(fingerprints.tree(F.col("a")).alias("a"), fingerprints.tree(F.col("b")).alias("b"))
    assert [r[0] for r in trees.select(fingerprints.first_difference(F.col("a"), F.col("b"))).collect()] == [40, None, 99, 0]


def test_fingerprints_of_repeated_null_and_no_ids(spark):
    rows = docs(spark, TEXTS).withColumn("doc_id", F.when(F.col("doc_id") > 5, F.lit(None)).otherwise(F.floor(F.col("doc_id") / 2)))
    assert fingerprints.with_edits(rows).count() == len(TEXTS)
    assert fingerprints.with_edits(rows.limit(0)).count() == 0
    one = fingerprints.with_edits(docs(spark, ["abcdefgh"])).first()
    assert one.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest()


# Made-up texts around real licence phrases.
LICENSED = [
    None, "", "MIT License", "the mit  licence", "Apache-License mit license, MIT\nlicense.", "mit mit license license",
    "Released under the MIT License.", "x " * 5000 + "GNU General Public License general public license", "Émit license",
    "permission is hereby granted, free of charge, to any person", "Licensed under CC BY-NC 4.0.", "lesser general public license",
    "All rights reserved", "mit", "license",
]


def test_license_phrases_match_a_plain_search(spark):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    got = license_scan.scan_licenses(docs(spark, LICENSED)).orderBy("doc_id").collect()
    for r, text in zip(got, LICENSED, strict=True):
        lowered = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")
    by_text = dict(zip(LICENSED, got))
    assert by_text["Released under the MIT License."].score == 1
    assert by_text["Licensed under CC BY-NC 4.0."].labels == "cc-by-nc"
    assert by_text["lesser general public license"].labels == "gpl,lgpl"
    assert license_scan.scan_licenses(docs(spark, []).limit(0)).count() == 0


def brute_count(word, entries):
    count = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in entries), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


@pytest.mark.parametrize("seed", range(20))
def test_longest_match_counts_equal_a_plain_search(seed):
    rng = random.Random(seed)
    entries = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
    automaton = token_counts.LongestMatch(entries)
    for _ in range(200):
        word = "".join(rng.choices("abcd", k=rng.randint(0, 14)))
        assert automaton.count(word) == brute_count(word, entries)


def test_token_counts_of_documents(spark):
    from medalla.llm.queries import tokenizer_text

    texts = [None, "", "Hello, world", "a1b22", "日本", "z" * 500]
    got = token_counts.count_tokens(docs(spark, texts), tokenizer_text()).orderBy("doc_id").collect()
    entries = set(token_counts.byte_vocabulary(tokenizer_text(), "Ā"))
    for r, text in zip(got, texts, strict=True):
        words = re.findall(r"[^\W\d_]+|\d|[^\w\s]+", (text or "").lower())
        assert r.n_words == len(words)
        assert r.n_tokens == sum(brute_count(w.encode().decode("latin-1") + "Ā", entries) for w in words)
