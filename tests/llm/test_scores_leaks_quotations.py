import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from medalla.llm import decontamination, lm_scoring, quality, quotations
from medalla.llm.queries import tokenizer_text

# All texts here are made up for the tests.
WORDS = [f"w{k}" for k in range(3000)]
ITEM = " ".join(WORDS[:30])


def docs(spark, texts):
    return spark.createDataFrame([(k, text, "x", "y") for k, text in enumerate(texts)], "doc_id long, text string, size string, score string")


def all_cuts(word, logs):
    """Summed probability over every way to cut a word."""
    if not word:
        return 1.0
    return sum(math.exp(p) * all_cuts(word[len(piece) :], logs) for piece, p in logs.items() if word.startswith(piece))


def test_lattice_sums_all_segmentations():
    end = lm_scoring._END
    pieces = ["a", "b", "ab", "ba", "aba", end, "a" + end, "ab" + end]
    logs = dict(zip(pieces, np.log(np.arange(1, 9) / 36).tolist()))
    lattice = lm_scoring.PieceLattice(pieces, list(logs.values()))
    for size in range(1, 6):
        for word in map("".join, itertools.product("ab", repeat=size)):
            assert math.exp(lattice.log_probability(word.encode())) == pytest.approx(all_cuts(word + end, logs))
    totals, same = [0.0] * len(pieces), [0.0] * len(pieces)
    lattice.add_expected(b"abab", totals, np.exp(lattice.logs).tolist())
    assert sum(n * len(p) for n, p in zip(totals, pieces)) == pytest.approx(5)  # symbols are covered once
    lattice._add_expected_of_long("abab" + end, lattice._arcs("abab" + end), same)
    assert totals == pytest.approx(same)
    lattice.add_expected(b"ab" * 2_000, totals, np.exp(lattice.logs).tolist())
    assert sum(n * len(p) for n, p in zip(totals, pieces)) == pytest.approx(5 + 4_001)
    assert lattice.log_probability(b"c") == -math.inf


def test_words_cut_together_score_like_single_ones():
    end = lm_scoring._END
    pieces = ["a", "b", "ab", "ba", "aba", "bbbb", end, "a" + end, "ab" + end]
    lattice = lm_scoring.PieceLattice(pieces, np.log(np.arange(1, 10) / 45).tolist())
    words = ["".join(w).encode() for size in range(9) for w in itertools.product("ab", repeat=size)] * 10 + [b"ab" * 60, b"ba" * 2_000, b"abab"]
    assert lattice.log_probabilities(words).tolist() == pytest.approx([lattice.log_probability(w) for w in words])
    totals = [0.0] * len(pieces)
    for word in words:
        lattice.add_expected(word, totals, np.exp(lattice.logs).tolist())
    assert lattice.expected(words).tolist() == pytest.approx(totals)
    assert lattice.log_probabilities([b"abc", b"c"]).tolist() == [-math.inf, -math.inf]
    assert lattice.log_probabilities([]).size == 0 and lattice.expected([]).sum() == 0


def test_frequent_and_joined_words_score_alike(spark, monkeypatch):
    texts = [" \x0bThe  cat\tsat\n", "\x1c the É é", None, "cat " * 50 + "unseen " * 3, "", "  "]
    whole = lm_scoring.score_texts(docs(spark, texts), docs(spark, texts[:3]), tokenizer_text()).orderBy("doc_id").collect()
    assert [r.n_tokens for r in whole] == [4, 5, 1, 54, 1, 1]
    assert [r.n_known for r in whole] == [4, 5, 1, 51, 1, 1]
    monkeypatch.setattr(lm_scoring, "_FREQUENT_WORDS", 0)
    joined = lm_scoring.score_texts(docs(spark, texts), docs(spark, texts[:3]), tokenizer_text()).orderBy("doc_id").collect()
    for a, b in zip(whole, joined):
        assert (a.n_tokens, a.n_known, a.base_score, a.score) == pytest.approx((b.n_tokens, b.n_known, b.base_score, b.score))


def test_text_scores(spark):
    training = docs(spark, ["the cat sat", "The cat ran", None, "the end"])
    texts = ["the cat", "the dog", None, "", "\x0b zzz", "q" * 20_000]
    got = lm_scoring.score_texts(docs(spark, texts), training, tokenizer_text()).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [3, 3, 1, 1, 2, 2]
    assert [r.n_known for r in got] == [3, 2, 1, 1, 1, 1]
    assert got[0].train_tokens == 8 + 4
    assert got[0].base_score == pytest.approx(sum(math.log10((c + 1) / (12 + 1 * (6 + 1))) for c in (3, 2, 4)))
    assert got[0].score > got[1].score > got[5].score > -math.inf
    nothing = lm_scoring.score_texts(docs(spark, texts[:1]), training.limit(0), tokenizer_text()).first()
    assert nothing.n_known == 0 and nothing.base_score == 0 and nothing.score < 0


def test_benchmark_passages(spark):
    other = " ".join(WORDS[100:400])
    changed = ITEM.replace("w15 ", "changed ")
    texts = [other + " " + ITEM.upper().replace(" ", ", ") + " " + other, ITEM, other, None, "", " ".join(WORDS[:12]), changed, " ".join(WORDS[1:30]), "w1 w2", ITEM]
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "w1 w2"), (None, ITEM), (7, ITEM)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_passages(docs(spark, texts), items).collect()}
    assert got.keys() == {(0, 7), (1, 7), (7, 7), (8, 9), (9, 7)}
    assert got[0, 7] == got[1, 7] == 1 > got[7, 7] >= 0.8
    assert decontamination.benchmark_passages(docs(spark, texts).limit(0), items).count() == 0
    assert decontamination.benchmark_passages(docs(spark, texts), items.limit(0)).count() == 0


def test_many_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_ITEMS_AT_ONCE", 3)
    passages = [" ".join(WORDS[40 * k : 40 * k + 25]) for k in range(10)]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    got = decontamination.benchmark_passages(docs(spark, ["start " + p for p in passages]), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k, k) for k in range(10)}


def labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, label int")


def test_quality_votes_are_those_of_a_plain_loop(spark):
    rng = np.random.default_rng(6)
    model = quality.NeighbourVotes(rng.random((quality._TERMS + 1, 5), np.float32), quality._unit(rng.random((40, 5))), rng.integers(0, 2, 40).astype(np.float32), 7, 3)
    texts = [" ".join(rng.choice(WORDS, 20)) for _ in range(9)]
    for row in quality.with_quality(docs(spark, texts), model, "text_quality").collect():
        own = quality.term_weights(row.text) @ model.space
        alike = sorted(((float(own @ v / np.linalg.norm(own)), label) for v, label in zip(model.vectors, model.labels)), reverse=True)[:7]
        votes = sum(max(a, 0) ** 3 for a, _ in alike)
        want = (sum(max(a, 0) ** 3 * label for a, label in alike) + 1e-3 * model.labels.mean()) / (votes + 1e-3)
        assert abs(row.text_quality - want) < 1e-5


def test_quality_without_labelled_texts(spark):
    model = quality.fit(docs(spark, ["a", "b"]), labels(spark, []))
    assert [r.quality_score for r in quality.with_quality(docs(spark, ["a", None]), model).collect()] == [1, 1]


def test_quality_votes_on_texts_that_were_not_learnt(spark):
    rng = np.random.default_rng(5)
    good = [" ".join(rng.choice(WORDS, 60)).capitalize() for _ in range(120)]
    bad = [" ".join(w + "%%%" for w in rng.choice(WORDS, 60)) for _ in range(60)] + [" ".join(np.repeat(rng.choice(WORDS, 6), 10)) for _ in range(60)]
    rows = [(t, label) for texts, label in ((good, 1), (bad, 0)) for t in texts]
    learnt = rows[::2] + [(None, 1), ("", 1), ("x", None)] + [rows[0]] * 50
    model = quality.fit(docs(spark, [t for t, _ in learnt]), labels(spark, [label for _, label in learnt]))
    assert len(model.labels) == len({text for text, _ in learnt} - {"x"})
    got = quality.with_quality(docs(spark, [t for t, _ in rows[1::2]] + [None, "", "a" * 3_000_000]), model).orderBy("doc_id").collect()
    right = [(r.quality_score >= 0.7) == (label == 1) for r, (_, label) in zip(got, rows[1::2])]
    assert np.mean(right) > 0.97
    assert all(0 <= r.quality_score <= 1 for r in got)
    assert quality.with_quality(docs(spark, ["a"]).limit(0), model).count() == 0


MAIL = [  # thread, order, text
    ("a", 1, "Shall we meet?\nOn Monday."), ("a", 2, "> Shall we meet?\n> on  MONDAY\nYes."), ("a", 3, ">> Shall we meet?\n>> On Monday.\n> Yes.\n\nGood."),
    ("a", 4, "> Shall we meet?\n> On Monday.\nNo."), ("a", 5, "> never written\nWhat?"), ("a", 6, None), ("a", 7, ""), ("a", 8, "> Good."),
    ("b", 2, "> Yes.\nOther thread."), (None, 1, "Hi"), (None, 2, "> Hi\nHello"), ("a", None, "> Good.\nlost"),
]


def test_conversations_from_quotations(spark):
    messages = spark.createDataFrame([(t, o, "user", x, "z") for t, o, x in MAIL], "thread string, sent long, role string, text string, depth string")
    got = {(r.thread, r.sent): r for r in quotations.link_conversations(messages, ["thread"], "sent").collect()}
    assert len(got) == len(MAIL)
    assert {k: r.reply_to for k, r in got.items() if r.reply_to} == {("a", 2): 1, ("a", 3): 2, ("a", 4): 1, ("a", 8): 3, (None, 2): 1}
    assert [got["a", k].depth for k in range(1, 9)] == [0, 1, 2, 1, 0, 0, 0, 3]
    assert [got["a", k].conversation for k in range(1, 9)] == [1, 1, 1, 1, 5, 6, 7, 1]
    assert [got["a", k].text for k in (1, 2, 3, 8)] == ["Shall we meet?\nOn Monday.", "Yes.", "Good.", None]
    assert (got["a", 3].quotes, got["a", 3].linked_quotes) == (2, 2)
    assert quotations.link_conversations(messages.where(F.lit(False)), ["thread"], "sent").count() == 0


def test_cut_and_interleaved_quotes_are_found(spark):
    # Made-up mails: long ones, and answers that quote a part of them.
    first = "Dear all,\nthe hall is free.\n\nWho brings\nthe chairs?\n\n-- \nAnn"
    second = "Dear all,\nthe lamps are broken.\nCan someone mend them?\n-- \nBen"
    texts = {
        1: first,
        2: second,
        3: "> Who brings the chairs?\nI do.",
        4: "> the hall is free.\nGood.\n> Who brings\n> the chairs?\nNot me.",
        5: "> Dear all,\n> the lamps are broken.\n\n> Can someone mend them?\nYes.",
        6: "> Good.\n>> Who brings\n>> the chairs?\n> Not me.\nPity.",
        7: "> Dear all,\n> never written\n> Can someone mend them?\nNo.",
    }
    messages = spark.createDataFrame([("a", k, "user", x) for k, x in texts.items()], "thread string, sent long, role string, text string")
    got = {r.sent: r for r in quotations.link_conversations(messages, ["thread"], "sent").collect()}
    assert {k: r.reply_to for k, r in got.items()} == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: 4, 7: 2}
    assert {k: r.conversation for k, r in got.items()} == {1: 1, 2: 2, 3: 1, 4: 1, 5: 2, 6: 1, 7: 2}
    assert (got[4].quotes, got[4].linked_quotes, got[4].text) == (2, 2, "Good.\nNot me.")
