import random

import corpus_pipeline
from medalla.llm import near_dedup

TEXT = "the ferry leaves the northern harbour at seven and reaches the island before noon on most days"
OTHER = "a baker needs flour water salt and patience to make a loaf that keeps for a week"


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Made-up rows: an id on two texts, a row given twice, and rows without an id.
    rows = [(3, TEXT, "a"), (5, TEXT, "b"), (5, OTHER, "c"), (5, OTHER, "c"), (None, OTHER, "d"), (None, "one more text", "e"), (None, "one more text", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = near_dedup.without_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text, r.source) for r in kept.collect()) == [(0, "one more text", "e"), (3, TEXT, "a"), (5, OTHER, "c")]
    assert near_dedup.without_near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_near_duplicate_stage_keeps_columns_and_null_texts_once(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (4, TEXT, 9)], "doc_id long, text string, _extra int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(tuple(r) for r in kept.collect()) == [(1, None, 9), (4, TEXT, 9)]


def test_leak_stage_judges_each_row_by_its_own_text(spark, scratch):
    # Made-up rows: leaked texts without an id and under an id that a clean text shares.
    spark.createDataFrame([(1, TEXT)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, "so " + TEXT), (None, OTHER), (5, TEXT), (5, OTHER), (6, None), (7, TEXT), (8, OTHER)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, OTHER), (5, OTHER), (6, None), (8, OTHER)]


def test_whole_pipeline(spark, scratch):
    """From documents made up for the test, poor ones, near duplicates and leaks go, and the others are packed."""
    words = [a + b for a in ("stone", "river", "cloud", "green", "paper") for b in ("bridge", "light", "field", "house", "water", "song", "wood", "work")]
    good = [" ".join(random.Random(k).choices(words, k=40)).capitalize() + "." for k in range(60)]
    bad = [" ".join(f"%%{w}%%" for w in text.split()) for text in good]
    texts = good + bad + [good[1], None, "so " + TEXT + " " + good[2]]
    rows = [(k, text, "kept", "x") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, quality_score string, _row string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(k < 60)) for k in range(120) if k % 3]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, TEXT)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch, f"{scratch}/out").collect()
    assert {r.doc_id for r in packed} - {121} == set(range(60))
    for stage in (1, 2, 3):
        kept = spark.read.parquet(f"{scratch}/out/stage-{stage}.parquet")
        assert kept.columns == ["doc_id", "text", "quality_score", "_row"] and {r.quality_score for r in kept.collect()} == {"kept"}
