"""Stages of the pipeline on tables whose ids are repeated or missing; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def say(seed):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(1000)}" for _ in range(60))


@pytest.mark.parametrize("stage", [corpus_pipeline.exact_duplicates, corpus_pipeline.near_duplicates])
def test_one_row_of_each_group_stays(spark, stage):
    # Rows loaded twice, one id on two texts, and equal texts without an id.
    rows = [(1, say(1)), (1, say(1)), (2, say(2)), (3, say(2)), (2, say(3)), (3, say(4)), (None, say(5)), (None, say(5)), (None, say(6)), (7, say(6))]
    kept = stage(spark, spark.createDataFrame([(*r, "a") for r in rows], SCHEMA), "").collect()
    twice = 3 if stage is corpus_pipeline.exact_duplicates else 2
    want = [(1, say(1)), (twice, say(2)), (2, say(3)), (3, say(4)), (None, say(5)), (7, say(6))]
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted((t, i) for i, t in want)


def test_mix_and_packing_keep_rows_without_ids(spark, data_root):
    rows = [(None, say(k), ("a", "b", None)[k % 3]) for k in range(60)] + [(1, None, "a"), (1, "", "a"), (1, say(99), "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.source_mix(spark, docs, "").collect()
    words = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", None)}
    taken = {s: sum(len((r["text"] or "").split()) for r in mixed if r["source"] == s) for s in words}
    assert abs(sum(taken.values()) - 1.5 * sum(words.values())) <= 3 * 60
    assert {r["text"] for r in mixed} <= {t for _, t, _ in rows}
    assert corpus_pipeline.packed_sequences(spark, docs, "").select("sequence_id", "offset").distinct().count() == len(rows)
    folder = f"{data_root}/sf0.001"
    kept = corpus_pipeline.toxicity(spark, docs, folder)
    assert kept.count() == len(rows)
    for stage in (corpus_pipeline.toxicity, corpus_pipeline.source_mix, corpus_pipeline.packed_sequences):
        assert stage(spark, docs.limit(0), folder).count() == 0
