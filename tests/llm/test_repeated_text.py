"""A string common to many texts, on texts made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from txnflow.llm import repeated_text


def test_passages_around_a_common_string_are_dealt_to_all_tasks(spark):
    rng = random.Random(5)
    say = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    notice = say(150)
    rows = [(i, say(300) + notice + say(300)) for i in range(300)]
    blocks = repeated_text.blocks_of(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).localCheckpoint()
    splitters = np.array([1 << 61, 1 << 62], np.int64)
    answers = repeated_text.cell_answers(blocks, splitters)
    sent = repeated_text.passage_hashes(blocks, answers, splitters, 8)
    sizes = [r[1] for r in sent.groupBy("bucket").agg(F.sum(F.length("hashes"))).collect()]
    assert len(sizes) == 8 and max(sizes) < 0.2 * sum(sizes)
