"""What each quality filter removes, in every order in which the filters can be applied.

A document passes or fails each filter whatever the order, so all that matters is
how many documents of a part have each combination of failures. With five filters
that is a tensor of 2x2x2x2x2 counts for each part. Every step of every order is
then one contraction of it: along each filter's axis it takes the documents that
pass (filters applied before), those that fail (the filter of this step), or all
(filters still to come).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.tables import stored

PASS, FAIL, ALL = (1.0, 0.0), (0.0, 1.0), (1.0, 1.0)
# Parts whose tensors are contracted at once.
PARTS_AT_ONCE = 256

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKUP = "[#$%&*|]"
WHITE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on a text alone: too short, too repetitive, too many capitals, markup characters."""
    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    count = F.size(words)
    return {
        "A": count < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * count,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(MARKUP),
    }


def filter_outcomes(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each document fails, and its labels: part, A to E, good, toxic.

    ``E`` fails a document whose whole text a document with a smaller doc_id has
    as well; rows without a doc_id come after all others. A null text counts as
    empty and a null source as the part ``""``. Each text is told by its SHA-256,
    so no group of copies is ever gathered: the smallest id of each text is an
    aggregate, and rows find it by text and id together.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.col("doc_id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    rows = stored(rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                              *[c.alias(name) for name, c in text_failures(F.col("text")).items()]), "filter-outcomes")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "of")
    found = rows.join(first, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return found.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        "part", "A", "B", "C", "D", F.col("of").isNull().alias("E"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )


def contracted(tensors: np.ndarray, selectors: list[list[tuple[float, float]]]) -> np.ndarray:
    """Sums of ``tensors`` (part, measure, one axis of 2 for each filter) under each selector: part, measure, selector."""
    chosen = np.array(selectors)
    axes = "abcdefgh"[: chosen.shape[1]]
    each = ",".join(f"s{axis}" for axis in axes)
    return np.rint(np.einsum(f"pm{axes},{each}->pms", tensors, *np.moveaxis(chosen, 1, 0), optimize=True)).astype(np.int64)


def filter_interactions(outcomes: DataFrame, filters: str = "ABCDE", marks: tuple[str, ...] = ("good", "toxic")) -> DataFrame:
    """Effects of every filter at every step of every order, for each part of the documents.

    ``outcomes`` has part, a boolean column for each filter (true: fails) and one
    for each mark. Returns one row for each part, filter_order and step (from 1):
    kept after the step, removed by it, redundant (failing, but gone before),
    unique_fails (failing this filter only), documents with each mark that it
    removed (``<mark>_lost``), and shapley, the filter's removals summed over all
    orders. Repeated rows each count; an empty table gives no rows. There are at
    most 2 to the number of filters counts for a part, however many documents.
    """
    cell = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(reversed(filters))), F.lit(0))
    counts = outcomes.groupBy("part", cell.alias("cell")).agg(
        F.count(F.lit(1)).alias("documents"), *[F.count_if(m).alias(m) for m in marks]
    )
    measures = ["documents", *marks]
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("cell", *measures)).alias("cells"))

    size = len(filters)
    orders = list(permutations(range(size)))
    before = [(order, step, set(order[:step])) for order in orders for step in range(size)]
    removed = [[PASS if f in gone else FAIL if f == order[step] else ALL for f in range(size)] for order, step, gone in before]
    kept = [[PASS if f in gone or f == order[step] else ALL for f in range(size)] for order, step, gone in before]
    failing = [[FAIL if f == own else ALL for f in range(size)] for own in range(size)]
    only = [[FAIL if f == own else PASS for f in range(size)] for own in range(size)]
    own = np.array([order[step] for order, step, _ in before])
    names = ["".join(filters[f] for f in order) for order, _, _ in before]
    steps = [step + 1 for _, step, _ in before]

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PARTS_AT_ONCE):
                rows = batch.iloc[at : at + PARTS_AT_ONCE]
                flat = np.zeros((len(rows), len(measures), 1 << size))
                for p, cells in enumerate(rows["cells"]):
                    for c in cells:
                        flat[p, :, c["cell"]] = [c[m] for m in measures]
                tensors = flat.reshape(len(rows), len(measures), *[2] * size)
                gone, total = contracted(tensors, removed), contracted(tensors[:, :1], failing)[:, 0]
                shapley = np.stack([gone[:, 0, own == f].sum(1) for f in range(size)], 1)
                out = {
                    "part": np.repeat(rows["part"].to_numpy(object), len(before)),
                    "filter_order": names * len(rows),
                    "step": steps * len(rows),
                    "kept": contracted(tensors[:, :1], kept).ravel(),
                    "removed": gone[:, 0].ravel(),
                    "redundant": (total[:, own] - gone[:, 0]).ravel(),
                    "unique_fails": contracted(tensors[:, :1], only)[:, 0][:, own].ravel(),
                    **{f"{m}_lost": gone[:, i + 1].ravel() for i, m in enumerate(marks)},
                    "shapley": shapley[:, own].ravel(),
                }
                yield pd.DataFrame(out)

    longs = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]
    return parts.mapInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in longs))
