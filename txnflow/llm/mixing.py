"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations only.

Each source has a target, in words. Every document gets the whole copies that
its expected number of copies holds for certain; what is left of that number is
its inclusion probability. Documents are then ranked by their random odds
divided by their inclusion odds, and the first ones are taken until the source
has its words: a sample of fixed size with unequal probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.tables import WORD, stored

SHARE = 1.5
MAX_COPIES = 2
WEIGHTS = (3, 1, 2)
# The end of a source's sample is found in LEVELS passes, each cutting a step of the ranks into STEPS.
STEPS = 128
LEVELS = 3
# So many single documents, at most, close the gap that is left after the sample.
CLOSERS = 3
SEED = 20


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Target words of each source: source_key, source_size, target.

    ``sizes`` has a row for each document. Sources, in code point order with
    null last, take the weights in turn and share ``share`` of all words. No
    target exceeds MAX_COPIES times its source; the excess goes to the others
    by weight. With the sources ordered by limit over weight, the first so many
    are at their limit, so one running sum finds all targets.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source_key").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    weighed = weighed.withColumn("limit", F.col("source_size") * float(MAX_COPIES))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source_key").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .select("source_key", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def of_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with a table of one row for each source, null being a source as well.

    That table is broadcast, so the rows of a large source stay in many tasks.
    """
    renamed = per_source.withColumnRenamed("source_key", "key")
    return rows.join(F.broadcast(renamed), F.col("source_key").eqNullSafe(F.col("key")), how).drop("key")


def copies_to_take(sizes: DataFrame, targets: DataFrame, preference: Column | None = None, seed: int = SEED) -> DataFrame:
    """Number of copies of each document: the columns of ``sizes``, source_size, target and copies.

    ``sizes`` has doc_id, source_key and size. ``preference`` says how likely a
    document is against others of its source, per word; by default it grows with
    the logarithm of the length, so that a mix has fewer fragments. What
    documents at MAX_COPIES can't take is shared by the others of their source,
    each by its distance from that limit, so the expected words always add up
    to the target. Random
    numbers come from a hash of doc_id, so reruns agree. A source misses its
    target by about half the difference between two of its documents' sizes.
    """
    liking = F.log1p(F.col("size").cast("double")) if preference is None else preference
    rows = of_source(sizes.withColumn("liking", liking), targets)
    usual = rows.groupBy("source_key").agg((F.sum(F.col("liking") * F.col("size")) / F.sum("source_size") * F.count(F.lit(1))).alias("usual"))
    expected = F.try_divide(F.col("target") * F.col("liking"), F.col("source_size") * F.col("usual"))
    most = F.lit(float(MAX_COPIES))
    rows = of_source(rows, usual).withColumn("expected", F.least(F.coalesce(expected, F.lit(0.0)), most))
    reached = F.sum(F.col("expected") * F.col("size"))
    excess = F.try_divide(F.first("target") - reached, F.first("source_size") * most - reached)
    rows = of_source(rows, rows.groupBy("source_key").agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(excess, F.lit(0.0)))).alias("excess")))
    # A share that is only a rounding error changes nothing.
    raised = F.col("expected") * (1 - F.col("excess")) + most * F.col("excess")
    rows = rows.withColumn("expected", F.when((F.col("expected") < most) & (F.col("excess") > 1e-9), raised).otherwise(F.col("expected"))).drop("excess")
    # Uniform in (0, 1), and never at its ends.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + F.lit(0.5)) / F.lit(2.0**52)
    chance = F.greatest(F.col("expected") - F.col("certain"), F.lit(1e-9))
    rows = rows.withColumn("certain", F.floor("expected")).withColumn("odds", (uniform / (1 - uniform)) / (chance / (1 - chance)))
    rows = rows.withColumn("rank", F.col("odds") / (1 + F.col("odds"))).drop("liking", "usual", "expected", "odds")

    rows = stored(rows, "mix-ranks")
    left = rows.groupBy("source_key").agg((F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("need"))
    cut = left.withColumn("cut", F.lit(0.0))
    for level in range(1, LEVELS + 1):
        cut = stored(narrowed(rows, cut, float(STEPS) ** -level), "mix-cut")
    rows = of_source(rows, cut).withColumn("taken", (F.col("certain") < MAX_COPIES) & (F.col("rank") < F.col("cut")))

    rows = rows.withColumn("copies", (F.col("certain") + F.col("taken").cast("int")).cast("int"))
    for _ in range(CLOSERS):
        rows = with_closer(rows)
    return rows.select(*sizes.columns, "source_size", "target", "copies")


def with_closer(rows: DataFrame) -> DataFrame:
    """Take one more document of each source where that brings its words closer to what it needs."""
    need, size = F.col("need"), F.col("size")
    closer = (F.col("certain") == F.col("copies")) & (F.col("copies") < MAX_COPIES) & (F.abs(size - need) < need)
    last = rows.groupBy("source_key").agg(F.min(F.when(closer, F.struct(F.abs(size - need), "doc_id", "size"))).alias("last"))
    also = closer & (F.col("doc_id") == F.col("last.doc_id"))
    return of_source(rows, last).select(
        *[c for c in rows.columns if c not in ("copies", "need")],
        (F.col("copies") + F.coalesce(also, F.lit(False)).cast("int")).alias("copies"),
        (need - F.coalesce("last.size", F.lit(0))).alias("need"),
    )


def narrowed(rows: DataFrame, cut: DataFrame, width: float) -> DataFrame:
    """Move each source's cut up by as many steps of ``width`` as fit into the words it still needs.

    Rows are summed by source and step before they are shuffled, so a running
    sum is over at most STEPS rows, however many documents a source has.
    """
    open_rows = rows.where(F.col("certain") < MAX_COPIES).select("source_key", "size", "rank")
    ahead = of_source(open_rows, cut).withColumn("step", F.floor((F.col("rank") - F.col("cut")) / width))
    sums = ahead.where((F.col("step") >= 0) & (F.col("step") < STEPS)).groupBy("source_key", "step", "need").agg(F.sum("size").alias("words"))
    until = sums.withColumn("until", F.sum("words").over(Window.partitionBy("source_key").orderBy("step")))
    found = until.groupBy("source_key").agg(
        F.min(F.when(F.col("until") > F.col("need"), F.col("step"))).alias("full"),
        F.max(F.when(F.col("until") <= F.col("need"), F.col("until"))).alias("words"),
    )
    return of_source(cut, found, "left").select(
        "source_key",
        (F.col("need") - F.coalesce("words", F.lit(0))).alias("need"),
        (F.col("cut") + F.coalesce("full", F.lit(STEPS)) * width).alias("cut"),
    )


def document_copies(documents: DataFrame, **options) -> DataFrame:
    """How often a mix takes each row: doc_id, source_key, size, source_size, target and copies."""
    sizes = documents.select("doc_id", F.col("source").alias("source_key"), word_count(F.col("text")).alias("size"))
    sizes = stored(sizes, "mix-sizes")
    return copies_to_take(sizes, source_targets(sizes), **options)


def mixed_sizes(documents: DataFrame, **options) -> DataFrame:
    """What a mix takes of each document: doc_id, size, source_size, target and taken, in words.

    Null texts have no words and null is a source of its own. An empty table
    gives an empty result; repeated rows are treated alike.
    """
    return document_copies(documents, **options).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
