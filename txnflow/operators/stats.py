"""Per-sender statistics of transaction rows, per batch, merged and derived.

Every aggregate here is a hash aggregate with a partial (map-side) phase, so
a hot sender is reduced inside each task before the shuffle and never sits
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions import moments
from txnflow.functions.batches import batch_id, utc_day
from txnflow.functions.text import sender_norm_key

SENDER = "account_sender_name"


def sender_stats(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean, sample deviation, sum and count of ``amount`` per sender (and ``keys``)."""
    group = [*(keys or []), SENDER]
    return rows.groupBy(*group).agg(*moments.measure_aggs(F.col("amount")))


def stats_after_withdrawal(rows: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The measures per sender without the rows of ``withdrawn`` objects, whose amounts are counted beside them.

    A sender of withdrawn objects only keeps a row, with a count of 0.
    """
    marked = rows.join(withdrawn.select("landed_name", F.lit(True).alias("_withdrawn")), "landed_name", "left")
    gone = F.col("_withdrawn").isNotNull()
    return marked.groupBy(SENDER).agg(
        *moments.measure_aggs(F.when(~gone, F.col("amount"))), F.count(F.when(gone, F.col("amount"))).alias("withdrawn_count")
    )


def stats_with_recovered(rows: DataFrame, recovered: DataFrame) -> DataFrame:
    """The measures per sender over both kinds of rows, and how many of the amounts were recovered."""
    both = rows.select(SENDER, "amount", F.lit(False).alias("_recovered")).unionByName(
        recovered.select(SENDER, "amount", F.lit(True).alias("_recovered"))
    )
    return both.groupBy(SENDER).agg(
        *moments.measure_aggs(F.col("amount")), F.count(F.when(F.col("_recovered"), F.col("amount"))).alias("recovered_count")
    )


def sender_activity_by_day(rows: DataFrame) -> DataFrame:
    """Transactions and amount per UTC day of sending and sender; rows without a time form a NULL day."""
    return rows.groupBy(utc_day(F.col("sent_at")).alias("day"), SENDER).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("sum_amount")
    )


def sender_states(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mergeable ``(n, total, m2)`` per sender (and ``keys``)."""
    group = [*(keys or []), SENDER]
    return rows.groupBy(*group).agg(*moments.state_aggs(F.col("amount")))


def with_batch_id(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Rows tagged with the 2-hour batch of their object's landing time."""
    batches = objects.select("landed_name", batch_id(F.col("landed_at")).alias("batch_id"))
    return rows.join(batches, "landed_name")


def merge_stats(states: DataFrame) -> DataFrame:
    """Measures per sender from any number of partial states per sender."""
    return moments.to_measures(moments.combine_states(states, [SENDER]), [SENDER])


def published_result_to_state(result: DataFrame) -> DataFrame:
    """A published result as mergeable state."""
    return result.select(
        SENDER,
        *moments.state_from_measures(
            F.col("mean_amount"), F.col("std_amount"), F.col("sum_amount"), F.col("count_amount")
        ),
    )


def merge_with_published(result: DataFrame, new_state: DataFrame) -> DataFrame:
    """Measures of a published result and new state together, as if aggregated in one pass."""
    cols = [SENDER, "n", "total", "m2"]
    old = result.select(
        SENDER,
        *moments.state_from_measures(F.col("mean_amount"), F.col("std_amount"), F.col("sum_amount"), F.col("count_amount")),
        F.col("mean_amount").alias("mean"),
    )
    return merge_stats(old.unionByName(new_state.select(*cols), allowMissingColumns=True))


def stats_state_by_batch(batch_states: DataFrame) -> DataFrame:
    """Cumulative state per sender after each batch it appears in."""
    running = moments.running_states(batch_states, [SENDER], "batch_id")
    return running.select("batch_id", SENDER, "n", "total", "m2")


def top_senders(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k senders with most counted amounts, ranked.

    Ties: larger sum first (NaN and NULL last), then sender in code-point
    order, NULL last. Ranking is a global top-k: each task keeps its own k
    best rows before a single final merge of at most k rows per task.
    """
    nan_last = F.when(F.isnan("sum_amount") | F.col("sum_amount").isNull(), F.lit(1)).otherwise(F.lit(0))
    order = [
        F.col("count_amount").desc(),
        nan_last.asc(),
        F.col("sum_amount").desc(),
        F.col(SENDER).cast("binary").asc_nulls_last(),
    ]
    top = stats.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", SENDER, *moments.MEASURES)


def approx_distinct_senders(rows: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate of distinct non-NULL senders per batch, from mergeable sketches with 2^precision registers."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(SENDER, precision))
    return rows.groupBy("batch_id").agg(estimate.alias("senders"))


def sender_amount_quantiles(rows: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile of non-NULL, non-NaN amounts per sender.

    ``percentile_approx`` keeps a bounded quantile sketch per sender and
    merges sketches across tasks, so a hot sender is summarised in parallel.
    Its values are amounts of the sender within ``1 / accuracy`` rank error.
    """
    amounts = rows.filter(F.col("amount").isNotNull() & ~F.isnan("amount"))
    both = amounts.groupBy(SENDER).agg(F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("ranks"))
    return both.select(SENDER, F.col("ranks")[0].alias("p50"), F.col("ranks")[1].alias("p95"))


def sender_amount_outliers(rows: DataFrame, stats: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows more than ``threshold`` sample deviations from their sender's mean.

    The per-sender statistics join back to the rows with a null-safe key, so
    the NULL sender is a sender like any other.
    """
    usable = stats.filter(
        F.col("std_amount").isNotNull() & ~F.isnan("std_amount") & (F.col("std_amount") > 0)
    ).select(F.col(SENDER).alias("_sender"), "mean_amount", "std_amount")
    joined = rows.join(usable, rows[SENDER].eqNullSafe(usable["_sender"]))
    z = (F.col("amount") - F.col("mean_amount")) / F.col("std_amount")
    flagged = joined.filter(
        F.col("amount").isNotNull()
        & ~F.isnan("amount")
        & (F.abs(F.col("amount") - F.col("mean_amount")) > F.lit(threshold) * F.col("std_amount"))
    )
    return flagged.select("landed_name", "record_no", SENDER, "amount", z.alias("z"))


def sender_key_variants(rows: DataFrame) -> DataFrame:
    """Normalised sender keys (NFC, trimmed, lower-cased) with several raw forms.

    Raw senders are first counted per value (partial aggregation absorbs a
    hot sender); only the distinct raw senders go through normalisation.
    """
    raw = rows.filter(F.col(SENDER).isNotNull()).groupBy(SENDER).agg(F.count(F.lit(1)).alias("rows"))
    keyed = raw.withColumn("norm_key", sender_norm_key(F.col(SENDER)))
    grouped = keyed.groupBy("norm_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows")
    )
    return grouped.filter(F.col("variants") > 1)
