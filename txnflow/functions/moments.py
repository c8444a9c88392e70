"""Per-sender measures and their mergeable state.

The four published measures of a group of amounts are the mean, the sample
standard deviation, the sum and the count of non-NULL amounts. Their mergeable
state is ``(n, total, m2)``: the count, the sum and the sum of squared
deviations from the mean. States of disjoint groups combine exactly with the
update of Chan, Golub and LeVeque (1983)::

    N = sum n_i    T = sum total_i    mean = T / N
    M2 = sum [ m2_i + n_i * (total_i / n_i - mean)^2 ]   over n_i > 0

which avoids the cancellation of the sum-of-squares shortcut. NaN amounts
propagate to total, m2 and every measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["mean_amount", "std_amount", "sum_amount", "count_amount"]
STATE_COLUMNS = ["n", "total", "m2"]


def measure_aggs(amount: Column) -> list[Column]:
    """Aggregate expressions of the four measures over ``amount``."""
    return [
        F.avg(amount).alias("mean_amount"),
        F.stddev_samp(amount).alias("std_amount"),
        F.sum(amount).alias("sum_amount"),
        F.count(amount).alias("count_amount"),
    ]


def state_aggs(amount: Column) -> list[Column]:
    """Aggregate expressions of the mergeable state over ``amount``."""
    n = F.count(amount)
    return [
        n.alias("n"),
        F.sum(amount).alias("total"),
        F.coalesce(F.var_pop(amount) * n, F.lit(0.0)).alias("m2"),
    ]


def measures_from_state(n: Column, total: Column, m2: Column) -> list[Column]:
    """The four measures of a state; NULL mean, deviation and sum when empty."""
    return [
        F.when(n > 0, total / n).alias("mean_amount"),
        F.when(n > 1, F.sqrt(m2 / (n - F.lit(1)))).alias("std_amount"),
        F.when(n > 0, total).alias("sum_amount"),
        n.alias("count_amount"),
    ]


def state_from_measures(mean: Column, std: Column, total: Column, count: Column) -> list[Column]:
    """A published result back as state: ``m2 = std^2 * (n - 1)``, 0 when std is NULL."""
    return [
        count.alias("n"),
        total.alias("total"),
        F.coalesce(std * std * (count - F.lit(1)), F.lit(0.0)).alias("m2"),
    ]


def to_measures(states: DataFrame, keys: list[str]) -> DataFrame:
    """Replace state columns by the four measures."""
    return states.select(*keys, *measures_from_state(F.col("n"), F.col("total"), F.col("m2")))


def combine_states(states: DataFrame, keys: list[str]) -> DataFrame:
    """Combine any number of states per key into one state per key.

    One window over the key gives the combined mean; the group-by that
    follows reuses the window's partitioning, so there is a single shuffle of
    the (already aggregated) states. A state with a count but no total, as some
    published results have, takes part by its ``mean`` if there is such a column.
    """
    by_key = Window.partitionBy(*keys)
    n, total, m2 = F.col("n"), F.col("total"), F.col("m2")
    live_total = F.when(n > 0, total)
    known = F.coalesce(live_total, F.when(n > 0, F.col("mean") * n)) if "mean" in states.columns else live_total
    mean_all = F.sum(known).over(by_key) / F.sum(F.when(known.isNotNull(), n)).over(by_key)
    spread = F.when(n > 0, m2 + F.coalesce(n * F.pow(known / n - mean_all, 2), F.lit(0.0))).otherwise(F.lit(0.0))
    return (
        states.withColumn("_spread", spread)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            F.sum(live_total).alias("total"),
            F.sum("_spread").alias("m2"),
        )
    )


def running_states(states: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Cumulative state after each step of ``order``, computed from the state before it.

    For step b with batch state ``(n, total, m2)`` and cumulative state
    ``(N', T', M2')`` of the steps before it, the new cumulative state is
    ``N = N' + n``, ``T = T' + total`` and
    ``M2 = M2' + m2 + N' n / N * (T'/N' - total/n)^2``: the pairwise merge.
    Running window sums evaluate that recurrence for every step at once.
    """
    n, total, m2 = F.col("n"), F.col("total"), F.col("m2")
    ordered = Window.partitionBy(*keys).orderBy(order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    live_total = F.when(n > 0, total)
    n_before = F.coalesce(F.sum(n).over(before), F.lit(0))
    mean_before = F.sum(live_total).over(before) / n_before
    shift = F.when(
        (n_before > 0) & (n > 0),
        n_before.cast("double") * n / (n_before + n) * F.pow(mean_before - total / n, 2),
    ).otherwise(F.lit(0.0))
    return (
        states.withColumn("_step", m2 + shift)
        .withColumn("_n", F.sum(n).over(upto))
        .withColumn("_total", F.sum(live_total).over(upto))
        .withColumn("_m2", F.sum("_step").over(upto))
        .drop("n", "total", "m2", "_step")
        .withColumnsRenamed({"_n": "n", "_total": "total", "_m2": "m2"})
    )
