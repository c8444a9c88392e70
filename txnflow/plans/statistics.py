"""Per-sender statistics reports over landed rows, inbox rows and published results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators import stats, transactions, validation
from txnflow.tables import Tables

SENDER = stats.SENDER


def _rows(t: Tables) -> DataFrame:
    return validation.transaction_rows(t.landed_records)


def sender_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample deviation, sum and count of amount per sender over PROCESSED objects."""
    return stats.sender_stats(_rows(Tables(spark, folder)))


def sender_stats_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The four measures per 2-hour landing batch and sender."""
    t = Tables(spark, folder)
    return stats.sender_stats(stats.with_batch_id(_rows(t), t.landed_objects), ["batch_id"])


def sender_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and amount per sender and UTC day of sending."""
    return stats.sender_activity_by_day(_rows(Tables(spark, folder)))


def sender_stats_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The four measures per landed object and sender."""
    return stats.sender_stats(_rows(Tables(spark, folder)), ["landed_name"])


def merge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch states combined into the statistics of all batches."""
    t = Tables(spark, folder)
    batch_states = stats.sender_states(stats.with_batch_id(_rows(t), t.landed_objects), ["batch_id"])
    return stats.merge_stats(batch_states)


def published_result_to_state(spark: SparkSession, folder: str) -> DataFrame:
    """The published result as mergeable state."""
    return stats.published_result_to_state(Tables(spark, folder).published_results)


def merge_with_published_result(spark: SparkSession, folder: str) -> DataFrame:
    """The published result updated with the statistics of all landed rows."""
    t = Tables(spark, folder)
    return stats.merge_with_published(t.published_results, stats.sender_states(_rows(t)))


def result_project(spark: SparkSession, folder: str) -> DataFrame:
    """Sender, mean and count of the old (published) and new result, tagged by side."""
    t = Tables(spark, folder)
    cols = [SENDER, "mean_amount", "count_amount"]
    old = t.published_results.select(F.lit("old").alias("side"), *cols)
    new = stats.sender_stats(_rows(t)).select(F.lit("new").alias("side"), *cols)
    return old.unionByName(new)


def top_senders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k senders with most counted amounts."""
    return stats.top_senders(stats.sender_stats(_rows(Tables(spark, folder))), k)


def approx_distinct_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per 2-hour batch."""
    t = Tables(spark, folder)
    return stats.approx_distinct_senders(stats.with_batch_id(_rows(t), t.landed_objects))


def sender_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of amount per sender."""
    return stats.sender_amount_quantiles(_rows(Tables(spark, folder)))


def sender_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows more than three sample deviations from their sender's mean."""
    rows = _rows(Tables(spark, folder))
    return stats.sender_amount_outliers(rows, stats.sender_stats(rows))


def sender_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sender names differing only by case, spaces or Unicode form."""
    return stats.sender_key_variants(_rows(Tables(spark, folder)))


def parquet_sender_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sender statistics over the inbox Parquet rows."""
    return stats.sender_stats(Tables(spark, folder).inbound_parquet_rows)


def all_source_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sender statistics over landed PROCESSED rows and inbox Parquet rows together."""
    t = Tables(spark, folder)
    cols = [SENDER, "amount"]
    both = _rows(t).select(*cols).unionByName(t.inbound_parquet_rows.select(*cols))
    return stats.sender_stats(both)


def account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Money sent and received per account and currency, each transaction counted once."""
    records = Tables(spark, folder).landed_records
    bound = transactions.bound_records(records, transactions.headers(records))
    return transactions.account_flows(transactions.distinct_transactions(bound))
