"""Physical plan shape of the flagship statistics."""

import os

import pytest

from txnflow.operators import stats, transactions, validation
from txnflow.plans import statistics
from tests.conftest import records_df


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark, data_root):
    df = statistics.sender_stats(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "EvalPython" not in text
    assert "PushedFilters: [IsNotNull(record_no), GreaterThanOrEqual(record_no,1)" in text
    assert text.count("hashpartitioning(account_sender_name") == 1
    assert "partial_stddev_samp" in text


def splits(df):
    """How many times the plan of ``df`` splits text into fields."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(")


def bound(records):
    return transactions.bound_records(records, transactions.headers(records))


def outliers(records):
    rows = validation.transaction_rows(records)
    return stats.sender_amount_outliers(rows, stats.sender_stats(rows))


@pytest.mark.parametrize("report,most", [
    (lambda r: transactions.distinct_transactions(bound(r)), 3),
    (lambda r: transactions.account_flows(transactions.distinct_transactions(bound(r))), 3),
    (outliers, 2),
    (lambda r: stats.sender_amount_quantiles(validation.transaction_rows(r)), 1),
], ids=["transactions", "account_flows", "outliers", "quantiles"])
def test_a_record_is_split_once_whatever_is_asked_of_its_fields(spark, report, most):
    """Headers are split twice, and outliers read the records twice."""
    assert 0 < splits(report(records_df(spark, {"a": ["txn_id", "1"]}))) <= most


def test_fields_are_unquoted_by_one_expression(spark):
    """Unquoting written out for each field makes code that the JVM doesn't compile."""
    records = records_df(spark, {"a": ["txn_id", "1"]})
    plan = transactions.distinct_transactions(bound(records))._jdf.queryExecution().optimizedPlan().toString()
    # The names in headers are mentioned five times, and the fields of records once, not for each of their uses.
    assert 0 < plan.count("replace(") - plan.count("regexp_replace(") <= 6
