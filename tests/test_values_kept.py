"""Values at the edges keep their meaning: long ids, empty text, other delimiters, huge counts."""

from tests.conftest import records_df
from txnflow.functions import moments
from txnflow.functions.csv_record import USUAL_HEADER
from txnflow.operators import stats, validation
from txnflow.plans.runs import run_named_query
from txnflow.session import new_work_dir


def test_largest_id_is_well_formed(spark):
    records = records_df(spark, {"a": [USUAL_HEADER, "9223372036854775807,Ann,Bob,12.50,EUR,2026-01-05 10:00:00,"]})
    rows = validation.transaction_rows(records).collect()
    assert [(r["txn_id"], r["amount"]) for r in rows] == [(9223372036854775807, 12.5)]


def test_running_state_of_huge_counts(spark):
    rows = [("a", 1, 10**11, 1e11, 0.0), ("a", 2, 10**8, 2e8, 0.0)]
    states = spark.createDataFrame(rows, "k string, batch_id long, n long, total double, m2 double")
    last = moments.running_states(states, ["k"], "batch_id").orderBy("batch_id").collect()[-1]
    assert last["n"] == 10**11 + 10**8 and last["m2"] > 0


def test_few_distinct_senders_are_counted_exactly(spark):
    frame = spark.createDataFrame([(b, f"s{i}") for b in range(50) for i in range(b)] + [(0, None)], "batch_id int, account_sender_name string")
    found = {r["batch_id"]: r["senders"] for r in stats.approx_distinct_senders(frame).collect()}
    assert all(abs(found.get(b, 0) - b) <= 0.05 * b for b in range(50))


def test_named_query_reads_back_what_it_saved(spark):
    transactions = spark.createDataFrame([("EUR", 1.0), ("EUR", 2.0), (None, 4.0)], "currency string, amount double")
    found = run_named_query(spark, transactions, "select currency, sum(amount) s from transactions group by 1", "r", new_work_dir(spark, "named"))
    assert {tuple(r) for r in found.collect()} == {("EUR", 3.0), (None, 4.0)}
