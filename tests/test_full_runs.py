"""From inbox files to results, and going on from a backfill."""

from datetime import datetime, timedelta, timezone

from txnflow import schemas
from txnflow.functions import moments
from txnflow.functions.csv_record import USUAL_HEADER as H
from txnflow.operators import stats, transactions, validation
from txnflow.operators.files import landing_lag
from txnflow.operators.ledger import landing_audit
from txnflow.plans.incremental import backfill
from txnflow.plans.processing import BatchPipeline
from txnflow.plans.runs import inbox_to_result
from txnflow.session import new_work_dir
from tests.conftest import objects_df, records_df
from tests.test_stats import as_dict, assert_same

T0 = datetime(2026, 1, 5, tzinfo=timezone.utc)

# Made-up objects, in landing order; the third is malformed and "bolt" is absent from the last ones.
OBJECTS = {
    "o1": [H, "1,acme,x,10.0,EUR,,", "2,bolt,x,20.0,EUR,,"],
    "o2": [H, "9223372036854775807,acme,x,4.0,EUR,,", "3,,x,1.0,EUR,,"],
    "o3": [H, "3,acme,x,oops,EUR,,"],
    "o4": [],
    "o5": [H, "4,acme,x,7.0,EUR,,", "5,core,x,NaN,EUR,,"],
}


def test_normal_run_goes_on_from_a_backfill(spark):
    names = list(OBJECTS)
    listed = spark.createDataFrame(
        [(n, None, 1, T0 + timedelta(hours=2 * i)) for i, n in enumerate(names)], schemas.LANDED_OBJECT
    )
    records = records_df(spark, OBJECTS)
    whole = as_dict(stats.sender_stats(validation.transaction_rows(records)))
    for older in (1, 3, 5):
        root = new_work_dir(spark, "test-resume")
        first = listed.filter(listed.landed_name.isin(names[:older]))
        backfill(spark, first, records.filter(records.landed_name.isin(names[:older])), root)
        pipeline = BatchPipeline(spark, root)
        assert pipeline.committed() == list(range(1, older + 1))
        pipeline.run(listed, records)
        assert_same(as_dict(moments.to_measures(pipeline.state(), [stats.SENDER])), whole)
        assert pipeline.run(listed, records).count() == 0


def test_inbox_to_result(spark, tmp_path):
    text = [("in/a.csv", i, r) for i, r in enumerate([H, "1,acme,x,1.0,EUR,,", '2,"li\nne",x,3.0,EUR,,', '3,"",x,5.0,EUR,,'])]
    text += [("in/bad.csv", 0, H), ("in/bad.csv", 1, "1,acme,x,oops,EUR,,"), ("in/bad.csv", 2, "1,acme,x,8.0,EUR,,")]
    text += [("in/sent.csv", 0, H), ("in/sent.csv", 1, "1,acme,x,100.0,EUR,,"), ("in/a.CSV", 0, H)]
    typed = [("in/p.parquet", 1, 7, "acme", "x", 2.0, "EUR", T0 + timedelta(microseconds=5), None),
             ("in/p.parquet", 2, 8, None, "x", float("nan"), "EUR", None, "m")]
    ledger = [("in/sent.csv", "SENT", "datas/data_4.csv", 1, T0)]
    tables = {
        "inbox_csv_records": (text, "path string, record_no bigint, record string"),
        "inbound_parquet_rows": (typed, schemas.INBOUND_PARQUET_ROW),
        "file_ledger": (ledger, schemas.LEDGER),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    nan = float("nan")
    want = {"acme": (1.5, 0.5**0.5, 3.0, 2), "li\nne": (3.0, None, 3.0, 1), None: (nan, nan, nan, 2)}
    assert_same(as_dict(inbox_to_result(spark, str(tmp_path))), want)


def test_transactions_bound_by_name(spark):
    records = records_df(spark, {
        "usual": [H, "1,a,b,1.5,EUR,,m", "1,a,b,1.5,EUR,,m", "2,a,b,oops,EUR,,m"],
        "swapped": ["\ufeffMEMO,amount,txn_id,account_sender_name,extra,account_receiver_name,currency,sent_at\r",
                    "m,1.5,1,a,?,b,EUR,\r", "m,1.5,1,a,b,EUR,\r"],
        "legacy": ["account_sender_name,amount", "a,1.5"],
    })
    headers = transactions.headers(records)
    assert [r.landed_name for r in headers.filter("not readable").collect()] == ["legacy"]
    bound = transactions.bound_records(records, headers)
    assert sorted((r.landed_name, r.record_no) for r in bound.filter("not good").collect()) == [("swapped", 2), ("usual", 3)]
    assert [tuple(r) for r in transactions.distinct_transactions(bound).collect()] == [(1, "a", "b", 1.5, "EUR", None, "m", 3)]


def test_activity_by_day(spark):
    rows = spark.createDataFrame(
        [("a", 1.0, T0), ("a", None, T0 + timedelta(hours=23)), ("a", None, None), (None, 2.0, T0 + timedelta(days=1))],
        "account_sender_name string, amount double, sent_at timestamp",
    )
    got = {(str(r.day), r.account_sender_name): (r.transactions, r.sum_amount)
           for r in stats.sender_activity_by_day(rows).collect()}
    assert got == {("2026-01-05", "a"): (2, 1.0), ("None", "a"): (1, None), ("2026-01-06", None): (1, 2.0)}


def test_landing_lag_rounds_down(spark):
    listings = spark.createDataFrame([(T0 + timedelta(hours=h), "in/a.csv", 1, T0) for h in (2, 1)], schemas.SOURCE_LISTING)
    early = T0 + timedelta(minutes=59, seconds=59, microseconds=500_000)
    objects = objects_df(spark, ["o1"], early, "in/a.csv").unionByName(objects_df(spark, ["o2"], early))
    got = {r.landed_name: (r.first_listed_at, r.lag_seconds) for r in landing_lag(objects, listings).collect()}
    assert got["o1"][1] == -1 and got["o2"] == (None, None)


def test_landing_audit_counts_every_row(spark):
    ledger = spark.createDataFrame(
        [("in/a", "SENT", "o1", 1, T0), ("in/b", "SENT", None, 1, T0), ("o1", "ERROR", None, 1, T0),
         ("gone", "PROCESSED", None, 1, T0), ("gone", "PROCESSED", None, 1, T0)], schemas.LEDGER)
    entries = spark.createDataFrame([("o1",), ("logged",)], "path string")
    objects = objects_df(spark, ["o1"])
    status = validation.file_status(records_df(spark, {"o1": [H]}), objects)
    got = {r.landed_name: tuple(r)[1:] for r in landing_audit(objects, status, ledger, entries).collect()}
    assert got == {"o1": (True, 1, 0, 1, 1, "PROCESSED"), "gone": (False, 0, 2, 0, 0, None),
                   "logged": (False, 0, 0, 0, 1, None)}
