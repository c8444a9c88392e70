"""Reports over a small folder of tables made up for these tests, with results worked out by hand."""

import math
from datetime import date, datetime, timezone

import pytest

from txnflow import schemas
from txnflow.functions.csv_record import USUAL_HEADER as H
from txnflow.operators import stats
from txnflow.plans import corrections, inbox, ledger, quality, runs, statistics
from txnflow.session import new_work_dir
from txnflow.streaming.feeds import OBJECT_FEED
from txnflow.streaming.processing import BatchStatsStream

from tests.conftest import records_df

NAN = float("nan")
SENT_TWICE = [H, "1,Acme,Bolt,10,EUR,2026-01-05 00:30:00,", "2,Acme,Bolt,20,EUR,2026-01-03 00:00:00,", "3,acme,Bolt,NaN,EUR,,", "4,,Bolt,,EUR,,"]
OBJECTS = {
    "datas/data_1.csv": SENT_TWICE,
    "datas/data_2.csv": SENT_TWICE,
    "datas/data_3.csv": [H, '5,"Acme ",Bolt,-6,EUR,,', '5,"Acme ",Bolt,-6,EUR,,\r'],
    "datas/data_4.csv": [H, "6,Acme,Bolt,1000,EUR,,", "7,Acme,Bolt,oops,EUR,,"],
    "datas/data_5.csv": [H, "8,Cove,Bolt,3.5,EUR,,"],
    "datas/data_6.csv": ["\ufeffAmount,extra,ACCOUNT_SENDER_NAME\r", "4,x,Dune\r", "5,Dune\r", ",x,Dune\r"],
    "datas/data_7.csv": ["amount,amount,account_sender_name", "1,2,Dune"],
}
SOURCES = ["inbox/a.csv", "inbox/a.csv", "inbox/a.csv", "inbox/c.csv", None, None, None]


def at(hour, minute=0, day=5):
    return datetime(2026, 1, day, hour, minute, tzinfo=timezone.utc)


LANDED = [at(1), at(3), at(3, 30), at(3), at(5), at(5), at(5)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    names = list(OBJECTS)
    tables = {
        "landed_records": records_df(spark, OBJECTS),
        "landed_objects": spark.createDataFrame([(n, s, 9, t) for n, s, t in zip(names, SOURCES, LANDED)], schemas.LANDED_OBJECT),
        "file_ledger": spark.createDataFrame(
            [(n, "PROCESSED", None, 1, at(6)) for n in names[:4]] + [("inbox/a.csv", "SENT", names[0], 1, at(1))], schemas.LEDGER),
        "source_files": spark.createDataFrame(
            [(at(0), p, n, at(0)) for p, n in [("inbox/a.csv", 9), ("inbox/new.csv", 9), ("inbox/_part.csv", 9), ("inbox/empty.csv", 0)]], schemas.SOURCE_LISTING),
        "published_results": spark.createDataFrame([("Acme", 2.0, None, 2.0, 1), (None, None, None, None, 0)], schemas.RESULT),
        "inbound_parquet_rows": spark.createDataFrame([("inbox/p.parquet", 1, 1, "Cove", "Bolt", 4.5, "EUR", None, None)], schemas.INBOUND_PARQUET_ROW),
        "activity_log_lines": spark.createDataFrame(
            [(1, "2026-01-05 23:59:59 (utc) :: a :: ERROR"), (2, "2026-01-05 00:00:00 (utc) :: a :: ERROR"), (3, ""),
             (4, "2026-01-06 00:00:00 (utc) :: a :: ERROR")], "line_id long, line string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def same(df, expected):
    """Rows as a multiset; NaN equals NaN, and numbers are rounded to 4 places."""
    def plain(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 4)
        return tuple(value) if isinstance(value, list) else value

    def rows(given):
        return sorted((tuple(map(plain, r)) for r in given), key=repr)

    assert rows(df.collect()) == rows(expected)


ACME_ONCE = (15.0, 7.0711, 30.0, 2)
ONE_NAN = (NAN, None, NAN, 1)
NONE = (None, None, None, 0)
PADDED = ("Acme ", -6.0, 0.0, -12.0, 2)
COVE = ("Cove", 3.5, None, 3.5, 1)
ALL = [("Acme", 15.0, 5.7735, 60.0, 4), ("acme", NAN, NAN, NAN, 2), (None, *NONE), PADDED, COVE]


def test_stats_by_batch(spark, folder):
    same(statistics.sender_stats_by_batch(spark, folder), [
        (b, *row) for b in (1, 2) for row in [("Acme", *ACME_ONCE), ("acme", *ONE_NAN), (None, *NONE)]] + [(2, *PADDED), (3, *COVE)])


def test_stats_by_file(spark, folder):
    same(statistics.sender_stats_by_file(spark, folder), [
        (f"datas/data_{n}.csv", *row) for n in (1, 2) for row in [("Acme", *ACME_ONCE), ("acme", *ONE_NAN), (None, *NONE)]
    ] + [("datas/data_3.csv", *PADDED), ("datas/data_5.csv", *COVE)])


def test_stats_per_batch_of_a_stream(spark, folder):
    root = new_work_dir(spark, "batch-stream")
    feed = [(n, s, t, i, r) for (n, recs), s, t in zip(OBJECTS.items(), SOURCES, LANDED) for i, r in enumerate(recs)]
    stream = BatchStatsStream(spark, root)
    for part in (feed[:5], feed[5:]):
        spark.createDataFrame(part, OBJECT_FEED).write.mode("append").parquet(f"{root}/feed")
        stream.run(f"{root}/feed")
    same(stream.result(), [tuple(r) for r in statistics.sender_stats_by_batch(spark, folder).collect()])


def test_top_senders_ties(spark, folder):
    same(statistics.top_senders(spark, folder, 3), [(1, *ALL[0]), (2, *PADDED), (3, *ALL[1])])


def test_quantiles_leave_nan_and_null_out(spark, folder):
    same(statistics.sender_amount_quantiles(spark, folder), [("Acme", 10.0, 20.0), ("Acme ", -6.0, -6.0), ("Cove", 3.5, 3.5)])


def test_outliers(spark):
    amounts = [("s", 0.0)] * 11 + [("s", 100.0), ("s", None)] + [(None, 0.0)] * 11 + [(None, -100.0)] + [("n", 0.0)] * 11 + [("n", 100.0), ("n", NAN)]
    rows = spark.createDataFrame([("o", i, *a) for i, a in enumerate(amounts)], "landed_name string, record_no long, account_sender_name string, amount double")
    same(stats.sender_amount_outliers(rows, stats.sender_stats(rows)), [("o", 11, "s", 100.0, 3.1754), ("o", 24, None, -100.0, -3.1754)])


def test_key_variants(spark, folder):
    same(statistics.sender_key_variants(spark, folder), [("acme", 3, 8)])


def test_old_and_new_result(spark, folder):
    same(statistics.result_project(spark, folder), [("old", "Acme", 2.0, 1), ("old", None, None, 0)] + [("new", s, mean, n) for s, mean, _, _, n in ALL])


def test_all_sources(spark, folder):
    same(statistics.all_source_stats(spark, folder), [*ALL[:4], ("Cove", 4.0, 0.7071, 8.0, 2)])


def test_rows_of_pending_objects(spark, folder):
    same(runs.batch_rows(spark, folder).select("landed_name", "record_no", "account_sender_name", "amount"), [("datas/data_5.csv", 1, "Cove", 3.5)])


def test_missing_result_and_ledger_are_empty(spark, folder, tmp_path):
    same(runs.result_scan(spark, folder), [("Acme", 2.0, None, 2.0, 1), (None, *NONE)])
    assert ledger.ledger_scan(spark, folder).count() == 5
    for scan, schema in [(runs.result_scan, schemas.RESULT), (ledger.ledger_scan, schemas.LEDGER)]:
        empty = scan(spark, str(tmp_path))
        assert (empty.columns, empty.count()) == (schema.fieldNames(), 0)


def test_file_counts(spark, folder):
    same(inbox.file_counts(spark, folder), [(7, 3, 1)])


def test_log_messages_per_utc_day(spark, folder):
    same(ledger.log_messages_per_day(spark, folder), [(date(2026, 1, 5), "ERROR", 2, 1), (date(2026, 1, 6), "ERROR", 1, 1)])


def test_backlog_age(spark, folder):
    same(ledger.pending_backlog_age(spark, folder), [(f"datas/data_{n}.csv", 3600) for n in (5, 6, 7)])
    assert ledger.pending_backlog_age(spark, folder, at(4)).count() == 0


def test_duplicate_landings(spark, folder):
    same(inbox.duplicate_landings(spark, folder), [("inbox/a.csv", ["datas/data_1.csv", "datas/data_2.csv"], 2)])


def test_repeated_records(spark, folder):
    same(quality.repeated_records(spark, folder), [(r, 2, 2) for r in SENT_TWICE[1:]] + [(OBJECTS["datas/data_3.csv"][1], 2, 1)])


def test_late_records(spark, folder):
    got = {(r.landed_name, r.late_rows, r.oldest_sent_at.timestamp()) for r in quality.late_records(spark, folder).collect()}
    assert got == {(f"datas/data_{n}.csv", 1, at(0, day=3).timestamp()) for n in (1, 2)}


def test_amount_quality(spark, folder):
    same(quality.amount_quality_by_file(spark, folder), [
        ("datas/data_1.csv", 4, 1, 1, 0), ("datas/data_2.csv", 4, 1, 1, 0), ("datas/data_3.csv", 2, 0, 0, 2),
        ("datas/data_4.csv", 1, 0, 0, 0), ("datas/data_5.csv", 1, 0, 0, 0)])


def test_resends_are_withdrawn_once(spark, folder):
    same(corrections.withdraw_resends(spark, folder), [
        ("Acme", *ACME_ONCE, 2), ("acme", *ONE_NAN, 1), (None, *NONE, 0), (*PADDED, 0), (*COVE, 0)])
    objects, records = (spark.read.parquet(f"{folder}/landed_{t}.parquet") for t in ("objects", "records"))
    withdrawals = corrections.Withdrawals(spark, new_work_dir(spark, "withdrawals"))
    assert [withdrawals.withdraw(objects, records) for _ in range(2)] == [1, 0]
    same(withdrawals.read(), [("datas/data_2.csv", "inbox/a.csv", "datas/data_1.csv")])


def test_good_records_of_error_objects_are_recovered_once(spark, folder):
    same(corrections.recover_error_objects(spark, folder), [
        ("Acme", 212.0, 440.5338, 1060.0, 5, 1), *[(*row, 0) for row in ALL[1:]], ("Dune", 4.0, None, 4.0, 1, 1)])
    records = spark.read.parquet(f"{folder}/landed_records.parquet")
    status = corrections.validation.file_status(records)
    recovery = corrections.Recovery(spark, new_work_dir(spark, "recovery"))
    assert [recovery.recover(records, status) for _ in range(2)] == [6, 0]
    same(recovery.rows().select("landed_name", "record_no", "txn_id", "amount"), [
        ("datas/data_4.csv", 1, 6, 1000.0), ("datas/data_6.csv", 1, None, 4.0), ("datas/data_6.csv", 3, None, None)])
    same(recovery.set_aside(), [
        ("datas/data_4.csv", 2, "7,Acme,Bolt,oops,EUR,,"), ("datas/data_6.csv", 2, "5,Dune\r"), ("datas/data_7.csv", 1, "1,2,Dune")])
