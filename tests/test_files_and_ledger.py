"""Inbox listings, ledgers and the activity log."""

from datetime import datetime, timezone

from txnflow import schemas
from txnflow.operators import activity, files, ledger

T0 = datetime(2026, 1, 5, tzinfo=timezone.utc)


def listings(spark, rows):
    return spark.createDataFrame([(T0, p, s, T0) for p, s in rows], schemas.SOURCE_LISTING)


def test_acceptance_rules(spark):
    names = [
        ("in/a.csv", 5), ("in/b.csv.part", 5), ("in/c.parquet", 5), ("in/sub/f.csv", 5), ("in/d.txt", 5),
        ("in/E.CSV", 5), ("in/_g.csv", 5), ("in/.h.csv", 5), ("in/empty.csv", 0), ("in/x.json", 5),
        ("in/_dir/ok.csv", 5), ("in/with space;semi é.csv", 5),
    ]
    got = {r.path for r in files.file_filter(listings(spark, names)).collect()}
    assert got == {"in/a.csv", "in/b.csv.part", "in/c.parquet", "in/sub/f.csv", "in/_dir/ok.csv", "in/with space;semi é.csv"}
    assert {r.path for r in files.file_filter(listings(spark, names), prefix="in/sub/").collect()} == {"in/sub/f.csv"}


def test_size_route_boundary(spark):
    df = spark.createDataFrame([("a", 1048576000), ("b", 1048576001)], "path string, size_bytes bigint")
    assert {r.path: r.route for r in files.size_route(df).collect()} == {"a": "whole", "b": "chunk"}


def test_pending_and_numbering(spark):
    accepted = spark.createDataFrame([("in/b.csv", 1), ("in/a b;c.csv", 2), ("in/Z.csv", 3), ("in/sent.csv", 4)], "path string, size_bytes bigint")
    led = spark.createDataFrame([("in/sent.csv", "SENT", "datas/data_3.csv", 1, T0)], schemas.LEDGER)
    pending = files.pending_uploads(accepted, led)
    landed = spark.createDataFrame([("datas/data_3.csv",), ("other.csv",)], "landed_name string")
    got = [(r.path, r.n, r.landed_name) for r in files.sequence_files(pending, landed).orderBy("n").collect()]
    assert got == [("in/Z.csv", 4, "datas/data_4.csv"), ("in/a b;c.csv", 5, "datas/data_5.csv"), ("in/b.csv", 6, "datas/data_6.csv")]


def test_pending_files_never_retries_errors(spark):
    objs = spark.createDataFrame([(f"datas/data_{i}.csv", None, 1, T0) for i in range(4)], schemas.LANDED_OBJECT)
    led = spark.createDataFrame(
        [("datas/data_0.csv", "PROCESSED", None, 1, T0), ("datas/data_1.csv", "PROCESSED", None, 1, T0),
         ("datas/data_2.csv", "ERROR", None, 1, T0), ("datas/data_3.csv", "SENT", "x", 1, T0)],
        schemas.LEDGER,
    )
    assert [r.landed_name for r in ledger.pending_files(objs, led).collect()] == ["datas/data_3.csv"]
    assert ledger.next_batch_id(led) == 2


def test_latest_status_ties_and_conflicts(spark):
    led = spark.createDataFrame(
        [("p", "PROCESSED", None, 1, T0), ("p", "ERROR", None, 1, T0), ("q", "PROCESSED", None, 1, T0),
         ("q", "PROCESSED", None, 2, T0), ("r", "PROCESSED", None, 1, T0)],
        schemas.LEDGER,
    )
    latest = {r.path: (r.status, r.batch_id) for r in ledger.latest_status(led).collect()}
    assert latest == {"p": ("ERROR", 1), "q": ("PROCESSED", 2), "r": ("PROCESSED", 1)}
    conflicts = {r.path: (r.processed_rows, r.error_rows) for r in ledger.conflicts(led).collect()}
    assert conflicts == {"p": (1, 1), "q": (2, 0)}


def test_text_export_import_round_trip(spark):
    led = spark.createDataFrame(
        [(f"in/f{i}.csv", "SENT", None, 1, datetime(2026, 1, 5, 0, i, tzinfo=timezone.utc)) for i in range(5)],
        schemas.LEDGER,
    )
    exported = ledger.text_export(led).collect()[0]
    assert exported.items == 5 and exported.content == ";".join(f"in/f{i}.csv" for i in range(5))
    texts = spark.createDataFrame([("sent.txt", T0, exported.content + ";;"), ("sent.txt", datetime(2025, 1, 1, tzinfo=timezone.utc), "old")],
                                  "object_name string, saved_at timestamp, content string")
    back = [(r.status, r.position, r.path) for r in ledger.text_import(texts).orderBy("position").collect()]
    assert back == [("SENT", i + 1, f"in/f{i}.csv") for i in range(5)]


def test_log_render_parse_round_trip_any_time_zone(spark):
    led = spark.createDataFrame(
        [("datas/data_1.csv", "PROCESSED", None, 1, datetime(2026, 3, 29, 1, 30, 5, 999999, tzinfo=timezone.utc))],
        schemas.LEDGER,
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        line = ledger.render_outcomes(led).collect()[0].line
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert line == "2026-03-29 01:30:05 (utc) :: datas/data_1.csv :: PROCESSED"
    # Made-up log lines: clean, padded, doubled spaces, truncated, empty.
    lines = spark.createDataFrame(
        [(1, line), (2, line + "   "), (3, line.replace(" :: ", "  ::  ")), (4, line[:25]), (5, "")],
        "line_id bigint, line string",
    )
    parsed = activity.scan(lines).collect()
    assert [r.line_id for r in parsed] == [1, 2, 3]
    assert {(r.path, r.message) for r in parsed} == {("datas/data_1.csv", "PROCESSED")}
    assert [r.line_id for r in activity.rejects(lines).collect()] == [4, 5]
