"""Landing round trips, piece cutting, result files and stream restarts."""

import math
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions.csv_record import USUAL_HEADER as H
from txnflow.session import new_work_dir
from txnflow.streaming.feeds import OBJECT_FEED
from txnflow.streaming.landing import IngestStream
from txnflow.streaming.processing import RunningStatsStream
from txnflow.operators import stats, validation
from tests.conftest import records_df
from tests.test_stats import as_dict, assert_same

T0 = datetime(2026, 1, 5, 12, 0, 0, 123456, tzinfo=timezone.utc)

# Made-up inbox rows with awkward text, NULL and NaN values.
AWKWARD = [
    ("in/a.parquet", 1, 1, "Acme, Inc", 'say "hi"', 1.5, "EUR", T0, "line\nbreak"),
    ("in/a.parquet", 2, 2, "  padded  ", "Ünï", float("nan"), "eur", None, None),
    ("in/a.parquet", 3, 3, None, "x", None, "", T0, ""),
    ("in/b.parquet", 1, 4, "b", "y", -2.0, "USD", T0, "m"),
]


def _listed(spark, *names):
    return spark.createDataFrame([(n, 10) for n in names], "path string, size_bytes bigint")


def test_ingest_stream_is_the_same_at_any_restart(spark):
    """A path first listed as empty never lands, wherever the stream restarts."""
    hours = [datetime(2026, 1, 5, h, tzinfo=timezone.utc) for h in range(3)]
    listings = [(hours[0], "in/a.csv", 0, T0), (hours[1], "in/a.csv", 9, T0), (hours[1], "in/b.csv", 5, T0),
                (hours[2], "in/b.csv", 7, T0), (hours[2], "in/c.csv", 3, T0)]
    records = spark.createDataFrame([("in/b.csv", 0, H)], "path string, record_no bigint, record string")
    base = spark.createDataFrame([], schemas.LEDGER)
    results = []
    for cuts in ([3], [1, 3], [1, 2, 3]):
        root = new_work_dir(spark, "test-ingest")
        done = 0
        for cut in cuts:
            part = [r for r in listings if done <= r[0].hour < cut]
            done = cut
            spark.createDataFrame(part, schemas.SOURCE_LISTING).write.mode("append").parquet(f"{root}/feed")
            stream = IngestStream(spark, root, base, records)
            stream.run(f"{root}/feed")
        results.append(sorted((r.path, r.size_bytes) for r in stream.landed_paths().collect()))
        assert sorted(r.path for r in stream.landing.own_ledger().collect()) == ["in/b.csv", "in/c.csv"]
    assert results == [[("in/b.csv", 5), ("in/c.csv", 3)]] * 3


def _feed(spark, objects, hours):
    rows = []
    for (name, recs), h in zip(objects.items(), hours):
        at = datetime(2026, 1, 5, h, tzinfo=timezone.utc)
        rows += [(name, None, at, i, r) for i, r in enumerate(recs)] or [(name, None, at, None, None)]
    return spark.createDataFrame(rows, OBJECT_FEED)


def test_streams_restart_match_batch(spark):
    objects = {
        "o1": [H, "1,acme,x,10.0,EUR,,", "2,acme,x,20.0,EUR,,"],
        "o2": [H, "3,acme,x,oops,EUR,,"],
        "o3": [],
        "o4": [H, "4,bolt,x,5.0,EUR,,", "5,acme,x,30.0,EUR,,"],
    }
    feed = _feed(spark, objects, [1, 2, 3, 5])
    root = new_work_dir(spark, "test-stream")
    running = RunningStatsStream(spark, root)
    for names in (["o1", "o2"], ["o3"], ["o4"]):
        feed.filter(F.col("landed_name").isin(names)).write.mode("append").parquet(f"{root}/feed")
        running.run(f"{root}/feed")
    running.run(f"{root}/feed")
    recs = records_df(spark, {k: v for k, v in objects.items() if v})
    assert_same(as_dict(running.result()), as_dict(stats.sender_stats(validation.transaction_rows(recs))))
    status = {r.landed_name: r.status for r in running.file_status().collect()}
    assert status == {"o1": "PROCESSED", "o2": "ERROR", "o3": "PROCESSED", "o4": "PROCESSED"}
