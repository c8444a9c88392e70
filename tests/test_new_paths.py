"""Paths that a stream has not had before."""

from datetime import datetime, timezone

from txnflow.streaming.landing import new_paths

T0 = datetime(2026, 1, 5, 12, tzinfo=timezone.utc)


def test_new_paths_need_no_python_call_for_each_path(spark):
    listings = spark.createDataFrame([("in/a.csv", T0, 2), ("in/a.csv", T0, 1)], "path string, listed_at timestamp, size_bytes long")
    first = new_paths(listings)
    assert [tuple(r)[::2] for r in first.collect()] == [("in/a.csv", 1)]
    assert "Pandas" not in first._jdf.queryExecution().toString()
