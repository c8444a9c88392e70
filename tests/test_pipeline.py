"""Processing runs: commit order, reruns, error objects and the incremental state."""
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from txnflow.functions.csv_record import USUAL_HEADER as H
from txnflow.operators import stats, validation
from txnflow.plans import processing
from txnflow.plans.processing import BatchPipeline, StoppedRun
from txnflow.session import new_work_dir
from tests.conftest import objects_df, records_df
from tests.test_stats import as_dict, assert_same

FIRST = {
    "datas/data_0.csv": [H, "1,acme,x,10.0,EUR,,", "2,acme,x,20.0,EUR,,", "3,bolt,x,5.0,EUR,,"],
    "datas/data_1.csv": [H, "4,acme,x,oops,EUR,,"],
}
SECOND = {"datas/data_2.csv": [H, "5,acme,x,30.0,EUR,,", "6,,x,9.0,EUR,,"]}


def at(hour):
    return datetime(2026, 1, 5, hour, 0, tzinfo=timezone.utc)


def test_two_runs_and_error_objects(spark):
    pipeline = BatchPipeline(spark, new_work_dir(spark, "test-pipeline"))
    objects = objects_df(spark, list(FIRST))
    records = records_df(spark, FIRST)
    first = as_dict(pipeline.run(objects, records, now=at(1)))
    assert_same(first, {"acme": (15.0, 7.0710678118654755, 30.0, 2), "bolt": (5.0, None, 5.0, 1)})
    ledger = {(r.path, r.status, r.batch_id) for r in pipeline.ledger().collect()}
    assert ledger == {("datas/data_0.csv", "PROCESSED", 1), ("datas/data_1.csv", "ERROR", 1)}

    # Nothing pending: nothing written.
    assert pipeline.run(objects, records).count() == 0
    assert pipeline.committed() == [1]

    all_objects = objects.unionByName(objects_df(spark, list(SECOND)))
    all_records = records.unionByName(records_df(spark, SECOND))
    second = as_dict(pipeline.run(all_objects, all_records, now=at(3)))
    assert_same(second, {"acme": (30.0, None, 30.0, 1), None: (9.0, None, 9.0, 1)})
    assert pipeline.committed() == [1, 2]
    state = as_dict(stats.merge_stats(pipeline.state()))
    assert_same(state, {"acme": (20.0, 10.0, 60.0, 3), "bolt": (5.0, None, 5.0, 1), None: (9.0, None, 9.0, 1)})
    log = {(r.path, r.message, r.batch_id) for r in pipeline.log().collect()}
    assert ("datas/data_1.csv", "ERROR", 1) in log and ("datas/data_2.csv", "PROCESSED", 2) in log


@pytest.mark.parametrize("stop", ["status", "result", "state", "log"])
def test_stopped_run_rerun_commits_once(spark, stop):
    pipeline = BatchPipeline(spark, new_work_dir(spark, "test-rerun"))
    objects = objects_df(spark, list(FIRST))
    records = records_df(spark, FIRST)
    with pytest.raises(StoppedRun):
        pipeline.run(objects, records, stop_after=stop)
    assert pipeline.committed() == []
    rerun = as_dict(pipeline.run(objects, records))
    clean = as_dict(BatchPipeline(spark, new_work_dir(spark, "test-clean")).run(objects, records))
    assert_same(rerun, clean)
    rows = pipeline.ledger().groupBy("path").count().collect()
    assert sorted((r.path, r["count"]) for r in rows) == [("datas/data_0.csv", 1), ("datas/data_1.csv", 1)]


def test_base_ledger_sets_next_batch(spark):
    base = spark.createDataFrame(
        [("datas/data_0.csv", "PROCESSED", None, 7, at(0))], "path string, status string, landed_name string, batch_id bigint, recorded_at timestamp"
    )
    pipeline = BatchPipeline(spark, new_work_dir(spark, "test-base"), base_ledger=base)
    objects = objects_df(spark, list(FIRST))
    pipeline.run(objects, records_df(spark, FIRST))
    new = pipeline.own_ledger().collect()
    assert [(r.path, r.status, r.batch_id) for r in new] == [("datas/data_1.csv", "ERROR", 8)]
    assert pipeline.ledger().filter(F.col("batch_id") == 7).count() == 1


class Overtaken(BatchPipeline):
    """A run that another one overtakes just before it commits."""

    def __init__(self, *args, other):
        super().__init__(*args)
        self.other = other

    def _attempt(self, *args):
        commit = super()._attempt(*args)
        if self.other:
            other, self.other = self.other, None
            other()
        return commit


def test_overlapping_runs_lose_and_double_nothing(spark):
    root = new_work_dir(spark, "test-overlap")
    objects = objects_df(spark, [*FIRST, *SECOND])
    records = records_df(spark, FIRST | SECOND)
    first = objects.filter(F.col("landed_name").isin(list(FIRST)))
    fast = BatchPipeline(spark, root)
    # Both take batch 1; the fast run commits it with part of the objects, and the slow one starts again with the rest.
    slow = Overtaken(spark, root, other=lambda: fast.run(first, records))
    assert_same(as_dict(slow.run(objects, records)), {"acme": (30.0, None, 30.0, 1), None: (9.0, None, 9.0, 1)})
    assert slow.committed() == [1, 2]
    assert sorted((r.path, r.batch_id) for r in slow.own_ledger().collect()) == [
        ("datas/data_0.csv", 1), ("datas/data_1.csv", 1), ("datas/data_2.csv", 2)]
    assert slow.log().count() == 3
    assert_same(as_dict(fast.result(1)), {"acme": (15.0, 50**0.5, 30.0, 2), "bolt": (5.0, None, 5.0, 1)})


def test_a_run_reads_one_snapshot_and_what_came_after(spark, monkeypatch):
    monkeypatch.setattr(processing, "SNAPSHOT_RUNS", 3)
    pipeline = BatchPipeline(spark, new_work_dir(spark, "test-snapshots"))
    objects = {f"o{i}": [H, f"{i},{name},x,{i}.5,EUR,,"] for i, name in enumerate(["a", "b", "a", "c", "b"], 1)}
    for i in range(1, 6):
        some = dict(list(objects.items())[:i])
        pipeline.run(objects_df(spark, list(some)), records_df(spark, some))
    assert [c.snapshot for c in pipeline.commits.entries()] == [False, False, True, False, False]
    whole = as_dict(stats.sender_stats(validation.transaction_rows(records_df(spark, objects))))
    assert_same(as_dict(stats.merge_stats(pipeline.state())), whole)
    files = {f.split("/state/")[-1].split("/")[1] for f in pipeline.state().inputFiles() if "/state/" in f}
    assert files == {"batch_id=4", "batch_id=5"}
    assert_same(as_dict(stats.merge_stats(pipeline.state(2))), {"a": (1.5, None, 1.5, 1), "b": (2.5, None, 2.5, 1)})
