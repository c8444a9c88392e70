"""Incremental statistics: per-batch state, merged in batch order.

Objects belong to two-hour landing batches. Each batch's PROCESSED rows are
summarised per sender as ``(n, total, m2)``; the cumulative state after batch
``b`` is the state after ``b - 1`` merged with batch ``b``'s summary. A
backfill evaluates that recurrence for every batch in one job (running
window sums over the per-batch summaries, which are bounded by senders times
batches, never by rows) and writes, as one run of the root:

* ``state``     - per batch, the cumulative state of the senders present in it;
* ``results``   - their statistics, CSV with a header;
* ``snapshots`` - the state of all senders after the last batch;
* ``ledger``    - one PROCESSED or ERROR row per object, last.

All batches are committed together, so a
:class:`txnflow.plans.processing.BatchPipeline` on the same root goes on from
them: backfilled objects are no longer pending, and new ones add to the snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions import moments
from txnflow.functions.batches import batch_id
from txnflow.operators import stats, validation
from txnflow.plans.processing import BatchPipeline, latest_states
from txnflow.session import new_work_dir
from txnflow.sinks.batches import write_batch
from txnflow.sinks.commits import Commit, Commits
from txnflow.sinks.results import CSV_WRITE
from txnflow.tables import Tables

SENDER = stats.SENDER

# Per-batch folders are many small files: commit each task's files when the
# task commits instead of renaming every file in one pass at job commit.
_MANY_FOLDERS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def running_batch_states(objects: DataFrame, records: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Cumulative ``(n, total, m2)`` per batch and sender present in the batch."""
    rows = stats.with_batch_id(validation.transaction_rows(records, status), objects)
    return stats.stats_state_by_batch(stats.sender_states(rows, ["batch_id"]))


def write_by_batch(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Write one folder per batch; small batches share a task and large ones are split."""
    df.hint("rebalance", "batch_id").write.options(**_MANY_FOLDERS).options(**options).partitionBy("batch_id").format(fmt).save(path)


def backfill(spark: SparkSession, objects: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """Write and commit every batch's cumulative state, results and ledger rows under an empty ``root``.

    Returns the stored states. Objects are classed once; a root that has
    committed batches already is refused.
    """
    commits, run = Commits(spark, root), uuid.uuid4().hex
    status = validation.file_status(records, objects).checkpoint(eager=True)
    batches = objects.select("landed_name", batch_id(F.col("landed_at")).alias("batch_id"))
    ids = [r["batch_id"] for r in batches.select("batch_id").distinct().orderBy("batch_id").collect()]
    if not ids:
        return commits.read("state", schemas.STATE, [])
    entry = Commit(run, ids, snapshot=True)

    write_by_batch(running_batch_states(objects, records, status), commits.folder("state", run))
    running = commits.read("state", schemas.STATE, [entry])
    write_by_batch(moments.to_measures(running, ["batch_id", SENDER]), commits.folder("results", run), "csv", **CSV_WRITE)
    write_batch(latest_states(running), commits.folder("snapshots", run), ids[-1])
    ledger_rows = status.join(batches, "landed_name").select(
        F.col("landed_name").alias("path"),
        "status",
        F.lit(None).cast("string").alias("landed_name"),
        F.current_timestamp().alias("recorded_at"),
        "batch_id",
    )
    write_by_batch(ledger_rows, commits.folder("ledger", run))
    if commits.entries() or not commits.add(entry):
        raise RuntimeError(f"{root} has committed batches already")
    return running


def stats_state_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative per-sender state after each batch, written one partition per batch."""
    t = Tables(spark, folder)
    path = new_work_dir(spark, "states")
    write_by_batch(running_batch_states(t.landed_objects, t.landed_records), path)
    stored = spark.read.schema(schemas.T.StructType([*schemas.STATE.fields]).add("batch_id", "long")).parquet(path)
    return stored.select("batch_id", SENDER, "n", "total", "m2")


def incremental_stats_run(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics after running every batch in order, each from the state before it."""
    t = Tables(spark, folder)
    root = new_work_dir(spark, "incremental")
    backfill(spark, t.landed_objects, t.landed_records, root)
    return moments.to_measures(BatchPipeline(spark, root).state(), [SENDER])


def resume_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics after a backfill of the older objects and a normal run over the recent ones."""
    t = Tables(spark, folder)
    root = new_work_dir(spark, "resumed")
    backfill(spark, t.landed_objects, t.landed_records, root)
    pipeline = BatchPipeline(spark, root)
    pipeline.run(t.landed_objects.unionByName(t.recent_objects), t.recent_records)
    return moments.to_measures(pipeline.state(), [SENDER])
