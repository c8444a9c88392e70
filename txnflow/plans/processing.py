"""Processing runs: validate pending landed objects, aggregate, publish, record.

A run takes the landed objects that have no PROCESSED or ERROR ledger row,
classes each one, aggregates the rows of PROCESSED objects per sender and
writes tables of its own under its root, as ``<table>/run=<run>/batch_id=<b>``:

* ``status``     - the classification, written first and reused by every later
  step, so all outputs agree;
* ``quarantine`` - malformed records, text unchanged;
* ``results``    - the batch's statistics as one headered CSV file;
* ``state``      - cumulative ``(n, total, m2)`` of the batch's senders, computed
  from the state before it, which it leaves as it is;
* ``snapshots``  - now and then the state of all senders, so that a later run
  reads one snapshot and the few batches after it;
* ``log``        - one activity entry per object;
* ``ledger``     - one PROCESSED or ERROR row per object, last.

The run then commits its batch (:mod:`txnflow.sinks.commits`). A run that stopped
earlier leaves tables that nobody reads, and the next run takes its objects.
If runs overlap, the first to commit keeps the objects; the others find their
batch taken, and start again with what is still pending. Error objects are never
retried because they are no longer pending.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import schemas
from txnflow.functions import moments
from txnflow.operators import ledger as ledger_ops
from txnflow.operators import stats, validation
from txnflow.sinks.batches import batch_path, write_batch
from txnflow.sinks.commits import Commit, Commits
from txnflow.sinks.results import read_result, write_single_csv

SENDER = stats.SENDER

STATUS = schemas.T.StructType(
    [
        schemas.T.StructField("landed_name", schemas.T.StringType()),
        schemas.T.StructField("status", schemas.T.StringType()),
        schemas.T.StructField("data_records", schemas.T.LongType()),
        schemas.T.StructField("bad_records", schemas.T.LongType()),
    ]
)

# Steps of a run, in order; a run can be told to stop after one of them.
STEPS = ("status", "quarantine", "result", "state", "log", "ledger")

# A run stores a full snapshot once the state is spread over so many runs.
SNAPSHOT_RUNS = 10


class StoppedRun(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


def run_time() -> datetime:
    """The time of a run in whole UTC seconds."""
    return datetime.now(timezone.utc).replace(microsecond=0)


class BatchPipeline:
    """Processing runs over one output root, on top of an optional existing ledger."""

    def __init__(self, spark: SparkSession, root: str, base_ledger: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_ledger = base_ledger
        self.commits = Commits(spark, self.root)

    # -- stored tables -------------------------------------------------------

    def own_ledger(self) -> DataFrame:
        return self.commits.read("ledger", schemas.LEDGER).select(*[f.name for f in schemas.LEDGER.fields])

    def ledger(self) -> DataFrame:
        """Existing ledger rows followed by the rows of committed batches."""
        own = self.own_ledger()
        if self.base_ledger is None:
            return own
        cols = [f.name for f in schemas.LEDGER.fields]
        return self.base_ledger.select(*cols).unionByName(own)

    def log(self) -> DataFrame:
        return self.commits.read("log", schemas.ACTIVITY)

    def status(self) -> DataFrame:
        """The classification of every object that committed runs handled."""
        return self.commits.read("status", STATUS)

    def committed(self) -> list[int]:
        return sorted(b for c in self.commits.entries() for b in c.batches)

    def state(self, batch_id: int | None = None) -> DataFrame:
        """Every sender's cumulative state as of ``batch_id`` (default: the last committed batch).

        A sender's state is the one stored by the last batch it appeared in, in
        the newest snapshot or after it.
        """
        entries = [c for c in self.commits.entries() if batch_id is None or min(c.batches) <= batch_id]
        full = [i for i, c in enumerate(entries) if c.snapshot and (batch_id is None or c.last <= batch_id)]
        later = entries[full[-1] + 1 :] if full else entries
        states = self.commits.read("state", schemas.STATE, later)
        if full:
            states = states.unionByName(self.commits.read("snapshots", schemas.STATE, [entries[full[-1]]]))
        return latest_states(states if batch_id is None else states.filter(F.col("batch_id") <= batch_id))

    def result(self, batch_id: int) -> DataFrame:
        """The published result of a committed batch."""
        run = next(c.run for c in self.commits.entries() if batch_id in c.batches)
        return read_result(self.spark, batch_path(self.commits.folder("results", run), batch_id))

    # -- a run ---------------------------------------------------------------

    def pending(self, objects: DataFrame) -> DataFrame:
        return ledger_ops.pending_files(objects, self.ledger())

    def next_batch_id(self) -> int:
        return ledger_ops.next_batch_id(self.ledger())

    def run(self, objects: DataFrame, records: DataFrame, now: datetime | None = None, stop_after: str | None = None,
            typed_rows: DataFrame | None = None, whole_sources: bool = False) -> DataFrame:
        """Process every pending object as one batch; returns the batch's statistics.

        With no pending object nothing is written and the result is empty.
        ``typed_rows`` are rows of further objects that need no validation.
        With ``whole_sources``, one ERROR object of a source file makes all its
        objects ERROR.
        ``stop_after`` names a step after which the run raises
        :class:`StoppedRun`, as a crash would.
        """
        while True:
            b = self.next_batch_id()
            pending = self.pending(objects).checkpoint(eager=True)
            if pending.isEmpty():
                return self.spark.createDataFrame([], schemas.RESULT)
            commit = self._attempt(b, pending, records, now or run_time(), stop_after, typed_rows, whole_sources)
            if self.commits.add(commit):
                return self.result(b)

    def _attempt(self, b: int, pending: DataFrame, records: DataFrame, at: datetime, stop_after: str | None,
                 typed_rows: DataFrame | None, whole_sources: bool) -> Commit:
        """Write all tables of batch ``b``; they count once the returned commit is added."""
        run = uuid.uuid4().hex
        names = pending.select("landed_name")
        batch_records = records.join(names, "landed_name", "left_semi").checkpoint(eager=True)

        def write(df: DataFrame, table: str) -> None:
            write_batch(df, self.commits.folder(table, run), b)

        def step(name: str) -> None:
            if stop_after == name:
                raise StoppedRun(f"stopped after {name} of batch {b}")

        checked = validation.file_status(batch_records, pending)
        write(spread_errors(checked, pending) if whole_sources else checked, "status")
        status = self.commits.read("status", STATUS, [Commit(run, [b])]).drop("batch_id")
        step("status")

        write(validation.corrupt_records(batch_records), "quarantine")
        step("quarantine")

        rows = validation.transaction_rows(batch_records, status).select(SENDER, "amount")
        if typed_rows is not None:
            typed = typed_rows.join(names, "landed_name", "left_semi")
            rows = rows.unionByName(typed.select(F.nullif(SENDER, F.lit("")).alias(SENDER), "amount"))
        added = stats.sender_states(rows).checkpoint(eager=True)
        write_single_csv(moments.to_measures(added, [SENDER]), batch_path(self.commits.folder("results", run), b))
        step("result")

        previous = self.state(b - 1)
        present = added.select(F.col(SENDER).alias("_sender"))
        same = F.col(SENDER).eqNullSafe(F.col("_sender"))
        merged = moments.combine_states(
            previous.join(present, same, "left_semi").unionByName(added.select(*previous.columns)), [SENDER]
        )
        write(merged, "state")
        snapshot = self._runs_since_snapshot() + 1 >= SNAPSHOT_RUNS
        if snapshot:
            stored = self.commits.read("state", schemas.STATE, [Commit(run, [b])]).drop("batch_id")
            write(previous.join(present, same, "left_anti").unionByName(stored), "snapshots")
        step("state")

        write(status.select(F.lit(at).cast("timestamp").alias("logged_at"), F.col("landed_name").alias("path"),
                            F.col("status").alias("message")), "log")
        step("log")

        write(status.select(F.col("landed_name").alias("path"), "status", F.lit(None).cast("string").alias("landed_name"),
                            F.lit(at).cast("timestamp").alias("recorded_at")), "ledger")
        step("ledger")
        return Commit(run, [b], snapshot)

    def _runs_since_snapshot(self) -> int:
        entries = self.commits.entries()
        return next((i for i, c in enumerate(reversed(entries)) if c.snapshot), len(entries))


def latest_states(states: DataFrame) -> DataFrame:
    """Each sender's state after the last batch it appears in."""
    latest = F.max_by(F.struct("n", "total", "m2"), F.col("batch_id"))
    return states.groupBy(SENDER).agg(latest.alias("_s")).select(SENDER, "_s.n", "_s.total", "_s.m2")


def spread_errors(status: DataFrame, objects: DataFrame) -> DataFrame:
    """Statuses where an ERROR object makes every object of its source file ERROR."""
    sources = status.join(objects.select("landed_name", "source_path"), "landed_name")
    failed = sources.filter((F.col("status") == schemas.ERROR) & F.col("source_path").isNotNull())
    marked = sources.join(failed.select("source_path", F.lit(True).alias("_failed")).distinct(), "source_path", "left")
    outcome = F.when(F.col("_failed"), F.lit(schemas.ERROR)).otherwise(F.col("status"))
    return marked.withColumn("status", outcome).select(*status.columns)
