"""Streaming validation and statistics over landed objects as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow import schemas
from txnflow.functions import moments
from txnflow.functions.batches import batch_id
from txnflow.operators import stats, validation
from txnflow.plans.processing import run_time, spread_errors
from txnflow.streaming.epochs import EpochTable
from txnflow.streaming.feeds import OBJECT_FEED, drain, read_feed
from txnflow.streaming.totals import RunningTotals

SENDER = stats.SENDER

STATUS = T.StructType(
    [
        T.StructField("landed_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("data_records", T.LongType()),
        T.StructField("bad_records", T.LongType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("landed_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)
BATCH_STATE = T.StructType([T.StructField("batch_id", T.LongType())] + schemas.STATE.fields)


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    objects = batch.select("landed_name", "source_path", "landed_at").distinct()
    records = batch.filter(F.col("record_no").isNotNull()).select("landed_name", "record_no", "record")
    return objects, records


class ObjectStream:
    """Classes each arriving object; subclasses add statistics.

    Per epoch it writes the objects' status, their malformed records
    (quarantine), and ledger and log rows with the object's landing batch.
    """

    def __init__(self, spark: SparkSession, root: str, max_files: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_files = max_files
        self.checkpoint = f"{self.root}/checkpoint"
        self.status = EpochTable(spark, f"{self.root}/status", STATUS)
        self.quarantine = EpochTable(spark, f"{self.root}/quarantine", QUARANTINE)
        self.ledger = EpochTable(spark, f"{self.root}/ledger", schemas.LEDGER)
        self.log = EpochTable(spark, f"{self.root}/log", schemas.ACTIVITY)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            objects, records = _split(batch)
            self.classify(objects, records, epoch)
        finally:
            batch.unpersist()

    def classify(self, objects: DataFrame, records: DataFrame, epoch: int, typed_rows: DataFrame | None = None,
                 whole_sources: bool = False) -> None:
        """Write an epoch's status, quarantine, statistics, log and ledger.

        ``typed_rows`` are rows of those ``objects`` that need no validation. With
        ``whole_sources``, one ERROR object of a source makes all its objects ERROR.
        """
        checked = validation.file_status(records, objects)
        self.status.write(spread_errors(checked, objects) if whole_sources else checked, epoch)
        status = self.status.read(only=[epoch])
        self.quarantine.write(validation.corrupt_records(records), epoch)
        rows = self.rows(records, status)
        if typed_rows is not None:
            typed = typed_rows.select("landed_name", F.nullif(SENDER, F.lit("")).alias(SENDER), "amount")
            rows = rows.select(*typed.columns).unionByName(typed)
        self.process(rows, objects, epoch)
        at = F.lit(run_time()).cast("timestamp")
        outcome = status.join(objects, "landed_name").select(
            "landed_name", "status", batch_id(F.col("landed_at")).alias("batch_id")
        )
        self.log.write(outcome.select(at.alias("logged_at"), F.col("landed_name").alias("path"),
                                      F.col("status").alias("message"), "batch_id"), epoch)
        self.ledger.write(outcome.select(F.col("landed_name").alias("path"), "status",
                                         F.lit(None).cast("string").alias("landed_name"),
                                         "batch_id", at.alias("recorded_at")), epoch)

    def process(self, rows: DataFrame, objects: DataFrame, epoch: int) -> None:
        """Statistics of the epoch's transaction rows; nothing for plain validation."""

    def rows(self, records: DataFrame, status: DataFrame) -> DataFrame:
        return validation.transaction_rows(records, status)

    def run(self, feed_dir: str) -> None:
        drain(read_feed(self.spark, feed_dir, OBJECT_FEED, self.max_files), self.handle, self.checkpoint)

    def file_status(self) -> DataFrame:
        return self.status.read()


class BatchStatsStream(ObjectStream):
    """Per landing batch and sender statistics; a batch split over polls merges exactly."""

    def __init__(self, spark: SparkSession, root: str, max_files: int | None = None):
        super().__init__(spark, root, max_files)
        self.states = EpochTable(spark, f"{self.root}/batch_state", BATCH_STATE)

    def process(self, rows, objects, epoch):
        self.states.write(stats.sender_states(stats.with_batch_id(rows, objects), ["batch_id"]), epoch)

    def result(self) -> DataFrame:
        merged = moments.combine_states(self.states.read(), ["batch_id", SENDER])
        return moments.to_measures(merged, ["batch_id", SENDER])


class RunningStatsStream(ObjectStream):
    """Per-sender statistics over every object so far, published whole after each run.

    The amounts of PROCESSED objects feed a streaming aggregate, whose state
    lies in the checkpoint: see :class:`txnflow.streaming.totals.RunningTotals`.
    """

    def __init__(self, spark: SparkSession, root: str, max_files: int | None = None):
        super().__init__(spark, root, max_files)
        self.totals = RunningTotals(spark, self.root, f"{self.checkpoint}/totals")
        self.checkpoint = f"{self.checkpoint}/objects"

    def process(self, rows, objects, epoch):
        self.totals.add(rows.select(SENDER, "amount"), epoch)

    def run(self, feed_dir: str) -> None:
        super().run(feed_dir)
        self.totals.update()

    def result(self) -> DataFrame:
        return self.totals.result()
