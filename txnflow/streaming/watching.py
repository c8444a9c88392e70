"""Watching a real inbox folder: land each new file once, validate it, and keep running statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions import paths
from txnflow.plans.landing import Landing
from txnflow.session import few_listing_tasks
from txnflow.sources import folders
from txnflow.streaming.feeds import drain
from txnflow.streaming.processing import RunningStatsStream

# Files count as new by their path alone, however old they are.
ANY_AGE = "36500d"
LISTED = "path string, modificationTime timestamp, length long, content binary"


class WatchedInbox(RunningStatsStream):
    """Statistics of every file that arrived in ``inbox``, as it was when it arrived.

    Spark's file source remembers the paths in the checkpoint and hands over the
    names of new files only, and those are the only files that a poll opens.
    Each poll is one pass of a :class:`txnflow.plans.landing.Landing`, and its
    objects are then validated from the landing area. Files must arrive complete,
    as by a rename. A file with a malformed record counts for nothing.
    """

    def __init__(self, spark: SparkSession, inbox: str, root: str, max_files: int | None = None,
                 max_rows: int = paths.CHUNK_ROWS):
        super().__init__(spark, root, max_files)
        self.inbox = inbox
        self.landing = Landing(spark, f"{self.root}/landing", max_rows=max_rows)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        arrived = batch.checkpoint(eager=True)
        pass_id = epoch + 1
        plan = self.landing.plan(arrived, before=pass_id, unseen=True).withColumn("route", F.lit("chunk")).checkpoint(eager=True)
        due = [r["full_path"] for r in arrived.join(plan.select("path"), "path", "left_semi").select("full_path").collect()]
        if not due:
            return
        self.landing.land(plan, folders.folder_records(self.spark, self.inbox, due), pass_id)
        objects = self.landing.parts([pass_id]).select(
            "landed_name", F.col("path").alias("source_path"), F.current_timestamp().alias("landed_at"))
        self.classify(objects, self.landing.text_records([pass_id]), epoch, self.landing.landed_rows([pass_id]), whole_sources=True)

    def poll(self) -> None:
        """Take in the files that arrived since the last poll, then stop."""
        reader = self.spark.readStream.format("binaryFile").schema(LISTED).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files))
        with few_listing_tasks(self.spark):
            drain(folders.landable(self.spark, self.inbox, reader.load(self.inbox)), self.handle, self.checkpoint)
        self.totals.update()
