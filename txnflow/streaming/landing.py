"""Streaming landing: each accepted inbox path is landed once, across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow import schemas
from txnflow.functions import paths
from txnflow.operators import files
from txnflow.plans.landing import Landing
from txnflow.streaming.epochs import EpochTable
from txnflow.streaming.feeds import LISTING_FEED, drain, read_feed

SEEN = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("first_listed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)


def new_paths(listings: DataFrame) -> DataFrame:
    """The first listing of each path that the stream has not had before; seen paths are aggregates in the checkpoint.

    All rows of a micro-batch have the same current time, so a path is new
    exactly if its first row and its last one were taken in at one time.
    """
    found = listings.withColumn("_taken", F.current_timestamp()).groupBy("path").agg(
        F.min(F.struct("listed_at", "size_bytes")).alias("_first"), F.min("_taken").alias("_since"), F.max("_taken").alias("_last"))
    return found.filter(F.col("_since") == F.col("_last")).select(
        "path", F.col("_first.listed_at").alias("first_listed_at"), "_first.size_bytes")


class IngestStream:
    """Lands newly listed inbox files, judged on their first listing.

    Paths already SENT in ``base_ledger`` count as seen before the stream
    starts. Every listed path is remembered, accepted or not, so what a later
    listing says never matters and the result is the same wherever the stream
    stops and restarts. No epoch reads what earlier ones wrote, but for the last
    number given. ``records`` holds the CSV text records of inbox files; each
    epoch is one pass of a :class:`txnflow.plans.landing.Landing`.
    """

    def __init__(self, spark: SparkSession, root: str, base_ledger: DataFrame, records: DataFrame,
                 landed: DataFrame | None = None, max_rows: int = paths.CHUNK_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_sent = files.sent_paths(base_ledger)
        self.base_pass = base_ledger.filter(F.col("status") == schemas.SENT).agg(F.max("batch_id")).first()[0] or 0
        self.records = records
        self.landing = Landing(spark, f"{self.root}/landing", base_ledger, landed, max_rows)
        self.seen = EpochTable(spark, f"{self.root}/seen", SEEN)
        self.checkpoint = f"{self.root}/checkpoint"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        self.seen.write(batch, epoch)
        pass_id = int(self.base_pass) + epoch + 1
        plan = self.landing.plan(self.seen.read(only=[epoch]), before=pass_id, unseen=True)
        self.landing.land(plan.withColumn("route", F.lit("chunk")), self.records, pass_id)

    def run(self, feed_dir: str) -> None:
        """Land whatever the feed holds beyond the checkpoint, then stop."""
        listings = read_feed(self.spark, feed_dir, LISTING_FEED).select("path", "listed_at", "size_bytes")
        drain(new_paths(listings), self.handle, self.checkpoint, mode="update")

    def landed_paths(self) -> DataFrame:
        """Every path landed by the stream so far, with its first listing."""
        accepted = self.seen.read().filter(paths.is_accepted(F.col("path"), F.col("size_bytes")))
        return accepted.join(self.base_sent, "path", "left_anti").select("path", "first_listed_at", "size_bytes")
