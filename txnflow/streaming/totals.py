"""Running per-sender statistics as a streaming aggregate, whose state Spark keeps in the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnflow import schemas
from txnflow.operators import stats
from txnflow.streaming.epochs import EpochTable
from txnflow.streaming.feeds import drain

AMOUNT = T.StructType([T.StructField(stats.SENDER, T.StringType()), T.StructField("amount", T.DoubleType())])


class RunningTotals:
    """The statistics of every amount added so far.

    :meth:`add` stores the amounts of one epoch of the stream that accepts them.
    :meth:`update` then streams what was added since its last call into an
    aggregate by sender. Only senders with new amounts change in Spark's state
    store, and each update publishes the complete result. Amounts of an epoch
    that is repeated after a crash replace the earlier ones: call ``update``
    only once the accepting stream has caught up.
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint: str):
        self.spark = spark
        self.amounts = EpochTable(spark, f"{root}/amounts", AMOUNT)
        self.results = EpochTable(spark, f"{root}/results", schemas.RESULT)
        self.checkpoint = checkpoint

    def add(self, rows: DataFrame, epoch: int) -> None:
        self.amounts.write(rows, epoch)

    def update(self) -> None:
        if not self.amounts.epochs():
            return
        added = self.spark.readStream.schema(AMOUNT).option("recursiveFileLookup", "true").parquet(self.amounts.root)
        drain(stats.sender_stats(added), self.results.write, self.checkpoint, mode="complete")

    def result(self) -> DataFrame:
        return self.results.latest()
