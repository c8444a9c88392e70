"""Feeds that streams read, and running a stream until its input is drained."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnflow import schemas

# Discovery listings of inbox files, as passes append them.
LISTING_FEED = schemas.SOURCE_LISTING

# Landed objects with their records; a zero-byte object is one row with NULL
# record_no and record. A feed file always holds whole objects.
OBJECT_FEED = T.StructType(
    [
        T.StructField("landed_name", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)


# A micro-batch takes feed files of so many bytes (at least one file), so its tasks stay small however much has arrived.
MICRO_BATCH_BYTES = 256 << 20


def read_feed(spark: SparkSession, feed_dir: str, schema: T.StructType, max_files: int | None = None,
              max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """A feed folder as a stream, whose micro-batches have at most ``max_files`` files, or else ``max_bytes``."""
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", max_bytes)
    return spark.readStream.schema(schema).option(limit[0], str(limit[1])).parquet(feed_dir)


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now from where the checkpoint left off, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def poll(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         every: str = "60 seconds"):
    """Keep processing new feed files on a fixed trigger; returns the running query."""
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )
