"""Tables written one folder per stream epoch: ``<root>/epoch=<e>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnflow.sinks.batches import batch_path, committed_batches, write_batch

KEY = "epoch"


class EpochTable:
    """Rewritten whole for each epoch; read only once an epoch's folder committed."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, epoch: int) -> None:
        write_batch(df.select(*[f.name for f in self.schema.fields]), self.root, epoch, key=KEY)

    def epochs(self, before: int | None = None) -> list[int]:
        ids = committed_batches(self.spark, self.root, key=KEY)
        return [e for e in ids if before is None or e < before]

    def read(self, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        ids = self.epochs(before) if only is None else only
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        paths = [batch_path(self.root, e, KEY) for e in ids]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self, before: int | None = None) -> DataFrame:
        ids = self.epochs(before)
        return self.read(only=ids[-1:]) if ids else self.spark.createDataFrame([], self.schema)
