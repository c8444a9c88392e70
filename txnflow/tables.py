"""Access to a folder of Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.session import new_work_dir

# A session setting: into how many partitions tables that need much parsing are dealt.
# It is for tables of one or a few row groups, which would be parsed by as few tasks.
PARSING_PARTITIONS = "txnflow.parsingPartitions"
PARSED_TABLES = {"landed_records"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``; see PARSING_PARTITIONS."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    parts = spark.conf.get(PARSING_PARTITIONS, None)
    return df.repartition(int(parts)) if parts and name in PARSED_TABLES else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new work folder and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """The pipeline's tables in one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.folder, name)
