"""Reading document tables, and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.session import new_work_dir

# A word is a run of bytes other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``; the folder may be in any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This computes an expensive frame once for several readers, and a lost
    executor costs no recomputation of what came before.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("compression", "zstd").mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``: a split that stays the same in every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(divisor)


def shuffle_parts(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which is set by the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder with public tokenizer files: the argument, or else TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


# Rows are screened by a broadcast set of hash buckets, of at most this many rows.
BUCKETS = 1 << 19


def rows_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is among ``keys``, where few of many wide rows are.

    A plain semi join would shuffle every row once the keys are too many to be
    broadcast. The hash buckets that hold a key have a fixed bound, so they are
    broadcast first, and only rows in one of them are shuffled.
    """
    near, keys = in_buckets_of(rows, keys)
    return near.join(keys, keys.columns, "left_semi")


def rows_without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is not among ``keys``; as in :func:`rows_of`, few rows are shuffled for few keys."""
    near, known = in_buckets_of(rows, keys)
    return in_buckets_of(rows, keys, "left_anti")[0].unionByName(near.join(known, keys.columns, "left_anti"))


def in_buckets_of(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> tuple[DataFrame, DataFrame]:
    name = unused_name(rows, "hash_bucket")
    bucket = F.pmod(F.xxhash64(*keys.columns), F.lit(BUCKETS)).alias(name)
    return rows.withColumn(name, bucket).join(F.broadcast(keys.select(bucket).distinct()), name, how).drop(name), keys


def unused_name(rows: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``rows`` doesn't have."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
