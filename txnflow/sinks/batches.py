"""Tables kept as one folder per batch: ``<root>/batch_id=<b>/``.

A batch folder is written whole, replacing a previous attempt of the same
batch, so a retry never doubles rows. A folder counts once its job committed,
which the committer marks with ``_SUCCESS``; readers ignore the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType


COMMITTED = "_SUCCESS"


def batch_path(root: str, batch_id: int, key: str = "batch_id") -> str:
    return f"{root.rstrip('/')}/{key}={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", key: str = "batch_id",
                **options) -> None:
    """Write (or rewrite) one batch folder."""
    df.write.mode("overwrite").format(fmt).options(**options).save(batch_path(root, batch_id, key))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_batches(spark: SparkSession, root: str, key: str = "batch_id") -> list[int]:
    """Batch ids under ``root`` whose folder has a commit marker."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(hroot, f"{key}=*/{COMMITTED}"))
    return sorted(int(m.getPath().getParent().getName().split("=", 1)[1]) for m in markers)


def read_batches(spark: SparkSession, root: str, schema: StructType, batch_ids: list[int] | None = None,
                 fmt: str = "parquet", **options) -> DataFrame:
    """Committed batch folders as one table with a ``batch_id`` column."""
    from pyspark.sql import functions as F

    ids = committed_batches(spark, root) if batch_ids is None else batch_ids
    cols = [f.name for f in schema.fields if f.name != "batch_id"]
    out_schema = StructType([f for f in schema.fields if f.name != "batch_id"]).add("batch_id", LongType())
    if not ids:
        return spark.createDataFrame([], out_schema)
    reader = spark.read.format(fmt).options(**options).option("basePath", root)
    if fmt != "parquet":
        reader = reader.schema(StructType([f for f in schema.fields if f.name != "batch_id"]))
    df = reader.load([batch_path(root, b) for b in ids])
    return df.select(*[F.col(c) for c in cols], F.col("batch_id").cast("bigint"))
