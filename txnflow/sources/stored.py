"""Stored tables that may not exist yet: a missing path reads as an empty table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnflow import schemas


def _missing(err: AnalysisException) -> bool:
    cls = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cls() if cls else ""
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  **options) -> DataFrame:
    """Read ``path``; an empty frame with ``schema`` only when the path does not exist.

    Any other failure (corrupt files, permissions, wrong format) is raised.
    """
    try:
        reader = spark.read.format(fmt).options(**options)
        if fmt != "parquet":
            reader = reader.schema(schema)
        df = reader.load(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The file ledger; empty with the ledger schema when it does not exist yet."""
    return read_or_empty(spark, path, schemas.LEDGER)
