"""Data quality reports over the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.operators import quality, validation
from txnflow.tables import Tables


def amount_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per object: rows, NULL, NaN and negative amounts."""
    return quality.amount_quality_by_file(validation.csv_scan(Tables(spark, folder).landed_records))


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record texts occurring more than once across the landing area."""
    return quality.repeated_records(Tables(spark, folder).landed_records)


def late_records(spark: SparkSession, folder: str, lag: str = "1 day") -> DataFrame:
    """Rows sent more than ``lag`` before their object landed, per object."""
    t = Tables(spark, folder)
    return quality.late_records(validation.csv_scan(t.landed_records), t.landed_objects, lag)
