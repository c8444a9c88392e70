"""Data quality reports over landed records and transaction rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import csv_record as rec


def amount_quality_by_file(rows: DataFrame) -> DataFrame:
    """Per object: rows, NULL, NaN and negative amounts."""
    amount = F.col("amount")
    return rows.groupBy("landed_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(amount.isNull()).alias("null_amounts"),
        F.count_if(F.isnan(amount)).alias("nan_amounts"),
        F.count_if(amount < 0).alias("negative_amounts"),
    )


def repeated_records(records: DataFrame) -> DataFrame:
    """Data record texts (less one CR) that occur more than once, with their spread."""
    data = records.filter(F.col("record_no") >= 1).select(
        "landed_name", rec.strip_one_cr(F.col("record")).alias("record")
    )
    counted = data.groupBy("record").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("landed_name").alias("objects")
    )
    return counted.filter(F.col("occurrences") > 1)


def late_records(rows: DataFrame, objects: DataFrame, lag: str = "1 day") -> DataFrame:
    """Per object, rows sent more than ``lag`` before the object landed."""
    landed = objects.select("landed_name", "landed_at")
    late = rows.filter(F.col("sent_at").isNotNull()).join(landed, "landed_name").filter(
        F.col("sent_at") < F.col("landed_at") - F.expr(f"INTERVAL {lag}")
    )
    return late.groupBy("landed_name").agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("sent_at").alias("oldest_sent_at")
    )
