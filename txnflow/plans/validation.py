"""Validation reports over the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators import transactions, validation
from txnflow.tables import Tables, stored


def file_status(spark: SparkSession, folder: str) -> DataFrame:
    """PROCESSED or ERROR for every landed object, with data and bad record counts."""
    t = Tables(spark, folder)
    return validation.file_status(t.landed_records, t.landed_objects)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction rows of objects with the usual header."""
    return validation.csv_scan(Tables(spark, folder).landed_records)


def corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed data records, text unchanged, written as a quarantine table."""
    return stored(validation.corrupt_records(Tables(spark, folder).landed_records), "quarantine")


def transactions_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions of the landing area, written as a table with what was set aside beside it."""
    records = Tables(spark, folder).landed_records
    headers = transactions.headers(records)
    stored(headers.filter(~F.col("readable")).select("landed_name", "header"), "unreadable-objects")
    bound = transactions.bound_records(records, headers)
    stored(bound.filter(~F.col("good")).select("landed_name", "record_no", "record"), "malformed-records")
    return stored(transactions.distinct_transactions(bound), "transactions")


def header_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose header is not the usual one."""
    return validation.header_mismatch_files(Tables(spark, folder).landed_records)
