"""Reports over inbox listings and the landing area's objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.operators import files, ledger
from txnflow.tables import Tables


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every inbox path with size and modification time of its latest listing."""
    return files.manifest(Tables(spark, folder).source_files)


def file_filter(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Accepted inbox files, optionally under a path prefix."""
    return files.file_filter(files.manifest(Tables(spark, folder).source_files), prefix)


def size_route(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted files routed to chunking or to whole landing."""
    return files.size_route(file_filter(spark, folder))


def pending_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted files not yet in the sent ledger."""
    return files.pending_uploads(file_filter(spark, folder), Tables(spark, folder).file_ledger)


def sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed names for the pending uploads, continuing the landed numbering."""
    t = Tables(spark, folder)
    return files.sequence_files(pending_uploads(spark, folder), t.landed_objects).select(
        "path", "n", "landed_name"
    )


def file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed objects, pending objects and pending uploads, counted in one row."""
    t = Tables(spark, folder)
    pending = ledger.pending_files(t.landed_objects, t.file_ledger)
    return files.file_counts(t.landed_objects, pending, pending_uploads(spark, folder))


def changed_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox paths rewritten in place, and whether they were sent."""
    t = Tables(spark, folder)
    return files.changed_source_files(t.source_files, t.file_ledger)


def landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from the first listing of each landed object's source to its landing."""
    t = Tables(spark, folder)
    return files.landing_lag(t.landed_objects, t.source_files)


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Sources landed more than once with identical content."""
    t = Tables(spark, folder)
    return files.duplicate_landings(t.landed_objects, t.landed_records)
