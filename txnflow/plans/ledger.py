"""Reports over the file ledger and the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators import activity, ledger, validation
from txnflow.sources.stored import read_ledger
from txnflow.tables import Tables


def ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The file ledger as a table; empty with the ledger schema if it is missing."""
    return read_ledger(spark, f"{folder.rstrip('/')}/file_ledger.parquet")


def excluded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Processed and error entries together, duplicates kept."""
    return ledger.excluded_files(Tables(spark, folder).file_ledger)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed objects neither processed nor in error."""
    t = Tables(spark, folder)
    return ledger.pending_files(t.landed_objects, t.file_ledger)


def ledger_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest recorded outcome per landed object."""
    return ledger.latest_status(Tables(spark, folder).file_ledger)


def ledger_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Objects recorded inconsistently."""
    return ledger.conflicts(Tables(spark, folder).file_ledger)


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per processing batch: processed files, failed files and ledger rows."""
    return ledger.batch_audit(Tables(spark, folder).file_ledger)


def ledger_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each status as the legacy ';'-joined text."""
    return ledger.text_export(Tables(spark, folder).file_ledger)


def ledger_text_import(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy ledger text objects as ledger rows."""
    return ledger.text_import(Tables(spark, folder).ledger_texts)


def activity_log_render(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger outcomes rendered as activity log lines."""
    return ledger.render_outcomes(Tables(spark, folder).file_ledger)


def activity_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log as typed entries, oldest first."""
    return activity.scan(Tables(spark, folder).activity_log_lines)


def log_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Activity log lines that do not parse."""
    return activity.rejects(Tables(spark, folder).activity_log_lines)


def log_messages_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Activity entries per UTC day and message."""
    return activity.messages_per_day(Tables(spark, folder).activity_log_lines)


def pending_backlog_age(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Wait of each pending object until ``as_of`` (default: the latest ledger time)."""
    t = Tables(spark, folder)
    if as_of is None:
        as_of = t.file_ledger.agg(F.max("recorded_at")).first()[0]
    return ledger.pending_backlog_age(ledger.pending_files(t.landed_objects, t.file_ledger), as_of)


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What ledger and log recorded for each landed name, beside the status its contents deserve."""
    t = Tables(spark, folder)
    status = validation.file_status(t.landed_records, t.landed_objects)
    return ledger.landing_audit(t.landed_objects, status, t.file_ledger, activity.scan(t.activity_log_lines))
