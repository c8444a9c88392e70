"""The file ledger: pending objects, exclusions, latest status, conflicts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import logline
from txnflow.schemas import ERROR, PROCESSED, SENT

OUTCOMES = [PROCESSED, ERROR]


def outcomes(ledger: DataFrame) -> DataFrame:
    """PROCESSED and ERROR rows (the processing side of the ledger)."""
    return ledger.filter(F.col("status").isin(OUTCOMES))


def excluded_files(ledger: DataFrame) -> DataFrame:
    """Processed and error entries together, one row per ledger row."""
    return outcomes(ledger).select("path", "status")


def pending_files(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed objects with no PROCESSED or ERROR row; error objects are never retried."""
    done = outcomes(ledger).select(F.col("path").alias("landed_name"))
    return objects.join(done, "landed_name", "left_anti").select("landed_name", "source_path", "landed_at")


def next_batch_id(ledger: DataFrame) -> int:
    """One above the largest batch id of PROCESSED or ERROR rows (1 for an empty ledger)."""
    top = outcomes(ledger).agg(F.max("batch_id")).first()[0]
    return int(top or 0) + 1


def latest_status(ledger: DataFrame) -> DataFrame:
    """Per path, the outcome row with the latest time; ERROR, then larger batch, win ties."""
    rank = F.struct(
        F.col("recorded_at"), (F.col("status") == ERROR).cast("int"), F.col("batch_id")
    )
    latest = F.max_by(F.struct("status", "batch_id", "recorded_at"), rank)
    return (
        outcomes(ledger)
        .groupBy("path")
        .agg(latest.alias("_l"))
        .select("path", "_l.status", "_l.batch_id", "_l.recorded_at")
    )


def conflicts(ledger: DataFrame) -> DataFrame:
    """Paths both processed and in error, or processed more than once."""
    counts = outcomes(ledger).groupBy("path").agg(
        F.count_if(F.col("status") == PROCESSED).alias("processed_rows"),
        F.count_if(F.col("status") == ERROR).alias("error_rows"),
    )
    p, e = F.col("processed_rows"), F.col("error_rows")
    return counts.filter(((p > 0) & (e > 0)) | (p > 1))


def batch_audit(ledger: DataFrame) -> DataFrame:
    """Per processing batch: distinct processed and failed paths, and ledger rows."""
    rows = outcomes(ledger)
    return rows.groupBy("batch_id").agg(
        F.count_distinct(F.when(F.col("status") == PROCESSED, F.col("path"))).alias("processed_files"),
        F.count_distinct(F.when(F.col("status") == ERROR, F.col("path"))).alias("error_files"),
        F.count(F.lit(1)).alias("ledger_rows"),
    )


def landing_audit(objects: DataFrame, status: DataFrame, ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Per landed name found anywhere: its ledger rows, log entries and the status its contents deserve.

    ``status`` is the result of validating ``objects``; ``entries`` are parsed log entries.
    """
    sent = ledger.filter((F.col("status") == SENT) & F.col("landed_name").isNotNull())
    seen = (
        objects.select("landed_name", F.lit("LANDED").alias("_what"))
        .unionByName(sent.select("landed_name", F.lit(SENT).alias("_what")))
        .unionByName(outcomes(ledger).select(F.col("path").alias("landed_name"), F.col("status").alias("_what")))
        .unionByName(entries.select(F.col("path").alias("landed_name"), F.lit("LOGGED").alias("_what")))
    )
    counts = seen.groupBy("landed_name").agg(
        (F.count_if(F.col("_what") == "LANDED") > 0).alias("landed"),
        F.count_if(F.col("_what") == SENT).alias("sent_rows"),
        F.count_if(F.col("_what") == PROCESSED).alias("processed_rows"),
        F.count_if(F.col("_what") == ERROR).alias("error_rows"),
        F.count_if(F.col("_what") == "LOGGED").alias("log_entries"),
    )
    return counts.join(status.select("landed_name", F.col("status").alias("actual_status")), "landed_name", "left")


def text_export(ledger: DataFrame) -> DataFrame:
    """Each status as the legacy text: its paths by time then path, joined by ';'.

    The text form is one value per status by definition, so each status's
    paths meet in one row; they are sorted there by (time, path).
    """
    entries = F.sort_array(F.collect_list(F.struct("recorded_at", "path")))
    return ledger.groupBy("status").agg(
        F.count(F.lit(1)).alias("items"),
        F.array_join(F.transform(entries, lambda e: e["path"]), ";").alias("content"),
    )


# Legacy ledger objects and the status they hold.
TEXT_OBJECTS = {"sent.txt": SENT, "processed.txt": PROCESSED, "errors.txt": ERROR}


def text_import(texts: DataFrame) -> DataFrame:
    """Ledger rows from the latest save of each legacy text object.

    The content is split on every ';' and empty items are dropped; positions
    count kept items from 1.
    """
    latest = texts.groupBy("object_name").agg(F.max_by("content", "saved_at").alias("content"))
    status = F.lit(None).cast("string")
    for name, value in TEXT_OBJECTS.items():
        status = F.when(F.col("object_name") == name, F.lit(value)).otherwise(status)
    kept = F.filter(F.split(F.col("content"), ";", -1), lambda item: item != "")
    exploded = latest.select(status.alias("status"), F.posexplode(kept).alias("_pos", "path"))
    return exploded.filter(F.col("status").isNotNull()).select(
        "status", (F.col("_pos") + 1).cast("bigint").alias("position"), "path"
    )


def render_outcomes(ledger: DataFrame) -> DataFrame:
    """Log lines for every PROCESSED or ERROR ledger row, repeats kept."""
    rows = outcomes(ledger)
    line = logline.render_line(F.col("recorded_at"), F.col("path"), F.col("status"))
    return rows.select("path", "status", "recorded_at", line.alias("line"))


def pending_backlog_age(pending: DataFrame, as_of) -> DataFrame:
    """Whole seconds each pending object has waited until ``as_of`` (a timestamp)."""
    as_of_us = F.unix_micros(F.lit(as_of).cast("timestamp"))
    waited = F.floor((as_of_us - F.unix_micros(F.col("landed_at"))) / F.lit(1_000_000)).cast("bigint")
    return pending.filter(F.col("landed_at") <= F.lit(as_of).cast("timestamp")).select(
        "landed_name", waited.alias("wait_seconds")
    )
