"""The activity log: typed entries from text lines, rejects and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import logline
from txnflow.functions.batches import utc_day


def parse_lines(lines: DataFrame) -> DataFrame:
    """``line_id, line`` with parsed ``logged_at, path, message`` (NULL unless it parses)."""
    parsed = logline.parse_line(F.col("line"))
    return lines.select("line_id", "line", *[c.alias(k) for k, c in parsed.items()])


def scan(lines: DataFrame) -> DataFrame:
    """Parsing lines as typed entries, oldest first (ties by path, then line id)."""
    parsed = parse_lines(lines).filter(F.col("logged_at").isNotNull())
    return parsed.select("line_id", "logged_at", "path", "message").orderBy("logged_at", "path", "line_id")


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged."""
    return parse_lines(lines).filter(F.col("logged_at").isNull()).select("line_id", "line")


def messages_per_day(lines: DataFrame) -> DataFrame:
    """Entries and distinct paths per UTC day and message."""
    entries = parse_lines(lines).filter(F.col("logged_at").isNotNull())
    return entries.groupBy(utc_day(F.col("logged_at")).alias("day"), "message").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("path").alias("files")
    )
