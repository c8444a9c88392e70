"""Numbering of processing batches from landing times."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch 1 starts at this UTC instant; batches are two hours long.
BATCH_ORIGIN = datetime(2026, 1, 5, 0, 0, 0, tzinfo=timezone.utc)
BATCH_HOURS = 2


def batch_id(ts: Column, origin: datetime = BATCH_ORIGIN, hours: int = BATCH_HOURS) -> Column:
    """``1 + floor((ts - origin) / hours)`` in exact integer microseconds."""
    origin_us = int(origin.timestamp()) * 1_000_000
    width = hours * 3_600 * 1_000_000
    offset = F.unix_micros(ts) - F.lit(origin_us)
    return (F.lit(1) + (offset - F.pmod(offset, F.lit(width))) / F.lit(width)).cast("bigint")


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))
