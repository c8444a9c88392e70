"""The text form of activity log entries.

A line reads ``YYYY-MM-DD HH:MM:SS (utc) :: <path> :: <message>``, the time
being UTC in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " :: "
UTC_MARK = " (utc)"

# Time, then "(utc)", then path and message around "::" with any spaces.
LINE_PATTERN = (
    r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \(utc\) *:: *(.*?) *:: *(.*?)\z"
)


def utc_seconds_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` of ``ts`` in UTC, fraction dropped, whatever the session zone."""
    secs = F.unix_seconds(ts)
    day = F.floor(secs / F.lit(86_400)).cast("int")
    second_of_day = secs - day.cast("bigint") * F.lit(86_400)
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3_600).cast("int"),
        ((second_of_day % 3_600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    )
    return F.concat(F.date_from_unix_date(day).cast("string"), F.lit(" "), clock)


def render_line(ts: Column, path: Column, message: Column) -> Column:
    """The log line of one entry."""
    return F.concat(utc_seconds_text(ts), F.lit(UTC_MARK + SEPARATOR), path, F.lit(SEPARATOR), message)


def parse_line(line: Column) -> dict[str, Column]:
    """``logged_at``, ``path`` and ``message`` of a line; all NULL unless it parses."""
    text = F.rtrim(line)
    matched = text.rlike(LINE_PATTERN)
    stamp = F.regexp_extract(text, LINE_PATTERN, 1)
    path = F.trim(F.regexp_extract(text, LINE_PATTERN, 2))
    message = F.trim(F.regexp_extract(text, LINE_PATTERN, 3))
    logged_at = F.try_to_timestamp(F.concat(stamp, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    ok = matched & (F.length(path) > 0) & (F.length(message) > 0) & logged_at.isNotNull()
    return {
        "logged_at": F.when(ok, logged_at),
        "path": F.when(ok, path),
        "message": F.when(ok, message),
    }
