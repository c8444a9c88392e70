"""Parsing one CSV record held as text, with JVM-side regular expressions.

A landed object is a sequence of records; record 0 is the header. A record is
valid CSV when it splits into fields separated by commas, where a field is
either bare text without quotes or commas, or a quoted text in which a quote is
written twice. Quoted fields may hold commas and line breaks.

The patterns use possessive quantifiers so that long fields never make the
Java regex engine recurse deeply or backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The usual header of a landed transaction object.
USUAL_HEADER = "txn_id,account_sender_name,account_receiver_name,amount,currency,sent_at,memo"

BYTE_ORDER_MARK = "\ufeff"

_QUOTED = '"(?:[^"]++|"")*+"'
_BARE = '[^",]*+'
FIELD = f"(?:{_QUOTED}|{_BARE})"


# Each match is one field of a record that has had a comma put before it.
FIELD_SPLIT = ",(" + FIELD + ")"
ANY_RECORD = r"\A" + FIELD + "(?:," + FIELD + r")*+\z"

# Value shapes of a well-formed transaction record.
INTEGER = "[+-]?[0-9]++"
DECIMAL = r"(?:[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)|NaN)"
TIMESTAMP_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _bare_or_quoted(value: str, optional: bool = False) -> str:
    """A value written bare or inside quotes; optionally empty."""
    forms = [value, f'"{value}"'] + (['""', ""] if optional else [])
    return "(?:" + "|".join(forms) + ")"


# A whole well-formed transaction record: seven fields, integer txn_id, amount
# empty, NaN or decimal, sent_at empty or a timestamp; text fields any CSV field.
TRANSACTION_PATTERN = (
    r"\A"
    + ",".join(
        [
            _bare_or_quoted(INTEGER),
            FIELD,
            FIELD,
            _bare_or_quoted(DECIMAL, optional=True),
            FIELD,
            _bare_or_quoted(TIMESTAMP_TEXT, optional=True),
            FIELD,
        ]
    )
    + r"\z"
)


def strip_one_cr(text: Column) -> Column:
    """The record without one trailing carriage return (CRLF objects)."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - F.lit(1))).otherwise(text)


def split_fields(text: Column) -> Column:
    """The raw fields of a well-quoted record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_SPLIT), 1)


def split_once(text: Column) -> Column:
    """As :func:`split_fields`, for a column of its own in a ``select``.

    Conditions on fields are not moved below a generator. Without one, Spark puts
    the split in place of every mention of a field, dozens of times a record.
    """
    return F.explode(F.array(split_fields(text)))


def values_once(text: Column) -> Column:
    """As :func:`split_once`, with all fields unquoted.

    Where most fields are needed, this keeps the generated code short. Written out
    for each field, unquoting makes it too long for the JVM to compile.
    """
    return F.explode(F.array(F.transform(split_fields(text), unquote)))


def unquote(raw: Column) -> Column:
    """Field value: quotes removed, doubled quotes made single; empty is NULL."""
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - F.lit(2)), F.lit('""'), F.lit('"'))
    value = F.when(raw.startswith('"'), inner).otherwise(raw)
    return F.nullif(value, F.lit(""))


def parse_utc_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` read as UTC whatever the session time zone; NULL if invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def typed_fields(values: list[Column]) -> dict[str, Column]:
    """The seven transaction columns typed from their unquoted text."""
    txn_id, sender, receiver, amount, currency, sent_at, memo = values
    return {
        "txn_id": txn_id.try_cast("bigint"),
        "account_sender_name": sender,
        "account_receiver_name": receiver,
        "amount": amount.try_cast("double"),
        "currency": currency,
        "sent_at": parse_utc_timestamp(sent_at),
        "memo": memo,
    }


def is_transaction_record(text: Column) -> Column:
    """True for a well-formed transaction record: one regular-expression match."""
    return text.rlike(TRANSACTION_PATTERN)
