"""Validation of landed objects held as records, and their transaction rows.

Input is a records table ``(landed_name, record_no, record)``: one row per CSV
record of a landed object, record 0 being its header. An object is PROCESSED
when its header is the usual one and every data record is well formed, and
ERROR otherwise; only rows of PROCESSED objects reach the statistics.

Object status is a partial-then-final aggregate keyed by object, so no object
is ever gathered in one task; the rows then meet that small per-object table
in a semi join, which adaptive execution broadcasts when its measured size
allows and otherwise runs as a (skew-split) sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import csv_record as rec
from txnflow.schemas import ERROR, PROCESSED, TRANSACTION_FIELDS


def parse_records(records: DataFrame) -> DataFrame:
    """Records with their parse.

    Adds ``text`` (the record less one trailing CR), ``is_header``,
    ``well_formed`` (a data record that is a well-formed transaction record)
    and the seven typed transaction columns, NULL unless well formed.

    Well-formedness is a single regular-expression match, so a filter on it
    stays cheap wherever the optimizer pushes it; the field split runs only
    in the projection that types the fields. Catalyst prunes whatever a
    consumer does not select.
    """
    n_fields = len(TRANSACTION_FIELDS)
    raw = [f"_raw{i}" for i in range(n_fields)]
    checked = records.withColumn("text", rec.strip_one_cr(F.col("record"))).withColumn(
        "well_formed", (F.col("record_no") >= 1) & rec.is_transaction_record(F.col("text"))
    )
    split = checked.withColumn(
        "_fields", F.when(F.col("well_formed"), rec.split_fields(F.col("text")))
    ).withColumns({raw[i]: rec.unquote(F.element_at(F.col("_fields"), i + 1)) for i in range(n_fields)})
    typed = rec.typed_fields([F.col(c) for c in raw])
    return split.select(
        "landed_name",
        "record_no",
        "record",
        "text",
        (F.col("record_no") == 0).alias("is_header"),
        "well_formed",
        *[typed[name].alias(name) for name in TRANSACTION_FIELDS],
    )


def header_is_usual(text=None):
    return (F.col("text") if text is None else text) == F.lit(rec.USUAL_HEADER)


def object_checks(parsed: DataFrame) -> DataFrame:
    """Per object seen in the records: header check and record counts."""
    data = F.col("record_no") >= 1
    return parsed.groupBy("landed_name").agg(
        F.bool_or(F.col("is_header") & header_is_usual()).alias("header_ok"),
        F.count_if(data).alias("data_records"),
        F.count_if(data & ~F.col("well_formed")).alias("malformed"),
    )


def status_of(checks: DataFrame) -> DataFrame:
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    seen = F.col("header_ok").isNotNull()
    status = (
        F.when(seen & ~header_ok, F.lit(ERROR))
        .when(F.coalesce(F.col("malformed"), F.lit(0)) > 0, F.lit(ERROR))
        .otherwise(F.lit(PROCESSED))
    )
    bad = F.when(seen & ~header_ok, F.col("data_records")).otherwise(F.col("malformed"))
    return checks.select(
        "landed_name",
        status.alias("status"),
        F.coalesce(F.col("data_records"), F.lit(0)).alias("data_records"),
        F.coalesce(bad, F.lit(0)).alias("bad_records"),
    )


def file_status(records: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """``landed_name, status, data_records, bad_records`` per object.

    With ``objects`` (the landed object listing) every listed object gets a
    row, zero-byte ones included (PROCESSED, no records); without it, every
    object that has records.
    """
    checks = object_checks(parse_records(records))
    if objects is not None:
        names = objects.select("landed_name").distinct()
        checks = names.join(checks, "landed_name", "left")
    return status_of(checks)


def usual_header_names(records: DataFrame) -> DataFrame:
    """Names of objects whose record 0, less one CR, is the usual header."""
    headers = records.filter(F.col("record_no") == 0)
    return headers.filter(rec.strip_one_cr(F.col("record")) == F.lit(rec.USUAL_HEADER)).select("landed_name")


def _rows(records: DataFrame) -> DataFrame:
    """Typed rows of the well-formed data records, each split once, whatever conditions on its fields follow."""
    text = rec.strip_one_cr(F.col("record"))
    data = records.filter((F.col("record_no") >= 1) & rec.is_transaction_record(text))
    split = data.select("landed_name", "record_no", rec.split_once(text).alias("_fields"))
    typed = rec.typed_fields([rec.unquote(F.element_at("_fields", i + 1)) for i in range(len(TRANSACTION_FIELDS))])
    return split.select("landed_name", "record_no", *[typed[name].alias(name) for name in TRANSACTION_FIELDS])


def csv_scan(records: DataFrame) -> DataFrame:
    """Typed rows of every well-formed data record of objects with the usual header."""
    return _rows(records).join(usual_header_names(records), "landed_name", "left_semi")


def transaction_rows(records: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Typed rows of PROCESSED objects only: what the statistics aggregate.

    With ``status`` (a stored result of :func:`file_status`) objects are not classed again.
    """
    if status is None:
        status = file_status(records)
    processed = status.filter(F.col("status") == PROCESSED).select("landed_name")
    return _rows(records).join(processed, "landed_name", "left_semi")


def corrupt_records(records: DataFrame) -> DataFrame:
    """Malformed data records of objects with the usual header, text as stored."""
    parsed = parse_records(records)
    bad = parsed.filter((F.col("record_no") >= 1) & ~F.col("well_formed"))
    return bad.join(usual_header_names(records), "landed_name", "left_semi").select(
        "landed_name", "record_no", "record"
    )


def header_mismatch_files(records: DataFrame) -> DataFrame:
    """Objects whose header differs from the usual one, with the header as stored."""
    headers = records.filter(F.col("record_no") == 0)
    return headers.filter(rec.strip_one_cr(F.col("record")) != F.lit(rec.USUAL_HEADER)).select(
        "landed_name", F.col("record").alias("header")
    )
