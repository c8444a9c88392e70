"""One clean transactions table from objects whose headers differ in order, case or extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import csv_record as rec
from txnflow.schemas import TRANSACTION_FIELDS


def _is(value, pattern: str):
    return value.rlike(r"\A(?:" + pattern + r")\z")


def headers(records: DataFrame, required: list[str] = TRANSACTION_FIELDS) -> DataFrame:
    """``landed_name, header, width, places, readable`` per object with a record 0.

    An object is readable when its header names each ``required`` column
    exactly once, in any order and case; ``places`` are the positions of all
    transaction columns, 0 for one that it doesn't name.
    """
    first = records.filter(F.col("record_no") == 0).select("landed_name", F.col("record").alias("header"))
    text = rec.strip_one_cr(F.regexp_replace("header", r"\A" + rec.BYTE_ORDER_MARK, ""))
    names = F.transform(rec.split_fields(F.col("_text")), lambda field: F.lower(rec.unquote(field)))
    named = first.withColumn("_text", text).withColumn("_names", names)
    usual = F.array(*[F.lit(c) for c in required])
    found = F.array_sort(F.filter("_names", lambda name: F.array_contains(usual, name)))
    readable = F.col("_text").rlike(rec.ANY_RECORD) & (found == F.array_sort(usual))
    return named.select(
        "landed_name", "header", F.size("_names").alias("width"),
        F.array(*[F.array_position("_names", c).cast("int") for c in TRANSACTION_FIELDS]).alias("places"),
        readable.alias("readable"),
    )


def bound_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Data records of readable objects with ``good`` and their values, each from the column of its name."""
    known = headers.filter("readable").select("landed_name", "width", "places")
    data = records.filter(F.col("record_no") >= 1).join(known, "landed_name")
    text = rec.strip_one_cr(F.col("record"))
    split = data.select("*", rec.values_once(F.when(text.rlike(rec.ANY_RECORD), text)).alias("_values"))
    fits = F.coalesce(F.size("_values") == F.col("width"), F.lit(False))
    raw = {f"_{c}": F.when(fits, F.get("_values", F.col("places")[i] - 1))
           for i, c in enumerate(TRANSACTION_FIELDS)}
    valued = split.withColumns({**raw, "_fits": fits})
    good = (
        F.col("_fits")
        & ((F.col("places")[TRANSACTION_FIELDS.index("txn_id")] == 0) | F.coalesce(_is(F.col("_txn_id"), rec.INTEGER), F.lit(False)))
        & F.coalesce(_is(F.col("_amount"), rec.DECIMAL), F.lit(True))
        & F.coalesce(_is(F.col("_sent_at"), rec.TIMESTAMP_TEXT), F.lit(True))
    )
    return valued.select("landed_name", "record_no", "record", good.alias("good"), *raw)


def distinct_transactions(bound: DataFrame) -> DataFrame:
    """Each distinct transaction among the good records, with its number of copies."""
    typed = rec.typed_fields([F.col(f"_{c}") for c in TRANSACTION_FIELDS])
    rows = bound.filter("good").select(*[typed[c].alias(c) for c in TRANSACTION_FIELDS])
    return rows.groupBy(*TRANSACTION_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def account_flows(transactions: DataFrame) -> DataFrame:
    """Count and sum of amounts sent and received, per account and currency; NULL and NaN amounts are left out.

    Each transaction becomes one row for its sender and one for its receiver,
    which a single aggregate sums up, so a busy account is reduced in each task.
    """
    sides = F.array(
        F.struct(F.col("account_sender_name").alias("account"), F.lit(True).alias("sent")),
        F.struct(F.col("account_receiver_name").alias("account"), F.lit(False).alias("sent")),
    )
    moved = transactions.filter(F.col("amount").isNotNull() & ~F.isnan("amount")).select("currency", "amount", F.inline(sides))

    def total(sent: bool) -> list:
        mine = F.col("sent") == F.lit(sent)
        name = "sent" if sent else "received"
        return [F.count_if(mine).alias(f"{name}_count"), F.coalesce(F.sum(F.when(mine, F.col("amount"))), F.lit(0.0)).alias(f"{name}_amount")]

    return moved.groupBy("account", "currency").agg(*total(True), *total(False))
