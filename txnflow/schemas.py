"""Schemas of the tables the pipeline reads and writes."""

from pyspark.sql import types as T

# Columns of a transaction row, in the order of the usual CSV header.
TRANSACTION_FIELDS = [
    "txn_id",
    "account_sender_name",
    "account_receiver_name",
    "amount",
    "currency",
    "sent_at",
    "memo",
]

TRANSACTION = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_sender_name", T.StringType()),
        T.StructField("account_receiver_name", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("memo", T.StringType()),
    ]
)

LANDED_TRANSACTION = T.StructType(
    [T.StructField("landed_name", T.StringType()), T.StructField("record_no", T.LongType())]
    + TRANSACTION.fields
)

# One row per landed CSV record: the object, its position and its text.
LANDED_RECORD = T.StructType(
    [
        T.StructField("landed_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

RESULT = T.StructType(
    [
        T.StructField("account_sender_name", T.StringType()),
        T.StructField("mean_amount", T.DoubleType()),
        T.StructField("std_amount", T.DoubleType()),
        T.StructField("sum_amount", T.DoubleType()),
        T.StructField("count_amount", T.LongType()),
    ]
)

# Mergeable per-sender state: count, total and sum of squared deviations.
STATE = T.StructType(
    [
        T.StructField("account_sender_name", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("m2", T.DoubleType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("landed_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

ACTIVITY = T.StructType(
    [
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


LANDED_OBJECT = T.StructType(
    [
        T.StructField("landed_name", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SOURCE_LISTING = T.StructType(
    [
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

INBOUND_PARQUET_ROW = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_no", T.LongType()),
    ]
    + TRANSACTION.fields
)

# Ledger statuses.
SENT = "SENT"
PROCESSED = "PROCESSED"
ERROR = "ERROR"
