"""Corrections of what was counted: re-sent copies withdrawn, and good records of ERROR objects recovered.

Both record what they did in tables of an output root before it counts, so
every later run knows of it and repeating a correction changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from txnflow.functions import csv_record as rec
from txnflow.operators import files, stats, transactions, validation
from txnflow.schemas import ERROR, LANDED_TRANSACTION, TRANSACTION_FIELDS
from txnflow.session import new_work_dir
from txnflow.sinks.batches import write_batch
from txnflow.sinks.commits import Commit, Commits
from txnflow.tables import Tables, stored

WITHDRAWN = StructType([StructField(c, StringType()) for c in ("landed_name", "source_path", "kept_name")])
# Typed columns are NULL in records that were set aside.
RECOVERED = StructType([*LANDED_TRANSACTION.fields, StructField("record", StringType()), StructField("good", BooleanType())])


class Corrections:
    """A table of corrections under ``root``; each run adds the rows that earlier ones don't have."""

    def __init__(self, spark: SparkSession, root: str, table: str, schema: StructType):
        self.commits = Commits(spark, root)
        self.table, self.schema = table, schema

    def read(self) -> DataFrame:
        return self.commits.read(self.table, self.schema).drop("batch_id")

    def add(self, missing: Callable[[DataFrame], DataFrame]) -> int:
        """Store what ``missing`` finds beside the rows known so far; returns how many rows that were.

        If another run commits first, the search is repeated beside its rows.
        """
        while True:
            entries = self.commits.entries()
            number, run = max((c.last for c in entries), default=0) + 1, uuid.uuid4().hex
            known = self.commits.read(self.table, self.schema, entries).drop("batch_id")
            write_batch(missing(known).select(*self.schema.fieldNames()), self.commits.folder(self.table, run), number)
            added = self.commits.read(self.table, self.schema, [Commit(run, [number])]).count()
            if not added or self.commits.add(Commit(run, [number])):
                return added


class Withdrawals(Corrections):
    """Landed objects that no longer count, as another object of the same source has the same records."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "withdrawn", WITHDRAWN)

    def withdraw(self, objects: DataFrame, records: DataFrame) -> int:
        """Withdraw all but the first name of each group of copies among the objects that still count."""

        def copies(known: DataFrame) -> DataFrame:
            groups = files.duplicate_landings(objects.join(known, "landed_name", "left_anti"), records)
            names = F.col("landed_names")
            return groups.select("source_path", names[0].alias("kept_name"), F.explode(F.slice(names, F.lit(2), F.size(names))).alias("landed_name"))

        return self.add(copies)


class Recovery(Corrections):
    """Data records of ERROR objects: the good ones typed, all others set aside with their text."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "recovered", RECOVERED)

    def recover(self, records: DataFrame, status: DataFrame) -> int:
        """Sort the records of ERROR objects that no earlier recovery has seen.

        An object is readable if its header names sender and amount once each;
        values are taken from the column of their name.
        """

        def sorted_out(known: DataFrame) -> DataFrame:
            names = status.filter(F.col("status") == ERROR).join(known, "landed_name", "left_anti").select("landed_name")
            errors = stored(records.join(names, "landed_name", "left_semi"), "error-records")
            headers = transactions.headers(errors, [stats.SENDER, "amount"])
            bound = transactions.bound_records(errors, headers)
            unreadable = errors.filter(F.col("record_no") >= 1).join(headers.filter("readable"), "landed_name", "left_anti")
            both = bound.unionByName(unreadable.withColumn("good", F.lit(False)), allowMissingColumns=True)
            typed = rec.typed_fields([F.when(F.col("good"), F.col(f"_{c}")) for c in TRANSACTION_FIELDS])
            return both.select("landed_name", "record_no", "record", "good", *[typed[c].alias(c) for c in TRANSACTION_FIELDS])

        return self.add(sorted_out)

    def rows(self) -> DataFrame:
        """Recovered transaction rows."""
        return self.read().filter("good").drop("record", "good")

    def set_aside(self) -> DataFrame:
        return self.read().filter(~F.col("good")).select("landed_name", "record_no", "record")


def withdraw_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Withdraw re-sent copies; statistics of what still counts, and how many amounts of each sender went."""
    t = Tables(spark, folder)
    withdrawals = Withdrawals(spark, new_work_dir(spark, "withdrawals"))
    withdrawals.withdraw(t.landed_objects, t.landed_records)
    return stats.stats_after_withdrawal(validation.transaction_rows(t.landed_records), withdrawals.read())


def recover_error_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Recover good records of ERROR objects; statistics with them, and how many amounts of each sender they gave."""
    t = Tables(spark, folder)
    status = stored(validation.file_status(t.landed_records, t.landed_objects), "status")
    recovery = Recovery(spark, new_work_dir(spark, "recovery"))
    recovery.recover(t.landed_records, status)
    return stats.stats_with_recovered(validation.transaction_rows(t.landed_records, status), recovery.rows())
