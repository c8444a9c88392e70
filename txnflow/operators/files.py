"""Inbox listings: manifest, acceptance, routing, pending uploads and numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import paths
from txnflow.operators.ordering import global_row_number
from txnflow.schemas import SENT


def manifest(listings: DataFrame) -> DataFrame:
    """One row per path with size and modification time of its latest listing."""
    latest = F.max_by(F.struct("size_bytes", "modified_at"), F.col("listed_at"))
    return (
        listings.groupBy("path")
        .agg(latest.alias("_latest"))
        .select("path", "_latest.size_bytes", "_latest.modified_at")
    )


def first_listings(listings: DataFrame) -> DataFrame:
    """One row per path with the time and size of its first listing."""
    first = F.min_by(F.struct("listed_at", "size_bytes"), F.col("listed_at"))
    return (
        listings.groupBy("path")
        .agg(first.alias("_first"))
        .select("path", F.col("_first.listed_at").alias("first_listed_at"), "_first.size_bytes")
    )


def file_filter(files: DataFrame, prefix: str = "", suffixes=paths.ACCEPTED_SUFFIXES) -> DataFrame:
    """Accepted files: right suffix (case-sensitive), non-empty, not hidden; under ``prefix``."""
    accepted = paths.is_accepted(F.col("path"), F.col("size_bytes"), prefix, suffixes)
    return files.filter(accepted).select("path", "size_bytes")


def size_route(accepted: DataFrame, limit: int = paths.CHUNK_LIMIT_BYTES) -> DataFrame:
    """``chunk`` for files strictly over ``limit`` bytes, else ``whole``."""
    return accepted.select("path", "size_bytes", paths.route(F.col("size_bytes"), limit).alias("route"))


def sent_paths(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("status") == SENT).select("path")


def pending_uploads(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accepted files whose exact path has no SENT ledger row."""
    return accepted.join(sent_paths(ledger), "path", "left_anti")


def last_landed_number(landed: DataFrame) -> int:
    """Largest n among ``datas/data_<n>.csv`` names (0 when there are none)."""
    top = landed.select(F.max(paths.landed_number(F.col("landed_name")))).first()[0]
    return int(top or 0)


def sequence_files(pending: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed names for pending paths, numbered after the last landed one in code-point order."""
    start = last_landed_number(landed)
    keyed = pending.withColumn("_key", F.col("path").cast("binary"))
    numbered = global_row_number(keyed, ["_key"], "_rank")
    n = (F.lit(start) + F.col("_rank")).cast("bigint")
    return numbered.select("path", n.alias("n"), paths.landed_name(n).alias("landed_name"), "size_bytes")


def file_counts(landed: DataFrame, pending: DataFrame, uploads: DataFrame) -> DataFrame:
    """Counts of landed objects, pending objects and pending uploads, in one row."""
    tagged = (
        landed.select(F.lit(0).alias("_kind"))
        .unionByName(pending.select(F.lit(1).alias("_kind")))
        .unionByName(uploads.select(F.lit(2).alias("_kind")))
    )
    return tagged.agg(
        F.count_if(F.col("_kind") == 0).alias("landed_count"),
        F.count_if(F.col("_kind") == 1).alias("pending_count"),
        F.count_if(F.col("_kind") == 2).alias("upload_count"),
    )


def changed_source_files(listings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Paths listed with more than one (size, modification time): rewritten in place."""
    versions = (
        listings.groupBy("path")
        .agg(
            F.count_distinct(F.col("size_bytes"), F.col("modified_at")).alias("versions"),
            F.min("modified_at").alias("first_modified_at"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .filter(F.col("versions") > 1)
    )
    sent = sent_paths(ledger).distinct().withColumn("sent", F.lit(True))
    return versions.join(sent, "path", "left").select(
        "path", "versions", "first_modified_at", "last_modified_at",
        F.coalesce(F.col("sent"), F.lit(False)).alias("sent"),
    )


def landing_lag(objects: DataFrame, listings: DataFrame) -> DataFrame:
    """Whole seconds, rounded down, from a source's first listing to each landing; NULL when never listed."""
    first = listings.groupBy(F.col("path").alias("source_path")).agg(F.min("listed_at").alias("first_listed_at"))
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros("first_listed_at")) / F.lit(1_000_000))
    return objects.join(first, "source_path", "left").select(
        "landed_name", "source_path", "first_listed_at", "landed_at", lag.cast("bigint").alias("lag_seconds")
    )


def content_fingerprints(records: DataFrame) -> DataFrame:
    """Per object: record count and two order-aware 64-bit content hashes."""
    h1 = F.xxhash64(F.col("record_no"), F.col("record"))
    h2 = F.hash(F.col("record"), F.col("record_no")).cast("bigint")
    return records.groupBy("landed_name").agg(
        F.count(F.lit(1)).alias("_records"),
        F.bit_xor(h1).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
    )


def duplicate_landings(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Groups of two or more objects of one source with identical records in order.

    Objects are grouped by source and content fingerprint; each member is
    then compared record by record with its group's first member, so equal
    fingerprints of different contents cannot form a group. No pairs are
    formed beyond one comparison per member.
    """
    prints = content_fingerprints(records)
    keyed = (
        objects.filter(F.col("source_path").isNotNull())
        .select("landed_name", "source_path")
        .join(prints, "landed_name", "left")
        .fillna({"_records": 0, "_h1": 0})
        .withColumn("_h2", F.coalesce(F.col("_h2"), F.lit(0).cast("decimal(38,0)")))
    )
    group = ["source_path", "_records", "_h1", "_h2"]
    reps = keyed.groupBy(*group).agg(F.min("landed_name").alias("_rep"), F.count(F.lit(1)).alias("_size"))
    members = keyed.join(reps.filter(F.col("_size") > 1), group)
    # Compare every non-representative member with its representative, record by record.
    others = members.filter(F.col("landed_name") != F.col("_rep")).select("landed_name", "_rep")
    mine = records.join(others, "landed_name").select("landed_name", "_rep", "record_no", "record")
    first = others.select(F.col("_rep").alias("landed_name")).distinct()
    theirs = records.join(first, "landed_name", "left_semi").select(
        F.col("landed_name").alias("_rep"), "record_no", F.col("record").alias("_rep_record")
    )
    compared = mine.join(theirs, ["_rep", "record_no"], "left")
    differing = compared.filter(
        F.col("_rep_record").isNull() | (F.col("_rep_record") != F.col("record"))
    ).select("landed_name").distinct()
    confirmed = members.join(differing, "landed_name", "left_anti")
    grouped = confirmed.groupBy("source_path", "_rep").agg(
        F.sort_array(F.collect_list("landed_name")).alias("landed_names"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.filter(F.col("copies") > 1).select("source_path", "landed_names", "copies")
