"""Exact duplicates between an incoming batch and what was taken in before.

Each snapshot of earlier documents is immutable and holds, by digest, its
groups of equal texts, with one binary fuse filter per shard of digests. A new
batch is grouped by itself; its digests then go through the filters, and only
those that may be known are joined with the snapshot's groups. Texts whose
digests meet are compared byte by byte before they count as equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm import fuse_filter
from txnflow.llm.tables import rows_of, stored

SHARDS = 64
GROUP = "text_sha256 string, check long, keep_id long, group_size long"


@dataclass
class Snapshot:
    """Groups of equal texts of earlier documents, and the filters over their digests."""

    groups: DataFrame
    filters: DataFrame


def with_digest(documents: DataFrame) -> DataFrame:
    """doc_id with the digest of its text; a null text counts as an empty one.

    ``check`` is a second, unrelated hash, which goes wherever the digest does.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(F.col("doc_id"), F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("check"))


def grouped(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256", "check").agg(
        F.max("doc_id").cast("long").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )


def shard(shards: int):
    return F.pmod(F.xxhash64("text_sha256"), F.lit(shards)).cast("int").alias("shard")


def key_of(digests: pd.Series) -> np.ndarray:
    """The first 64 bits of hexadecimal digests."""
    return np.fromiter((int(d[:16], 16) for d in digests), np.uint64, len(digests))


def snapshot(groups: DataFrame, shards: int = SHARDS) -> Snapshot:
    """Build the filters of a set of groups; one shard's digests are in memory at a time.

    Choose ``shards`` so that a shard has some 100,000 to 10,000,000 digests.
    """

    def build(digests: pd.DataFrame) -> pd.DataFrame:
        keys = key_of(digests["text_sha256"])
        return pd.DataFrame({"shard": digests["shard"].iloc[:1], "filter": [fuse_filter.build(keys)]})

    filters = groups.select(shard(shards), "text_sha256").groupBy("shard").applyInPandas(build, "shard int, filter binary")
    return Snapshot(groups, filters)


def maybe_known(groups: DataFrame, earlier: Snapshot, shards: int = SHARDS) -> DataFrame:
    """Those groups of a new batch whose digests pass the snapshot's filters."""

    def screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        keep = np.zeros(len(rows), bool)
        for stored_filter in filters["filter"]:
            keep |= fuse_filter.maybe_contains(stored_filter, key_of(rows["text_sha256"]))
        return rows.loc[keep, ["text_sha256", "check", "keep_id", "group_size"]]

    sharded = groups.withColumn("shard", shard(shards)).groupBy("shard")
    return sharded.cogroup(earlier.filters.groupBy("shard")).applyInPandas(screen, GROUP)


def same_bytes(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """Of the given digests, those under which all texts are equal byte by byte.

    Equal texts are merged before the shuffle, so a group of any size sends at
    most one text from each task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    candidates = documents.select(F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("check"), text.alias("bytes"))
    texts = rows_of(candidates, digests.select("text_sha256", "check")).distinct()
    return texts.groupBy("text_sha256", "check").agg(F.count(F.lit(1)).alias("texts")).where("texts = 1").drop("texts")


def merged(earlier: Snapshot, batch: DataFrame, documents: DataFrame) -> DataFrame:
    """Groups with at least two members over the snapshot and the new batch together."""
    known = maybe_known(batch, earlier).select("text_sha256", "check", F.col("keep_id").alias("new_id"), F.col("group_size").alias("new_size"))
    met = known.join(earlier.groups, ["text_sha256", "check"]).select(
        "text_sha256", "check", F.greatest("keep_id", "new_id").alias("keep_id"), (F.col("group_size") + F.col("new_size")).alias("group_size")
    )
    apart = earlier.groups.unionByName(batch).where("group_size > 1").join(met, ["text_sha256", "check"], "left_anti")
    found = stored(met.unionByName(apart), "equal-texts")
    return found.join(same_bytes(documents, found), ["text_sha256", "check"], "left_semi")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group the equal texts of a whole table; the row with the largest doc_id stays.

    Half of the rows, by a hash of their ids, are taken as an earlier snapshot
    and the other half as the batch that comes in. Returns one row for each
    input row: doc_id, keep_id, group_size, kept, text_sha256. Null texts equal
    empty ones. If a doc_id is repeated with the same text, all its rows say
    ``kept``; a null doc_id never stays beside a row that has one.
    """
    digests = stored(with_digest(documents), "digests")
    old = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    earlier = snapshot(stored(grouped(digests.where(old)), "snapshot"))
    groups = merged(earlier, grouped(digests.where(~old)), documents)
    return digests.join(groups, ["text_sha256", "check"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").cast("long").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )
