"""Preparation of a training corpus, from raw documents to packed sequences.

Each stage takes what the one before it kept, written as Parquet and read again.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import exact_dedup, jaccard, mixing, packing
from txnflow.llm import toxicity as toxic
from txnflow.llm.tables import read, rows_without, stored, unused_name


def numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name; it is written, so every reader sees the same numbers."""
    row = unused_name(docs, "row_number")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), name), row


def one_of_each(docs: DataFrame, row: str, groups: DataFrame, stays: Column) -> DataFrame:
    """Leave one row of each group, the one with the largest ``stays``; ``groups`` has ``row`` and group_id."""
    key = docs.select(F.col(row), stays.alias("stays"))
    members = stored(groups.join(key, row), "group-members")
    left = members.groupBy("group_id").agg(F.max(F.struct("stays", row)).alias("last")).select(F.col("last")[row].alias(row))
    return rows_without(docs, stored(members.select(row).join(left, row, "left_anti"), "dropped-rows")).drop(row)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; labelled rows of ``docs`` train it.

    Null and empty texts, and rows without a doc_id, are scored like all others.
    """
    model = toxic.fit(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxic.score(F.col("text"), model) < toxic.THRESHOLD)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: one with the largest doc_id."""
    docs, row = numbered(docs, "numbered")
    groups = exact_dedup.exact_duplicates(docs.select(F.col(row).alias("doc_id"), "text")).where("group_size > 1")
    return one_of_each(docs, row, groups.select(F.col("doc_id").alias(row), F.col("keep_id").alias("group_id")), F.col("doc_id"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group linked by common five-word shingles: one with the smallest doc_id."""
    docs, row = numbered(docs, "numbered")
    groups = jaccard.similar_documents(docs.select(F.col(row).alias("doc_id"), "text"))
    # Complements are in reverse order, and null comes last as well.
    return one_of_each(docs, row, groups.select(F.col("doc_id").alias(row), F.col("component_id").alias("group_id")), F.bitwise_not(F.col("doc_id").cast("long")))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out rows, so that each source has its target share of words.

    Null and blank texts have no words and may be left out.
    """
    docs, row = numbered(docs, "numbered")
    copies = unused_name(docs, "copies")
    sizes = docs.select(F.col(row).alias("doc_id"), "text", "source")
    take = mixing.document_copies(sizes).where("copies > 0").select(F.col("doc_id").alias(row), F.col("copies").alias(copies))
    repeated = docs.join(take, row).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.drop(row, copies)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024; a null or empty text is an end token alone."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
