"""Reports over a folder of tables: one function (spark, folder) for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import exact_dedup, filter_audit, infill, jaccard, language_model, licences, mixing, neighbours, packing, repeated_text
from txnflow.llm import token_files as tokens
from txnflow.llm import main_text as web
from txnflow.llm import toxicity as toxic
from txnflow.llm.tables import read


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents, and which row of each stays."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    return toxic.toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mixed_sizes(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    return packing.packed(read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their distinct four-word shingles."""
    return jaccard.similar_documents(read(spark, folder, "documents"), words=4, similarity=(85, 100))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return web.main_text(read(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts in all documents, with their coverage and spans."""
    return licences.licence_matches(read(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a bigram model of nine tenths of them."""
    return language_model.scored_documents(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur again."""
    return repeated_text.without_repeats(read(spark, folder, "documents"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by digests of the example and of the text restored from it."""
    return infill.audited(infill.fill_in_middle(read(spark, folder, "documents")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in binary token files, as read back from them."""
    return tokens.token_files(read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source at every step of every order."""
    outcomes = filter_audit.filter_outcomes(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return filter_audit.filter_interactions(outcomes)
