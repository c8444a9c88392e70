"""Packing tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length is gathered to plan the sequences; it
has at most one row for each length up to the sequence length. Every piece then
finds its place by its number among the pieces of equal length.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnflow.llm.bin_completion import pack
from txnflow.llm.tables import shuffle_parts, stored, tokenizer_folder

SEQUENCE_TOKENS = 1024
END_ID = 2
CACHED_WORDS = 500_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


# How the vocabulary splits a text into the parts that it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokens(dict):
    """Token ids of a word after a space, as bytes, worked out once for each word.

    Words go through the same vocabulary as merge ranks, which takes a fifth of
    the time for short strings; whole texts go through the tokenizer itself.
    """

    def __init__(self, folder: str):
        self.tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
        with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.encode(" " + word)
        return found

    def encode(self, part: str) -> bytes:
        return array("I", self.words.encode_ordinary(part)).tobytes()

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


# Runs of white space and special tokens reach across words, so such texts are encoded whole.
ACROSS_WORDS = re.compile(r" (?:\s|$)|<\|")


def token_ids(text: str | None, words: WordTokens) -> np.ndarray:
    """Token ids of a whole text with the end id after them.

    The vocabulary's pattern always starts a new token at a single space before
    a word, so the ids of a text are those of its words one after another.
    """
    text = text or ""
    if ACROSS_WORDS.search(text):
        joined = words.encode_whole(text)
    else:
        first, *rest = text.split(" ")
        joined = words.encode(first) + b"".join(map(words.__getitem__, rest))
    return np.append(np.frombuffer(joined, "<u4"), np.array([END_ID], "<u4"))


def pieces(documents: DataFrame, folder: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts and cut those of over ``limit`` ids; only a first piece may be shorter."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokens(folder)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"].tolist(), rows["text"].tolist(), strict=True):
                ids = token_ids(text, words)
                first = len(ids) % limit or limit
                starts = [0, *range(first, len(ids), limit)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    out.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield frame.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECE)


def numbered(rows: DataFrame, parts: int) -> DataFrame:
    """Number the pieces of each length from 0, in ``parts`` parts, so that no length has to be in one task."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sums = rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    return rows.withColumn("within", within).join(sums.select("length", "part", before.alias("before")), ["length", "part"]).withColumn(
        "number", F.col("before") + F.col("within")
    )


def places(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """The plan as rows: length, first number, how many, first sequence, offset."""
    out, sequence, used = [], 0, Counter()
    for filling, times in pack(counts, limit):
        offset = 0
        for length in filling:
            out.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return out


def packed(documents: DataFrame, tokenizer: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``limit`` ids as the search finds.

    Returns one row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A null or empty text has the end id alone. Repeated
    rows are packed as often as they occur; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = stored(pieces(documents, tokenizer_folder(tokenizer), limit), "pieces")
    # At most ``limit`` rows, one for each length.
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    plan = spark.createDataFrame(places(counts, limit), "size long, first long, times long, sequence long, offset long")
    here = (F.col("length") == F.col("size")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("times"))
    return numbered(rows, 4 * shuffle_parts(spark)).join(F.broadcast(plan), here).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"
    )
