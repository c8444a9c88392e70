"""Token ids of a corpus in binary files that give any token of any document at once.

Documents are written in the order of their ids, many to a file. A file has a
header with the id and the end of each document, and then all token ids as
directly addressable codes, so a loader maps the file and reads the tokens that
it wants (:class:`TokenFile`). Spark's own text writer puts each file's bytes down
as they are and adds a line feed, so files are committed as in any other write:
in any store, and once, even if a task runs twice. Their names end in ``.txt``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.direct_codes import DirectCodes, encoded
from txnflow.llm.packing import WordTokens, token_ids
from txnflow.llm.tables import stored, tokenizer_folder
from txnflow.session import new_work_dir

END_ID = 0
# A file is closed once it has this many tokens; a document is never divided.
FILE_TOKENS = 4_000_000
MARK = b"TOKENS01"
# Stands for a missing doc_id, and comes before all others.
NO_ID = -(2**63)


def file_bytes(task: int, file: int, ids: list[int], documents: list[bytes]) -> bytes:
    """One file: mark, task, number in the task, number of documents, their ids and ends, and the codes of all tokens."""
    ends = np.cumsum([len(d) // 4 for d in documents])
    codes = encoded(np.frombuffer(b"".join(documents), "<u4"))
    header = np.array([task, file, len(ids), len(codes)], "<i8").tobytes()
    return b"".join([MARK, header, np.array(ids, "<i8").tobytes(), ends.astype("<i8").tobytes(), codes])


class TokenFile:
    """A written file's documents and tokens, from its bytes or a memory map of them."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MARK:
            raise ValueError("not a token file")
        self.task, self.file, size, codes = (int(n) for n in np.frombuffer(data, "<i8", 4, 8))
        self.doc_ids, self.ends = (np.frombuffer(data, "<i8", size, 40 + 8 * size * k) for k in range(2))
        start = 40 + 16 * size
        self.codes = DirectCodes(memoryview(data)[start : start + codes])

    def document(self, number: int) -> np.ndarray:
        """All token ids of one document."""
        return self.codes.between(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))

    def token(self, number: int, place: int) -> int:
        """One token id of one document."""
        return self.codes[(int(self.ends[number - 1]) if number else 0) + place]


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                      file_tokens: int = FILE_TOKENS) -> None:
    """Tokenise whole texts and write them to ``path`` in ascending order of doc_id, each with ``end_id`` after it.

    A null text counts as empty. Documents without an id come first; repeated
    ids are written as often as they occur. An empty table leaves no documents.
    """
    folder = tokenizer_folder(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, task, file = WordTokens(folder), TaskContext.get().partitionId(), 0
        ids: list[int] = []
        held: list[bytes] = []
        size = 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].tolist(), rows["text"].tolist(), strict=True):
                ids.append(doc_id)
                held.append(token_ids(text, words)[:-1].tobytes() + end)
                size += len(held[-1]) // 4
                if size >= file_tokens:
                    yield pd.DataFrame({"data": [file_bytes(task, file, ids, held)]})
                    ids, held, size, file = [], [], 0, file + 1
        if ids:
            yield pd.DataFrame({"data": [file_bytes(task, file, ids, held)]})

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInPandas(write, "data binary").select(F.col("data").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files of ``path``: doc_id, start, n_tokens and ids_crc32.

    ``start`` is the number of tokens in all documents before it. Each document's
    tokens are read by their place in the file.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for data in rows["content"]:
                held = TokenFile(data)
                sums = [zlib.crc32(held.document(k).astype("<u4").tobytes()) for k in range(len(held.doc_ids))]
                before = np.concatenate(([0], held.ends[:-1])).astype(np.int64)
                yield pd.DataFrame({"task": held.task, "file": held.file, "doc_id": held.doc_ids, "before": before, "n_tokens": held.ends - before, "ids_crc32": sums})

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    found = stored(files.mapInPandas(read, "task long, file long, doc_id long, before long, n_tokens long, ids_crc32 long"), "tokens-read")
    # Offsets of files within a task, and of tasks: as many rows as tasks wrote files, and as there were tasks.
    files = found.groupBy("task", "file").agg(F.sum("n_tokens").alias("tokens"))
    tasks = files.groupBy("task").agg(F.sum("tokens").alias("of_task"))
    tasks = tasks.select("task", (F.sum("of_task").over(Window.orderBy("task")) - F.col("of_task")).alias("task_start"))
    within = F.sum("tokens").over(Window.partitionBy("task").orderBy("file")) - F.col("tokens")
    starts = files.withColumn("file_start", within).join(tasks, "task").select("task", "file", (F.col("task_start") + F.col("file_start")).alias("file_start"))
    return found.join(starts, ["task", "file"]).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files to a new shared folder, and read them back: see :func:`read_token_files`."""
    spark = documents.sparkSession
    path = new_work_dir(spark, "token-files")
    write_token_files(documents, path, tokenizer)
    return read_token_files(spark, path)
