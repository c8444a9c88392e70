"""Fill-in-the-middle examples: a document's prefix, suffix and middle in another order.

Cuts fall between tokens (a word with the white space before it), so tokens have
to be counted before a cut can be placed. Texts are divided into chunks where a
rolling hash of the last bytes says so, which puts the same chunks into documents
that share passages. A chunk's summary, how many words end in it and whether its
edges are white space, is kept by content and looked up when the chunk comes again.
Summaries of neighbouring chunks combine into counts for the whole text; only the
chunk in which a cut falls is searched.
"""

from __future__ import annotations

import hashlib
import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.shingles import WHITE

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
# Percent of documents that are rearranged, and of those the percent with the suffix first.
RATE = 50
SUFFIX_FIRST = 80

GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
WINDOW_DOUBLINGS = 4
# A chunk ends where these bits of the hash are zero, every 1024 bytes on average.
BOUNDARY = np.uint32(0x3FF << 22)
CACHED_BYTES = 64_000_000
WORD_END = re.compile(rb"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")

FORMS = "n long, form string, prefix_chars long, middle_chars long, output string"


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``: they depend on the 16 bytes before them only, so shared passages have them in common."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for doubling in range(WINDOW_DOUBLINGS):
        width = 1 << doubling
        rolling[width:] += rolling[:-width] << np.uint32(width)
    hit = (rolling & BOUNDARY) == 0
    # A run of equal bytes has equal hashes; it ends one chunk, not one at each byte.
    hit[1:] &= ~hit[:-1]
    ends = (np.flatnonzero(hit) + 1).tolist()
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


class ChunkCounts(dict):
    """Word ends inside a chunk, and whether its first and last bytes are white space, by the chunk's bytes."""

    held = 0

    def __missing__(self, chunk: bytes) -> tuple[int, bool, bool]:
        self.held += len(chunk)
        if self.held > CACHED_BYTES:
            self.clear()
            self.held = len(chunk)
        found = self[chunk] = len(WORD_END.findall(chunk)), bool(WHITE[chunk[0]]), bool(WHITE[chunk[-1]])
        return found


class Tokens:
    """Tokens of a text, counted from its chunks: words with the white space before them, and white space at the end."""

    def __init__(self, data: bytes, counts: ChunkCounts):
        self.data, self.starts, self.ended, self.at_start = data, [], [], []
        at, ended, in_word = 0, 0, False
        for end in chunk_ends(data) if data else []:
            inside, white_first, white_last = counts[data[at:end]]
            # A word that fills the end of the chunk before ends here if this one begins with white space.
            edge = in_word and white_first
            ended += inside + edge
            self.starts.append(at)
            self.ended.append(ended)
            self.at_start.append(edge)
            at, in_word = end, not white_last
        # The end of the text ends a token, be it a word or white space.
        self.count = ended + bool(data)

    def end_of(self, token: int) -> int:
        """The byte at which the first ``token`` tokens end."""
        if token in (0, self.count):
            return len(self.data) if token else 0
        k = bisect_left(self.ended, token)
        within = token - (self.ended[k - 1] if k else 0) - self.at_start[k]
        if not within:
            return self.starts[k]
        stop = self.starts[k + 1] if k + 1 < len(self.starts) else len(self.data)
        return next(islice(WORD_END.finditer(self.data[self.starts[k] : stop]), within - 1, None)).end() + self.starts[k]


def draws(seed: int, doc_id: str | None) -> tuple[int, int, int, int]:
    """Four numbers for a document that are the same in every run."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).digest()[:16])


def rearranged(text: str | None, doc_id: str | None, counts: ChunkCounts, seed: int, rate: int, suffix_first: int) -> tuple:
    """n, form, prefix_chars, middle_chars and output of one document."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    tokens = Tokens(data, counts)
    first, second, form, order = draws(seed, doc_id)
    if not text or form % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return tokens.count, "plain", None, None, text
    a, b = sorted((first % (tokens.count + 1), second % (tokens.count + 1)))
    a, b = tokens.end_of(a), tokens.end_of(b)
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (data[:a], data[a:b], data[b:]))
    if order % 100 < suffix_first:
        return tokens.count, "spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return tokens.count, "psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(documents: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rearrange ``rate`` percent of the documents: doc_id, n, form, prefix_chars, middle_chars and output.

    ``n`` counts the text's tokens. ``form`` is ``psm`` or ``spm`` by the order of
    the parts in ``output``, or ``plain`` for texts that stay as they are: those not
    drawn, empty or null ones, and those that hold a mark already. Draws depend on
    the seed and the doc_id alone, so repeated rows come out alike; rows without a
    doc_id all share one draw. Other columns are ignored; an empty table gives an
    empty result.
    """

    @F.pandas_udf(FORMS)
    def transform(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        counts = ChunkCounts()
        for texts, ids in batches:
            rows = [rearranged(t, i, counts, seed, rate, suffix_first) for t, i in zip(texts, ids, strict=True)]
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield out.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    made = documents.select("doc_id", transform("text", F.col("doc_id").cast("string")).alias("made"))
    return made.select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The document's text, from its rearranged form."""
    middle = F.substring_index(output, MIDDLE, -1)
    parts = F.substring_index(output, MIDDLE, 1)

    def between(start: str, end: str | None) -> Column:
        rest = F.substring_index(parts, start, -1)
        return F.substring_index(rest, end, 1) if end else rest

    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, None)))
        .when(form == "spm", F.concat(between(PREFIX, None), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def audited(examples: DataFrame) -> DataFrame:
    """Examples with a digest of the output and one of the text restored from it, in place of the output."""
    text = restored(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"),
    )
