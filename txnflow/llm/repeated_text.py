"""Removal of long passages that occur more than once, from sorted suffixes of all texts.

A passage counts as repeated if LENGTH bytes of it also start somewhere else.
Sorting the suffix at every byte would take many times the size of the corpus,
so suffixes are sampled by content: of the GRAM-byte strings within any LENGTH
bytes, the one with the smallest hash starts a suffix. Equal passages thus pick
equal places. One sampled suffix serves a run of neighbouring passages, its cell.

Sampled splitters deal the suffixes to buckets by their leading bytes, so equal
ones always meet. Each bucket is sorted by the leading bytes, then by what
follows, then by the whole cell. A cell that occurs again is repeated as a whole.
Only where different cells share a suffix are the passages inside them compared
one by one. They travel as hashes, dealt out by the hash itself and once for each
block, so a string that stands in very many texts is no task's burden.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.shingles import inverse_powers, mix, powers
from txnflow.llm.tables import shuffle_parts, stored

LENGTH = 200
GRAM = 32
BLOCK_BYTES = 4_000_000
SAMPLED = 64
# What a bucket says about a cell.
REPEATED, SHARED, FIRST = 1, 2, 4
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def blocks_of(documents: DataFrame) -> DataFrame:
    """Texts as bytes in compressed blocks, with a sample of each block's leading bytes for the splitters."""

    def block(rows: list[tuple[int | None, bytes]]) -> tuple:
        text = b"".join(r[1] for r in rows)
        lengths = np.array([len(r[1]) for r in rows], np.int64)
        leads = Suffixes(text, lengths).leads
        chosen = np.random.default_rng(len(text)).choice(leads, min(SAMPLED, len(leads)), replace=False) if len(leads) else leads
        ids = [r[0] for r in rows]
        return uuid.uuid4().hex, ids, lengths.tobytes(), zstandard.compress(text, 3), (chosen >> np.uint64(1)).astype(np.int64).tolist()

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].astype("Int64"), rows["text"], strict=True):
                held.append((None if doc_id is pd.NA else int(doc_id), (text or "").encode("utf-8", "surrogatepass")))
                size += len(held[-1][1])
                if size >= BLOCK_BYTES:
                    yield pd.DataFrame([block(held)], columns=["block", "ids", "lengths", "text", "leads"])
                    held, size = [], 0
        if held:
            yield pd.DataFrame([block(held)], columns=["block", "ids", "lengths", "text", "leads"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(gather, "block string, ids array<long>, lengths binary, text binary, leads array<long>")


def running_sums(text: np.ndarray) -> np.ndarray:
    """Running sums of byte times power; their differences hash any stretch of the text."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(len(text)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * inverse_powers(len(sums))[starts] + (ends - starts).astype(np.uint64))


class Suffixes:
    """The sampled suffixes of a block of texts and their cells: ``first`` to ``last`` are the passages of each."""

    def __init__(self, text: bytes, lengths: np.ndarray):
        self.text = np.frombuffer(text, np.uint8)
        none = np.zeros(0, np.int64)
        self.first = self.last = self.anchor = none
        self.leads = self.grams = self.cells = self.sums = none.astype(np.uint64)
        if len(self.text) < LENGTH:
            return
        sums = self.sums = running_sums(self.text)
        n = len(self.text) - GRAM + 1
        hashes = mix((sums[GRAM:] - sums[:n]) * inverse_powers(n))
        # The position in the lowest bits makes the leftmost of equal hashes the smallest.
        least = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(n, dtype=np.uint64)
        width, span = 1, LENGTH - GRAM + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ends = np.cumsum(lengths)
        inside = np.zeros(len(anchors) + 1, np.int8)
        whole = lengths >= LENGTH
        np.add.at(inside, (ends - lengths)[whole], 1)
        np.add.at(inside, (ends - LENGTH + 1)[whole], -1)
        valid = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int64) > 0)
        if not len(valid):
            return
        new = np.concatenate(([True], (anchors[valid][1:] != anchors[valid][:-1]) | (np.diff(valid) > 1)))
        self.first = valid[new]
        self.last = valid[np.append(np.flatnonzero(new)[1:], len(valid)) - 1]
        self.anchor = anchors[self.first]
        self.grams = hashes[self.anchor]
        self.cells = mix(stretch_hashes(sums, self.first, self.last + LENGTH) + (self.anchor - self.first).astype(np.uint64))
        lead = np.zeros(len(self.anchor), np.uint64)
        for k in range(8):
            lead = lead << np.uint64(8) | self.text[self.anchor + k]
        self.leads = lead

    def buckets(self, splitters: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The numbers of the suffixes in each bucket."""
        bucket = np.searchsorted(splitters, (self.leads >> np.uint64(1)).astype(np.int64), side="right")
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(len(splitters) + 2))
        return [(b, order[x:y]) for b, (x, y) in enumerate(zip(bounds, bounds[1:], strict=False)) if y > x]


def suffixes_of(row) -> Suffixes:
    return Suffixes(zstandard.decompress(row["text"]), np.frombuffer(row["lengths"], np.int64))


def cell_answers(blocks: DataFrame, splitters: np.ndarray) -> DataFrame:
    """For each block and bucket, whether each cell occurs again and whether other cells share its suffix."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, row in rows.iterrows():
                found = suffixes_of(row)
                sent = [(b, row["block"], found.leads[at].tobytes(), found.grams[at].tobytes(), found.cells[at].tobytes()) for b, at in found.buckets(splitters)]
                yield pd.DataFrame(sent, columns=["bucket", "block", "leads", "grams", "cells"])

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        lead, gram, cell = (np.frombuffer(b"".join(rows[c]), np.uint64) for c in ("leads", "grams", "cells"))
        order = np.lexsort((cell, gram, lead))
        new_gram = np.concatenate(([True], (gram[order][1:] != gram[order][:-1]) | (lead[order][1:] != lead[order][:-1])))
        new_cell = new_gram | np.concatenate(([True], cell[order][1:] != cell[order][:-1]))
        cell_number, gram_number = np.cumsum(new_cell) - 1, np.cumsum(new_gram) - 1
        copies, shared = np.bincount(cell_number)[cell_number] > 1, np.bincount(gram_number, new_cell)[gram_number] > 1
        answer = np.zeros(len(order), np.uint8)
        answer[order] = REPEATED * copies + SHARED * shared + FIRST * new_cell
        bounds = np.cumsum([0, *(len(c) // 8 for c in rows["cells"])])
        flags = [answer[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "flags": flags})

    sent = blocks.select("block", "lengths", "text").mapInPandas(send, "bucket int, block string, leads binary, grams binary, cells binary")
    return sent.groupBy("bucket").applyInPandas(sort, "block string, bucket int, flags binary")


def flags_of(found: Suffixes, answers: pd.DataFrame, splitters: np.ndarray) -> np.ndarray:
    flags, given = np.zeros(len(found.first), np.uint8), dict(zip(answers["bucket"], answers["flags"], strict=True))
    for bucket, at in found.buckets(splitters):
        flags[at] = np.frombuffer(given[bucket], np.uint8)
    return flags


class Passages:
    """The passages of cells that share their suffix with others, and their distinct hashes in ascending order.

    Of a cell that occurs more than once, the first copy is compared for all and
    needs no answer itself.
    """

    def __init__(self, found: Suffixes, flags: np.ndarray):
        at = np.flatnonzero((flags & SHARED > 0) & (flags & FIRST > 0))
        sizes = found.last[at] - found.first[at] + 1
        self.starts = np.repeat(found.first[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        self.asks = np.repeat(flags[at] & REPEATED == 0, sizes)
        hashes = stretch_hashes(found.sums, self.starts, self.starts + LENGTH) if len(at) else np.zeros(0, np.uint64)
        self.hashes, self.number, self.times = np.unique(hashes, return_inverse=True, return_counts=True)

    def buckets(self, parts: int) -> list[tuple[int, slice]]:
        """The hashes of each bucket; buckets are ranges of hashes."""
        bucket = ((self.hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        bounds = np.searchsorted(bucket, np.arange(parts + 1))
        return [(b, slice(x, y)) for b, (x, y) in enumerate(zip(bounds, bounds[1:], strict=False)) if y > x]


def passage_hashes(blocks: DataFrame, answers: DataFrame, splitters: np.ndarray, parts: int) -> DataFrame:
    """For each block and bucket, the distinct hashes of passages to compare, and which the block has more than once."""

    def send(rows: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = suffixes_of(rows.iloc[0])
        passages = Passages(found, flags_of(found, given, splitters))
        sent = [(b, rows["block"].iloc[0], passages.hashes[at].tobytes(), (passages.times[at] > 1).tobytes()) for b, at in passages.buckets(parts)]
        return pd.DataFrame(sent, columns=["bucket", "block", "hashes", "several"])

    texts = blocks.select("block", "lengths", "text").groupBy("block")
    return texts.cogroup(answers.groupBy("block")).applyInPandas(send, "bucket int, block string, hashes binary, several binary")


def passage_answers(sent: DataFrame) -> DataFrame:
    """Which of the hashes that blocks have sent occur again, there or in another block."""

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.frombuffer(b"".join(rows["several"]), bool).copy()
        again[order] |= np.concatenate(([False], same)) | np.concatenate((same, [False]))
        bounds = np.cumsum([0, *(len(h) // 8 for h in rows["hashes"])])
        bits = [np.packbits(again[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "again": bits})

    return sent.groupBy("bucket").applyInPandas(sort, "block string, bucket int, again binary")


def without_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each text without its repeated passages.

    Every byte covered by LENGTH bytes that also start anywhere else, in the same
    text or another, is removed; all copies go. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept_sha256 (of the remaining
    bytes). Null texts are empty. Repeated rows are copies of each other; an
    empty table gives an empty result.
    """
    parts = shuffle_parts(documents.sparkSession)
    blocks = stored(blocks_of(documents), "text-blocks")
    cuts = [(i + 1) / parts for i in range(parts - 1)] or [0.5]
    sampled = blocks.select(F.explode("leads").alias("lead")).agg(F.percentile_approx("lead", cuts, 10 * parts + 1000)).first()[0]
    splitters = np.unique(np.array(sampled or [], np.int64))
    answers = stored(cell_answers(blocks, splitters), "cell-answers")
    passages = stored(passage_answers(passage_hashes(blocks, answers, splitters, parts)), "passage-answers")

    def remove(rows: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        found, lengths = suffixes_of(row), np.frombuffer(row["lengths"], np.int64)
        flags = flags_of(found, given[given["flags"].notna()], splitters)
        # Repeated passages open where they start and close LENGTH bytes later.
        change = np.zeros(len(found.text) + 1, np.int64)
        whole = flags & REPEATED > 0
        np.add.at(change, found.first[whole], 1)
        np.add.at(change, found.last[whole] + LENGTH, -1)
        passages, answered = Passages(found, flags), given[given["again"].notna()]
        bits, again = dict(zip(answered["bucket"], answered["again"], strict=True)), np.zeros(len(passages.hashes), bool)
        for bucket, at in passages.buckets(parts):
            again[at] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=at.stop - at.start)
        starts = passages.starts[again[passages.number] & passages.asks]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + LENGTH, -1)
        removed = np.cumsum(change[:-1]) > 0
        out, at = [], 0
        for doc_id, size in zip(row["ids"], lengths.tolist(), strict=True):
            gone, text = removed[at : at + size], found.text[at : at + size]
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((doc_id, size, int(gone.sum()), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()))
            at += size
        return pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])

    given = answers.unionByName(passages, allowMissingColumns=True)
    texts = blocks.select("block", "ids", "lengths", "text").groupBy("block")
    return texts.cogroup(given.groupBy("block")).applyInPandas(remove, RESULT)
