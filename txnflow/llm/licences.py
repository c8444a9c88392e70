"""Licence texts found in documents, by winnowed fingerprints and local alignment.

Of each template's word triples, winnowing keeps one in every few that follow
one another. The kept ones form an inverted index from triple to place in the
template. A document's triples are looked up in it. The template is aligned with
the document in a band that moves along the hits, so changed, missing and added
words are allowed, and memory follows the length of the template.
Marks without a letter or digit, such as those of commented lines, are no words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from txnflow.llm.licence_texts import LICENCES

GRAM = 3
# Winnowing keeps the smallest hash of so many triples in a row.
WINDOW = 3
# A matching word adds MATCHED to an alignment's score; an added, missing or changed one takes 1 off.
MATCHED = 2
COVERAGE = 0.8
# Words by which the band is wider than its chain of common triples, on either side.
SLACK = 24
OUTSIDE = -(1 << 30)
CACHED_WORDS = 400_000
EDGES = " \t\r\n.,;:!?()[]{}<>\"'*#/|-=_"
MATCH = "doc_id long, licence string, coverage double, matched_words int, start long, end long, spans array<struct<start: long, end: long>>"


class WordNumbers(dict):
    """The number of each word that templates use, by its form in the text; 0 for any other word, -1 for mere marks."""

    def __init__(self, known: dict[str, int]):
        self.known = known

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = self.known.get(word.strip(EDGES).lower(), 0 if any(map(str.isalnum, word)) else -1)
        return found


class TemplateIndex:
    """Winnowed triples of all templates, with the places where they stand."""

    def __init__(self, templates: dict[str, str] = LICENCES):
        self.names = list(templates)
        known: dict[str, int] = {}
        split = [[w.strip(EDGES).lower() for w in t.split()] for t in templates.values()]
        self.words = [np.array([known.setdefault(w, len(known) + 1) for w in t if w]) for t in split]
        self.known = known
        self.places: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(self.words):
            keys = self.triples(words)
            mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            kept = {i + int(mixed[i : i + WINDOW].argmin()) for i in range(max(1, len(keys) - WINDOW + 1))} if len(keys) else set()
            for at in kept:
                self.places.setdefault(int(keys[at]), []).append((number, at))
        self.keys = np.array(sorted(self.places), np.int64)
        kept = sorted((template, key, at) for key, places in self.places.items() for template, at in places)
        self.kept = [np.array([k[1:] for k in kept if k[0] == t], np.int64).reshape(-1, 2) for t in range(len(self.names))]

    def triples(self, words: np.ndarray) -> np.ndarray:
        base = len(self.known) + 1
        n = max(0, len(words) - GRAM + 1)
        return sum((words[k : k + n].astype(np.int64) * base ** (GRAM - 1 - k) for k in range(GRAM)), np.zeros(n, np.int64))

    def common(self, template: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the template and in ``words`` of the kept triples that both have, in the order of ``words``."""
        keys, places = self.kept[template].T
        found = self.triples(words)
        first, stop = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
        times = stop - first
        text_at = np.repeat(np.arange(len(found)), times)
        nth = np.arange(len(text_at)) - np.repeat(np.cumsum(times) - times, times)
        return places[np.repeat(first, times) + nth], text_at

    def stretches(self, words: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """For each template, the stretches of the document that hold all its alignments through a common triple."""
        keys = self.triples(words)
        hits: dict[int, list[int]] = {}
        for at in np.flatnonzero(np.isin(keys, self.keys)).tolist():
            for template in {t for t, _ in self.places[int(keys[at])]}:
                hits.setdefault(template, []).append(at)
        found = {}
        for template, places in hits.items():
            size = len(self.words[template])
            # Matching instead of missing, a word pays for MATCHED + 1 added ones.
            reach, firsts = (MATCHED + 2) * size, []
            for at in places:
                if not firsts or at >= firsts[-1] + size:
                    firsts.append(at)
            found[template] = [(max(0, at - reach), min(len(words), at + size + reach)) for at in firsts]
        return found


def chain(template_at: np.ndarray, text_at: np.ndarray, size: int) -> list[int]:
    """Of the common triples, given by their places, the run in order that promises the best alignment.

    Kept triples of unchanged text start less than GRAM + WINDOW words apart, so only so many words count as matched between two.
    """
    if not len(text_at):
        return []
    best, before = np.zeros(len(text_at), np.int64), np.full(len(text_at), -1)
    for k in range(len(text_at)):
        best[k] = MATCHED * GRAM - template_at[k]
        ahead, apart = template_at[k] - template_at[:k], text_at[k] - text_at[:k]
        matched = np.minimum(np.minimum(ahead, apart), GRAM + WINDOW - 1)
        gain = np.where(matched > 0, best[:k] + (MATCHED + 1) * matched - np.maximum(ahead, apart), best[k])
        if k and gain.max() > best[k]:
            before[k] = gain.argmax()
            best[k] = gain.max()
    at, out = int((best - (size - template_at)).argmax()), []
    while at >= 0:
        out.append(at)
        at = int(before[at])
    return out[::-1]


def band(template_at: np.ndarray, text_at: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each number of template words, the least and greatest number of text words that an alignment may have passed.

    The band moves along a chain of common triples. Between two of them it holds
    all of the text there; before the first and after the last one, all that words can pay for.
    """
    rows = np.arange(size + 1)
    # At a triple itself, the text before it is still open, and so is the text after it.
    last, following = np.searchsorted(template_at, rows, side="left") - 1, np.searchsorted(template_at, rows, side="right")
    low = np.where(last >= 0, text_at[last], text_at[0] - (MATCHED + 2) * template_at[0])
    high = np.where(following < len(template_at), text_at[np.minimum(following, len(template_at) - 1)], text_at[-1] + (MATCHED + 2) * (size - template_at[-1]))
    return np.clip(low - SLACK, 0, length), np.clip(high + SLACK, 0, length)


def aligned(template: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[int, list[int]]:
    """The best alignment of the whole template within a band: its score, and the places in ``words`` that match."""
    scores = [np.zeros(high[0] - low[0] + 1, np.int32)]
    for i, word in enumerate(template):
        start, end, above = low[i + 1], high[i + 1], low[i]
        # The row above, from one word before this row's band; there is nothing outside of its own band.
        row = np.full(end - start + 2, OUTSIDE, np.int32)
        first, stop = max(start - 1, above), min(end, high[i]) + 1
        row[first - start + 1 : stop - start + 1] = scores[i][first - above : stop - above]
        equal = np.full(end - start + 1, -1, np.int32)
        begin = max(start, 1)
        equal[begin - start :][words[begin - 1 : end] == word] = MATCHED
        steps = np.arange(end - start + 1, dtype=np.int32)
        # A word that only the text has costs 1 for each step to the right.
        scores.append(np.maximum.accumulate(np.maximum(row[1:] - 1, row[:-1] + equal) + steps) - steps)

    def score(i: int, j: int) -> int:
        return int(scores[i][j - low[i]]) if low[i] <= j <= high[i] else OUTSIDE

    out, i, j = [], len(template), int(low[-1] + scores[-1].argmax())
    total = score(i, j)
    while i and j:
        equal = words[j - 1] == template[i - 1]
        if score(i, j) == score(i - 1, j - 1) + (MATCHED if equal else -1):
            i, j = i - 1, j - 1
            if equal:
                out.append(j)
        elif score(i, j) == score(i - 1, j) - 1:
            i -= 1
        else:
            j -= 1
    return total, out[::-1]


def alignments(index: TemplateIndex, number: int, words: np.ndarray, start: int, end: int, least: float) -> Iterator[list[int]]:
    """Alignments with at least ``least`` matches between ``start`` and ``end``: the best one, then those beside it."""
    template = index.words[number]
    open_stretches = [(start, end)]
    while open_stretches:
        start, end = open_stretches.pop()
        # No alignment matches more words than the stretch has of the template.
        if end - start < least or np.isin(template, words[start:end]).sum() < least:
            continue
        template_at, text_at = index.common(number, words[start:end])
        links = chain(template_at, text_at, len(template))
        if not links:
            continue
        low, high = band(template_at[links], text_at[links], len(template), end - start)
        at = [start + i for i in aligned(template, words[start:end], low, high)[1]]
        if len(at) >= least:
            yield at
        if at:
            open_stretches += [(start, at[0]), (at[-1] + 1, end)]


def matches(text: str | None, index: TemplateIndex, numbers: WordNumbers, coverage: float = COVERAGE) -> list[tuple]:
    """Licence, coverage, matched words, start, end and matched spans (in characters) of each licence text in ``text``."""
    raw = (text or "").split()
    words = np.fromiter(map(numbers.__getitem__, raw), np.int64, len(raw))
    kept = np.flatnonzero(words >= 0)
    words, found = words[kept], []
    for template, stretches in index.stretches(words).items():
        size = len(index.words[template])
        for start, end in stretches:
            for at in alignments(index, template, words, start, end, coverage * size):
                found.append((len(at), len(at) / size, template, at))
    if not found:
        return []
    spans_of_raw = [m.span() for m in re.finditer(r"\S+", text)]
    places, out, taken = [spans_of_raw[i] for i in kept], [], np.zeros(len(kept), bool)
    for n, share, template, at in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        if not taken[at[0] : at[-1] + 1].any():
            taken[at[0] : at[-1] + 1] = True
            runs = np.split(np.array(at), np.flatnonzero(np.diff(at) > 1) + 1)
            spans = [{"start": places[r[0]][0], "end": places[r[-1]][1]} for r in runs]
            out.append((index.names[template], share, n, spans[0]["start"], spans[-1]["end"], spans))
    return sorted(out, key=lambda m: m[3])


def licence_matches(documents: DataFrame, templates: dict[str, str] = LICENCES, coverage: float = COVERAGE) -> DataFrame:
    """Every licence text in every document, with the share of its template that matches and where.

    One row for each match; of overlapping matches the one with most words
    counts. Documents without a match, null and empty texts have no row. Each
    of several repeated rows has its own matches.
    """
    index = TemplateIndex(templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = WordNumbers(index.known)
        for rows in batches:
            found = [(i, *m) for i, text in zip(rows["doc_id"].tolist(), rows["text"].tolist(), strict=True) for m in matches(text, index, numbers, coverage)]
            yield pd.DataFrame(found, columns=["doc_id", "licence", "coverage", "matched_words", "start", "end", "spans"])

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInPandas(scan, MATCH)
