"""Bigram language model by deleted interpolation, learned from and applied to a whole corpus.

The probability of a word mixes its relative frequency after the word before
it, its overall frequency, and an even share for every word. The weights of the
three depend on how often the word before was seen. They are learned by
expectation maximisation on a tenth of the training documents, whose own counts
are deleted from the totals for that purpose.

No table of all words or pairs is ever in one place. Documents are coded once,
in blocks. Each block asks for the counts of the words and pairs that it has;
requests are summed by key all over the cluster, and the answers go back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.shingles import STEP, mix, packed_keys, unpacked_keys, word_hashes
from txnflow.llm.tables import id_remainder, shuffle_parts, stored

# Documents are dealt to this many folds: fold 0 is held out, and the last one learns the weights.
FOLDS = 10
END = np.array([0x5851F42D4C957F2D], np.uint64)
BLOCK_TOKENS = 1_000_000
# Keys are dealt into at least one part for so many blocks, and each part is answered at once.
BLOCKS_PER_PART = 4
BASE_COUNT = 0.1
# The weights are learned from frequencies rounded to this part of a doubling.
ROUNDED = 8
NEVER = -(10**6)
# Stands for a missing doc_id in the coded blocks.
NO_ID = -(2**63)
CODED = "block string, learns boolean, ids binary, folds binary, lengths binary, words binary, tokens binary"
SCORE = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def coded(documents: DataFrame) -> DataFrame:
    """Documents in blocks: each text as numbers into the block's list of word hashes, with an end after it."""

    def block(learns: bool, rows: list[tuple[int, int, np.ndarray]]) -> tuple:
        words, tokens = np.unique(np.concatenate([r[2] for r in rows]), return_inverse=True)
        ids, folds, lengths = (np.array(c, np.int64) for c in ([r[0] for r in rows], [r[1] for r in rows], [len(r[2]) for r in rows]))
        arrays = (ids, folds, lengths, words, tokens.astype(np.uint32))
        return (uuid.uuid4().hex, learns, *(a.tobytes() for a in arrays))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bool, list] = {False: [], True: []}
        sizes = {False: 0, True: 0}
        for rows in batches:
            for doc_id, fold, text in zip(rows["doc_id"].tolist(), rows["fold"].tolist(), rows["text"].tolist(), strict=True):
                learns = fold == FOLDS - 1
                tokens = np.append(word_hashes((text or "").encode("utf-8", "surrogatepass")), END)
                held[learns].append((doc_id, fold, tokens))
                sizes[learns] += len(tokens)
                if sizes[learns] >= BLOCK_TOKENS:
                    yield pd.DataFrame([block(learns, held[learns])], columns=[c.split()[0] for c in CODED.split(", ")])
                    held[learns], sizes[learns] = [], 0
        last = [block(learns, kept) for learns, kept in held.items() if kept]
        if last:
            yield pd.DataFrame(last, columns=[c.split()[0] for c in CODED.split(", ")])

    fold = F.coalesce(id_remainder(F.col("doc_id"), FOLDS), F.lit(0)).alias("fold")
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), fold, "text").mapInPandas(code, CODED)


class Block:
    """A coded block, with its distinct words and pairs in the order in which their counts are asked for."""

    def __init__(self, row, parts: int):
        self.ids, self.folds, self.lengths = (np.frombuffer(row[c], np.int64) for c in ("ids", "folds", "lengths"))
        self.words, self.tokens = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["tokens"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        end = int(np.searchsorted(self.words, END[0]))
        before = np.concatenate(([end], self.tokens[:-1]))
        before[self.starts] = end
        pairs, self.pair_of = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.before, self.after = pairs // len(self.words), pairs % len(self.words)
        keys = (self.words, mix(mix(self.words)[self.before] * STEP + self.words[self.after]))
        trained = np.repeat(self.folds != 0, self.lengths)
        times = (np.bincount(self.tokens, trained, len(self.words)), np.bincount(self.pair_of, trained, len(pairs)))
        self.asked = []
        for kind, (key, n) in enumerate(zip(keys, times, strict=True)):
            part = (key % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            self.asked += [(kind, p, order[a:b], key[order[a:b]], n[order[a:b]].astype(np.int64)) for p, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]

    def answered(self, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the block's words and pairs from the answers to its requests."""
        counts = np.zeros(len(self.words), np.int64), np.zeros(len(self.before), np.int64)
        given = {(k, p): a for k, p, a in zip(answers["kind"], answers["part"], answers[column], strict=True)}
        for kind, part, where, _, _ in self.asked:
            counts[kind][where] = np.frombuffer(given[kind, part], np.int64)
        return counts


def key_parts(blocks: DataFrame) -> int:
    """Into how many parts all keys are dealt: more for more blocks, so that a part fits in a task's memory at any size."""
    return max(shuffle_parts(blocks.sparkSession), -(-blocks.count() // BLOCKS_PER_PART))


def corpus_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """Answers to all blocks' requests: for each block, kind and part the counts in the order asked.

    ``total`` counts all training documents, ``own`` those of the last fold
    (for its own blocks only). Each part says once how many words it knows.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, row in rows.iterrows():
                asked = [(p, row["block"], row["learns"], k, packed_keys(keys) if k else keys.tobytes(), times.tobytes()) for k, p, _, keys, times in Block(row, parts).asked]
                yield pd.DataFrame(asked, columns=["part", "block", "learns", "kind", "keys", "times"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for kind, asked in rows.groupby("kind"):
            keys = [unpacked_keys(k) if kind else np.frombuffer(k, np.uint64) for k in asked["keys"]]
            _, number = np.unique(np.concatenate(keys), return_inverse=True)
            times = np.frombuffer(b"".join(asked["times"]), np.int64)
            learns = np.repeat(asked["learns"].to_numpy(), list(map(len, keys)))
            total, own = np.bincount(number, times).astype(np.int64), np.bincount(number, times * learns).astype(np.int64)
            at, known = 0, int((total > 0).sum()) if kind == 0 else 0
            for block, learning, key in zip(asked["block"], asked["learns"], keys, strict=True):
                here = number[at : at + len(key)]
                out.append((block, learning, kind, rows["part"].iloc[0], total[here].tobytes(), own[here].tobytes() if learning else b"", known))
                at, known = at + len(key), 0
        return pd.DataFrame(out, columns=["block", "learns", "kind", "part", "total", "own", "known"])

    requests = blocks.mapInPandas(ask, "part int, block string, learns boolean, kind int, keys binary, times binary")
    return requests.groupBy("part").applyInPandas(answer, "block string, learns boolean, kind int, part int, total binary, own binary, known long")


def context_bucket(count: np.ndarray) -> np.ndarray:
    """The bucket of a context: 0 if it was never seen, else one for each doubling of its count."""
    return np.where(count > 0, np.floor(np.log2(np.maximum(count, 1))) + 1, 0).astype(np.int64)


def learned_weights(seen: pd.DataFrame, even: float, rounds: int = 60) -> np.ndarray:
    """Weights (pair, word, even share) for each bucket, by expectation maximisation.

    ``seen`` has how often (times) a token of the last fold met each combination
    of bucket and rounded frequencies. Its size is bounded by the rounding.
    """
    weights = np.tile([0.4, 0.4, 0.2], (66, 1))
    weights[0] = [0.0, 0.7, 0.3]
    for bucket, rows in seen.groupby("bucket"):
        given = np.stack([np.where(rows[c] == NEVER, 0.0, 2.0 ** (np.maximum(rows[c], -2000) / ROUNDED)) for c in ("pair", "word")] + [np.full(len(rows), even)], 1)
        times = rows["times"].to_numpy(float)
        for _ in range(rounds):
            share = given * weights[bucket]
            share *= (times / share.sum(1))[:, None]
            # A little of each keeps every word possible.
            weights[bucket] = (share.sum(0) + [0.0 if bucket == 0 else 0.01, 0.01, 0.01]) / (times.sum() + (0.02 if bucket == 0 else 0.03))
    return weights


def scored_documents(documents: DataFrame) -> DataFrame:
    """Score every whole text by a model of the documents outside fold 0.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words
    by frequency alone, with 0.1 added) and score (log10 probability by the
    interpolated model). Null and empty texts are an end alone. Repeated rows
    each count and each have a row; rows without doc_id count as held out. An
    empty table gives an empty result.
    """
    blocks = stored(coded(documents), "coded-documents")
    parts = key_parts(blocks)
    answers = stored(corpus_counts(blocks, parts), "corpus-counts")
    vocabulary = answers.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]

    def size(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sums = [int(np.frombuffer(n, np.int64)[np.frombuffer(f, np.int64) != 0].sum()) for f, n in zip(rows["folds"], rows["lengths"], strict=True)]
            yield pd.DataFrame({"learns": rows["learns"], "tokens": sums})

    sizes = {r["learns"]: r["n"] for r in blocks.select("learns", "folds", "lengths").mapInPandas(size, "learns boolean, tokens long").groupBy("learns").agg(F.sum("tokens").alias("n")).collect()}
    tokens, kept = sum(sizes.values()), sizes.get(False, 0)
    even = 1 / (vocabulary + 1)

    def observe(coded_rows: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        block = Block(coded_rows.iloc[0], parts)
        word, pair = (a - b for a, b in zip(block.answered(given, "total"), block.answered(given, "own"), strict=True))
        context = word[block.before]
        frequency = {"pair": pair / np.maximum(context, 1), "word": word[block.after] / max(kept, 1)}
        seen = {c: np.where(f > 0, np.round(np.log2(np.maximum(f, 1e-300)) * ROUNDED), NEVER).astype(np.int64) for c, f in frequency.items()}
        rows = pd.DataFrame({"bucket": context_bucket(context), **seen, "times": np.bincount(block.pair_of)})
        return rows.groupby(["bucket", "pair", "word"], as_index=False)["times"].sum()

    learning = blocks.where("learns").groupBy("block").cogroup(answers.where("learns").groupBy("block"))
    seen = learning.applyInPandas(observe, "bucket long, pair long, word long, times long")
    weights = learned_weights(seen.groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times")).toPandas(), even)

    def score(coded_rows: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        block = Block(coded_rows.iloc[0], parts)
        word, pair = block.answered(given, "total")
        context = word[block.before]
        mixed = weights[context_bucket(context)]
        chance = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word[block.after] / max(tokens, 1) + mixed[:, 2] * even
        base = np.log10((word + BASE_COUNT) / (tokens + BASE_COUNT * (vocabulary + 1)))
        sums = [np.add.reduceat(v, block.starts) for v in (base[block.tokens], np.log10(chance)[block.pair_of], (word > 0)[block.tokens].astype(np.int64))]
        return pd.DataFrame({"doc_id": block.ids, "held_out": block.folds == 0, "n_tokens": block.lengths, "n_known": sums[2], "train_tokens": tokens, "base_score": sums[0], "score": sums[1]})

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, SCORE)
    return scored.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
