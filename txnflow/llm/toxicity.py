"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelling or an unseen
ending shares most vectors with words of the training rows. Word vectors are
averaged over short passages of the document's distinct words, and a document is as toxic as its worst passage:
one insult in a long text is not averaged away. Embeddings and the softmax are
trained together with numpy on a bounded sample of labelled rows.

After training a passage's log odds are an average of one number per n-gram,
so scoring needs only the table of those numbers (``buckets`` floats).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.tables import id_remainder

NGRAMS = (3, 4, 5)
PASSAGE_WORDS = 8
BUCKETS = 1 << 18
THRESHOLD = 0.3
# Whole texts of so many labelled rows, at most, are used for training.
MAX_TOXIC_ROWS = 1200
MAX_CLEAN_ROWS = 1800
CACHED_WORDS = 200_000
# So many texts are split into words at once.
TEXTS_AT_ONCE = 200


def word_ngrams(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of every word, and the number of the word each belongs to.

    Words are marked with ``<`` and ``>`` at their ends; a word shorter than
    the shortest n-gram keeps its whole marked form as its only n-gram.
    """
    marked = [f"<{w}>" for w in words]
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    owner = np.repeat(np.arange(len(marked)), lengths)
    found, owners = [], []
    value = np.zeros(len(chars), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        value = value[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1 :] + np.uint64(n)
        if n in NGRAMS and len(value):
            inside = owner[: len(value)] == owner[n - 1 :]
            mixed = value[inside] * np.uint64(0x9E3779B97F4A7C15)
            found.append(((mixed >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64))
            owners.append(owner[: len(value)][inside])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def distinct_words(text: str | None) -> list[str]:
    """Lower-case words in order of first use; a word repeated over and over weighs no more than one."""
    return list(dict.fromkeys((text or "").lower().split()))


@dataclass
class ToxicityModel:
    """Log odds per n-gram bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def word_values(self, words: list[str]) -> np.ndarray:
        grams, owner = word_ngrams(words, len(self.weights))
        total = np.bincount(owner, self.weights[grams], len(words))
        return total / np.maximum(np.bincount(owner, minlength=len(words)), 1)

    def scores(self, texts: list[str | None], cache: dict[str, float] | None = None) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts get that of no words at all."""
        cache = {} if cache is None else cache
        parts = [self.log_odds(texts[at : at + TEXTS_AT_ONCE], cache) for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]), -30, 30)))

    def log_odds(self, texts: list[str | None], cache: dict[str, float]) -> np.ndarray:
        split = [distinct_words(t) for t in texts]
        new = list({w for words in split for w in words if w not in cache})
        if len(cache) + len(new) > CACHED_WORDS:
            cache.clear()
            new = list({w for words in split for w in words})
        cache.update(zip(new, self.word_values(new).tolist(), strict=True))
        out = np.full(len(texts), self.bias)
        for i, words in enumerate(split):
            if words:
                out[i] += passage_means(np.fromiter(map(cache.__getitem__, words), float, len(words))).max()
        return out


@dataclass
class Batch:
    """Documents of one gradient step, as numbers: words, their n-grams, and the bounds of passages and documents."""

    words: np.ndarray
    used: np.ndarray
    local: np.ndarray
    owner: np.ndarray
    per_word: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    document: np.ndarray
    documents: np.ndarray
    label: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[list[str], int]], buckets: int) -> Batch:
        number: dict[str, int] = {}
        words = np.fromiter((number.setdefault(w, len(number)) for row, _ in rows for w in row), np.int32)
        grams, owner = word_ngrams(list(number), buckets)
        used, local = np.unique(grams, return_inverse=True)
        lengths = np.array([len(row) for row, _ in rows])
        passages = -(-lengths // PASSAGE_WORDS)
        document = np.repeat(np.arange(len(rows)), passages)
        first = np.cumsum(passages) - passages
        starts = (np.cumsum(lengths) - lengths)[document] + (np.arange(len(document)) - first[document]) * PASSAGE_WORDS
        return cls(
            words, used, local.astype(np.int32), owner.astype(np.int32), np.maximum(np.bincount(owner, minlength=len(number)), 1),
            starts, np.diff(np.append(starts, len(words))), document, first, np.array([y for _, y in rows]),
        )


def passage_means(values: np.ndarray) -> np.ndarray:
    starts = np.arange(0, len(values), PASSAGE_WORDS)
    return np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values)))


def train(
    texts: list[str | None], labels: list[int], buckets: int = BUCKETS, size: int = 4, epochs: int = 30, seed: int = 7
) -> ToxicityModel:
    """Train embeddings and softmax together by gradient steps on whole documents.

    Which passage makes a document toxic is not labelled: each document's loss
    is shared among its passages by a softmax of their own log odds, which
    sharpens from epoch to epoch until the worst passage bears all of it.
    Without rows of both labels the model says the same of every text.
    """
    labelled = [(distinct_words(t), int(y)) for t, y in zip(texts, labels, strict=True) if t and t.strip() and y is not None]
    toxic = sum(y for _, y in labelled)
    if not toxic or toxic == len(labelled):
        rate = (toxic + 0.1) / (len(labelled) + 1.0)
        return ToxicityModel(np.zeros(buckets, np.float64), float(np.log(rate / (1 - rate))))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.3, (buckets, size)).astype(np.float32)
    softmax = rng.normal(0, 0.3, size).astype(np.float32)
    bias, history, soft_history, bias_history = 0.0, np.full(buckets, 1e-6, np.float32), 1e-6, 1e-6
    order = rng.permutation(len(labelled))
    batches = [Batch.of([labelled[i] for i in part], buckets) for part in np.array_split(order, min(len(order), max(20, len(order) // 150)))]
    for epoch in range(epochs):
        for b in (batches[i] for i in rng.permutation(len(batches))):
            vectors, n_words = table[b.used], len(b.per_word)
            word_vectors = np.stack([np.bincount(b.owner, vectors[b.local, k], n_words) for k in range(size)], 1) / b.per_word[:, None]
            logits = np.add.reduceat((word_vectors @ softmax)[b.words], b.starts) / b.counts + bias
            worst = np.maximum.reduceat(logits, b.documents)[b.document]
            share = np.exp((logits - worst) * (0.5 + epoch / 2))
            share /= np.add.reduceat(share, b.documents)[b.document]
            step = share * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - b.label[b.document])
            word_gradient = np.bincount(b.words, np.repeat(step / b.counts, b.counts), n_words)
            bias_gradient = step.sum()
            used, local, owner, per_word = b.used, b.local, b.owner, b.per_word
            per_gram = np.bincount(local, (word_gradient / per_word)[owner], len(used)).astype(np.float32)
            soft_gradient = word_gradient @ word_vectors
            history[used] += per_gram**2
            soft_history += float(soft_gradient @ soft_gradient)
            bias_history += bias_gradient**2
            table[used] -= 0.5 * (per_gram / np.sqrt(history[used]))[:, None] * softmax
            softmax -= (0.1 * soft_gradient / np.sqrt(soft_history)).astype(np.float32)
            bias -= 0.2 * bias_gradient / np.sqrt(bias_history)
    untouched = history <= 1e-6
    weights = (table @ softmax).astype(np.float64)
    weights[untouched] = 0.0
    return ToxicityModel(weights, float(bias))


def labelled_sample(documents: DataFrame, labels: DataFrame, held_out: int | None = 2, parts: int = 4) -> DataFrame:
    """Texts and labels of at most MAX_TOXIC_ROWS toxic and MAX_CLEAN_ROWS clean rows.

    Rows whose id falls into part ``held_out`` of ``parts`` are never used. The
    choice depends on the ids alone, so it is the same in every run.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    if held_out is not None:
        known = known.where(id_remainder(F.col("doc_id"), parts) != held_out)
    known = known.withColumn("draw", F.xxhash64("doc_id"))
    chosen = known.where("label = 1").orderBy("draw", "doc_id").limit(MAX_TOXIC_ROWS).unionByName(
        known.where("label = 0").orderBy("draw", "doc_id").limit(MAX_CLEAN_ROWS)
    )
    # At most MAX_TOXIC_ROWS + MAX_CLEAN_ROWS ids are broadcast.
    return documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")


def fit(documents: DataFrame, labels: DataFrame, **options) -> ToxicityModel:
    """Train on :func:`labelled_sample`; the order of the rows is fixed by their ids."""
    rows = sorted(labelled_sample(documents, labels, **options).collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score(text: Column, model: ToxicityModel) -> Column:
    """The model's probability for each text, in Arrow batches."""
    shared = model

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, float] = {}
        for texts in batches:
            yield pd.Series(shared.scores(texts.tolist(), cache))

    return scored(text)


def toxicity(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: doc_id, held_out, score and predicted.

    Null and empty texts are scored as texts without words. Repeated rows are
    each scored; other columns of ``documents`` are ignored. An empty table of
    documents or labels gives an empty result or the same score throughout.
    """
    value = score(F.col("text"), fit(documents, labels))
    return documents.select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), value.alias("score")
    ).withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
