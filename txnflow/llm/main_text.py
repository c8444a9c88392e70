"""Main text of web pages by a linear-chain conditional random field over text blocks.

Each block is described by the elements around it, the parts of their class
names and ids, and its own text. The field weighs these features and the step
from one block's label to the next; Viterbi decoding then labels the page as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.labelled_pages import pages
from txnflow.llm.page_blocks import Block, blocks

LABELS = ("rest", "main")


def features(block: Block) -> list[str]:
    """Names of the block's features."""
    words = block.text.count(" ") + 1
    own = block.tags[-1] if block.tags else "none"
    return [
        "any",
        f"own {own}",
        f"words {min(words.bit_length(), 7)}",
        f"linked {min(4 * block.linked // len(block.text), 4)}",
        f"ends {block.text[-1] in '.?!:;'}",
        *(f"in {tag}" for tag in set(block.tags)),
        *(f"named {name}" for name in block.names),
    ]


@dataclass
class PageField:
    """Weights of each feature for both labels, and of each step between labels."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def scores(self, named: list[list[str]]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.weights.get(f, none) for f in names), none) for names in named]).reshape(-1, 2)

    def labels(self, found: list[Block]) -> np.ndarray:
        """The likeliest labels of all blocks together (Viterbi)."""
        scores = self.scores([features(b) for b in found])
        if not len(scores):
            return np.zeros(0, int)
        best, back = scores[0], []
        for score in scores[1:]:
            paths = best[:, None] + self.steps
            back.append(paths.argmax(0))
            best = paths.max(0) + score
        out = [int(best.argmax())]
        for pointers in reversed(back):
            out.append(int(pointers[out[-1]]))
        return np.array(out[::-1])


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis, keepdims=True))).squeeze(axis)


def train(labelled: list[list[Block]], epochs: int = 8, rate: float = 0.3, decay: float = 1e-3) -> PageField:
    """Gradient ascent on the log likelihood of the labels, page by page."""
    crf = PageField({}, np.zeros((2, 2)))
    history: dict[str, np.ndarray] = {}
    step_history = np.full((2, 2), 1e-2)
    described = [([features(b) for b in page], np.array([LABELS.index(b.label or "rest") for b in page])) for page in labelled if page]
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(described)):
            named, truth = described[i]
            scores = crf.scores(named)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[0] = scores[0]
            for t in range(1, len(scores)):
                forward[t] = scores[t] + log_sum(forward[t - 1][:, None] + crf.steps, 0)
            for t in range(len(scores) - 2, -1, -1):
                backward[t] = log_sum(crf.steps + scores[t + 1] + backward[t + 1], 1)
            total = log_sum(forward[-1], 0)
            wrong = np.eye(2)[truth] - np.exp(forward + backward - total)
            for names, change in zip(named, wrong, strict=True):
                for name in names:
                    past = history[name] = history.get(name, 1e-2) + change**2
                    old = crf.weights.get(name, np.zeros(2))
                    crf.weights[name] = old + rate * (change - decay * old) / np.sqrt(past)
            if len(scores) > 1:
                pairs = np.exp(forward[:-1, :, None] + crf.steps + (scores[1:] + backward[1:])[:, None, :] - total)
                change = np.bincount(truth[:-1] * 2 + truth[1:], minlength=4).reshape(2, 2) - pairs.sum(0)
                step_history += change**2
                crf.steps = crf.steps + rate * change / np.sqrt(step_history)
    return crf


@cache
def usual_field() -> PageField:
    """The field trained on the labelled layouts of this package."""
    return train([blocks(page) for page in pages()])


def extract(page: str | None, crf: PageField) -> str:
    """The main blocks of a page, joined by an empty line."""
    found = blocks(page)
    return "\n\n".join(b.text for b, label in zip(found, crf.labels(found), strict=True) if label)


def main_text(web_pages: DataFrame, crf: PageField | None = None) -> DataFrame:
    """page_id, url, text and n_chars of each page; ``web_pages`` has page_id, url and html.

    A null, empty or textless page has an empty text. Repeated rows are each
    extracted; an empty table gives an empty result.
    """
    field = crf or usual_field()

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([extract(page, field) for page in batch], dtype=object)

    return web_pages.select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
