"""Nearest neighbours by cosine, found by counting collisions in single projections.

Vectors are projected on random directions, and each direction keeps its values
sorted. Around a query's own value a window is opened in every direction, and
vectors that lie in enough windows at once are compared with the query exactly.
If too few of those are near enough, all windows widen together: the same sorted
arrays serve every radius, and only what is new in a window is counted. Query blocks
meet data blocks in tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 64
# Half the width of a window at radius 1. The projections of two unit vectors at that distance differ by 1, as a standard deviation.
HALF_WIDTH = 0.5
# Share of the directions in which a vector must collide; one at the radius itself does so in 38 % of them.
COLLISIONS = 0.3
WIDENING = 1.3
FIRST_RADIUS = 0.6
# Unit vectors at this distance are opposite, so no radius needs to be larger.
LAST_RADIUS = 2.0
# Sorted arrays lie one behind the other, so far apart that no window reaches the next one.
APART = 64.0
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors divided by a power of two near their largest component, which keeps every cosine and overflows nowhere."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` nearest found for each query among ``vectors``: query id, vector id, cosine."""
    vectors, queries = scaled(vectors), scaled(queries)
    lengths, query_lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), np.sqrt(np.einsum("ij,ij->i", queries, queries))
    directions = np.random.default_rng(11).normal(size=(vectors.shape[1], DIRECTIONS))
    # The projection of a unit vector is at most as long as the direction.
    directions *= np.minimum(1, APART / 4 / np.sqrt((directions**2).sum(0)))
    projected = ((vectors / lengths[:, None]) @ directions).T
    places = APART * np.arange(DIRECTIONS)
    order = np.argsort(projected, axis=1, kind="stable")
    values = (np.take_along_axis(projected, order, 1) + places[:, None]).ravel()
    order = order.ravel()
    centres = (queries / query_lengths[:, None]) @ directions + places
    found = []
    for q, centre in enumerate(centres):
        others = ids != query_ids[q]
        wanted = min(k, int(others.sum()))
        radius, seen, score = FIRST_RADIUS, ~others, np.full(len(ids), -np.inf)
        count, low = np.zeros(len(ids), np.int64), np.searchsorted(values, centre)
        high = low
        while True:
            # The last radius opens every window wholly, so that nothing is left out.
            half = HALF_WIDTH * radius if radius < LAST_RADIUS else APART / 2
            wider = np.searchsorted(values, centre - half), np.searchsorted(values, centre + half)
            new = [order[a:b] for a, b in zip(np.append(wider[0], high), np.append(low, wider[1]), strict=True)]
            low, high = wider
            count += np.bincount(np.concatenate(new), minlength=len(ids))
            near = np.flatnonzero((count >= COLLISIONS * DIRECTIONS) & ~seen)
            seen[near] = True
            score[near] = np.einsum("ij,j->i", vectors[near], queries[q]) / (lengths[near] * query_lengths[q])
            # Unit vectors at this distance or nearer have this cosine or more.
            if (score >= 1 - radius**2 / 2).sum() >= wanted or radius >= LAST_RADIUS:
                break
            radius *= WIDENING
        least = -np.partition(-score, wanted - 1)[wanted - 1] if wanted else np.inf
        held = np.flatnonzero(score >= least)
        best = held[np.lexsort((ids[held], -score[held]))[:k]]
        found += [(query_ids[q], ids[i], score[i]) for i in best]
    return found


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank, vec_id and score, nearest first.

    ``embeddings`` has vec_id and embedding; ``is_query`` picks the queries, each
    of which is compared with all rows but its own. Vectors that are null, zero or
    have null or non-finite components take no part, and only vectors with
    equally many components are compared. Ties go to the smaller vec_id. A query
    with fewer than ``k`` others gets them all; an empty table gives no rows.
    """
    rows = embeddings.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("components"), is_query.alias("asked")
    )
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    blocks, query_blocks = -(-total // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def block(number: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(number)).cast("int")

    keys = ["components", "block", "query_block"]
    data = rows.withColumn("block", block(blocks, 1)).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = rows.where("asked").withColumn("query_block", block(query_blocks, 2)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(data) and len(queries):
            found = search(np.stack(data["embedding"]), data["vec_id"].to_numpy(), np.stack(queries["embedding"]), queries["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
