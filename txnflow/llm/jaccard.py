"""Documents that share most of their word shingles, joined by PartEnum signatures.

If two sets are similar enough, they differ in at most k elements, and k follows
from their sizes. The domain of shingles is cut into k + 1 parts: at least one
part has no difference, so the two sets agree there. Each set therefore sends a
hash of what it has in each part, and sets that are similar meet in at least
one. Sizes are cut into bands, so that k fits the sets compared: a set signs in
its own band and, as the smaller partner, in the next one.

Sets that meet are compared exactly, unless a sketch already rules out that they
share enough: it tells for ranges of hashes whether a set has an odd number of
shingles there, and sets differ wherever these bits do. Each set is first
compared with one other, the one that meets others most often; then, within
each signature, with all sets that are still in another group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.components import components
from txnflow.llm.shingles import mix, packed_keys, shingle_set, unpacked_keys
from txnflow.llm.tables import rows_of, shuffle_parts, stored

WORDS = 5
SIMILARITY = (80, 100)
# Signatures that a task holds before it sends them on.
HELD_SIGNATURES = 2_000_000
# Sets of one signature are compared in blocks of about so many against as many.
BLOCK = 512
SPREAD = 8
# A task returns so many pairs for each of its sets at most; beyond that, it returns the sets.
PAIRS_PER_SET = 2
# So many pairs are looked at together, and so many 64-bit words of their sketches.
PAIRS = 1 << 18
SKETCH_WORDS = 1 << 20


@cache
def bands(similar: int, of: int, size: int) -> tuple[tuple[int, int], ...]:
    """Size bands up to that of ``size``: the largest size in each, and its number of parts."""
    found, low = [], 1
    while True:
        # A band spans two steps of similarity, so that half of its sets have no partner in the next one.
        high = low * of // similar * of // similar
        found.append((high, 2 * high * (of - similar) // (of + similar) + 1))
        if high >= size:
            return tuple(found)
        low = high + 1


def band_of(size: int, similarity: tuple[int, int]) -> int:
    return len(bands(*similarity, size)) - 1


def signatures(shingles: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Signatures of a sorted set in its own size band, and in the next one if a partner can be there.

    Similar sets differ in fewer than ``needed`` parts. So a set may leave out
    empty parts while it signs for at least ``needed``: one of those agrees, and
    is not empty in the other set either. There are a fifth more parts than
    needed, which is enough for nearly all sets; a set with too many empty parts
    also signs with finer divisions.
    """
    own = band_of(len(shingles), similarity)
    out = []
    limits = bands(*similarity, len(shingles) * 4 + 8)
    similar, of = similarity
    for band in (own, own + 1) if len(shingles) * of // similar > limits[own][0] else (own,):
        needed = limits[band][1]
        parts = needed + needed // 5 + 1
        while True:
            # Parts are ranges of hashes, so a sorted set has each part in one run.
            number = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
            tag = np.uint64(band) << np.uint64(32) | np.uint64(parts)
            out.append(mix(np.add.reduceat(mix(shingles), starts) + mix(number[starts] + (tag << np.uint64(20)))))
            # With so many parts, every shingle signs by itself.
            if len(starts) >= needed or parts >= 1 << 31:
                break
            parts *= 2
    return np.concatenate(out)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash that stands for the whole set; documents with equal sets share it."""
    total = np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).astype(np.int64)[0]) if len(shingles) else 0


def odd_ranges(shingles: np.ndarray) -> bytes:
    """A bit for each of at least twice as many ranges of hashes as there are shingles: whether an odd number is in it."""
    bits = max(6, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def halved(sketches: np.ndarray) -> np.ndarray:
    """Sketches over half as many ranges, each made of two neighbours."""
    bits = np.unpackbits(sketches.view(np.uint8), axis=1, bitorder="little")
    return np.packbits(bits[:, ::2] ^ bits[:, 1::2], axis=1, bitorder="little").view(np.uint64)


class Sketches:
    """Sketches of sets, which tell of pairs whether they may be similar."""

    def __init__(self, sketches: list[bytes], sizes: np.ndarray, similarity: tuple[int, int]):
        self.sizes, self.similarity = sizes.astype(np.int64), similarity
        self.width = np.array([len(s) // 8 for s in sketches], np.int64)
        # For each width, the sketches of at least that width, cut down to it, and where each set's is.
        self.cut: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        wider, owners = None, np.zeros(0, np.int64)
        for width in 2 ** np.arange(int(self.width.max(initial=1)).bit_length())[::-1]:
            own = np.flatnonzero(self.width == width)
            rows = np.frombuffer(b"".join(sketches[k] for k in own), np.uint64).reshape(-1, width)
            rows = rows if wider is None else np.concatenate([halved(wider), rows])
            owners = np.concatenate([owners, own])
            place = np.zeros(len(sketches), np.int64)
            place[owners] = np.arange(len(owners))
            self.cut[int(width)], wider = (rows, place), rows if len(rows) else None

    def may_be_similar(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """False for pairs of places whose sets differ in too many shingles."""
        similar, of = self.similarity
        total = self.sizes[x] + self.sizes[y]
        possible = of * np.minimum(self.sizes[x], self.sizes[y]) >= similar * np.maximum(self.sizes[x], self.sizes[y])
        width = np.minimum(self.width[x], self.width[y])
        for w in np.unique(width[possible]):
            rows, place = self.cut[int(w)]
            at = np.flatnonzero(possible & (width == w))
            for some in np.array_split(at, len(at) * w // SKETCH_WORDS + 1):
                apart = np.bitwise_count(rows[place[x[some]]] ^ rows[place[y[some]]]).sum(1, dtype=np.int64)
                # Sets that differ in d shingles share (total - d) / 2 of (total + d) / 2.
                possible[some] = of * (total[some] - apart) >= similar * (total[some] + apart)
        return possible


def described(documents: DataFrame, words: int) -> DataFrame:
    """Each document's number of shingles, the id of its set and the set's sketch."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_set(text, words) for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_shingles": list(map(len, sets)), "set_id": list(map(set_id, sets)), "sketch": list(map(odd_ranges, sets))})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInPandas(describe, "doc_id long, n_shingles long, set_id long, sketch binary")


def meetings(documents: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Signatures that at least two different sets share: signature, set_id, members.

    Signatures travel as arrays, by the thousand, and nearly all of them turn
    out to belong to one set only.
    """
    parts = shuffle_parts(documents.sparkSession)

    def split(signed: list[np.ndarray], owners: list[int]) -> pd.DataFrame:
        keys = np.concatenate(signed)
        owner = np.repeat(np.arange(len(owners)), list(map(len, signed)))
        part = (keys % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        rows = []
        for number, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if end > start:
                cut = order[start:end]
                used, times = np.unique(owner[cut], return_counts=True)
                rows.append((number, packed_keys(keys[cut]), np.array(owners, np.int64)[used].tobytes(), times.astype(np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["part", "keys", "owners", "times"])

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        signed, owners, held = [], [], 0
        for rows in batches:
            for text in rows["text"]:
                shingles = shingle_set(text, words)
                owner = set_id(shingles)
                if not len(shingles) or owner in seen:
                    continue
                seen.add(owner)
                signed.append(signatures(shingles, similarity))
                owners.append(owner)
                held += len(signed[-1])
                if held >= HELD_SIGNATURES:
                    yield split(signed, owners)
                    signed, owners, held = [], [], 0
        if signed:
            yield split(signed, owners)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        keys = unpacked_keys(b"".join(rows["keys"]))
        times = np.frombuffer(b"".join(rows["times"]), np.uint32)
        owners = np.repeat(np.frombuffer(b"".join(rows["owners"]), np.int64), times)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        shared = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        found = pd.DataFrame({"key": keys[order][shared].astype(np.int64), "set_id": owners[order][shared]}).drop_duplicates()
        found.insert(0, "part", rows["part"].iloc[0])
        found["members"] = found.groupby("key")["set_id"].transform("size")
        return found[found["members"] > 1]

    sent = documents.select("text").mapInPandas(sign, "part int, keys binary, owners binary, times binary")
    met = sent.groupBy("part").applyInPandas(meet, "part int, key long, set_id long, members long")
    return met.select(F.struct("part", "key").alias("signature"), "set_id", "members")


def possible(pairs: DataFrame, classes: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Those pairs (a, b) of set ids that their sketches don't rule out."""

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                sketches = Sketches([*rows["x"], *rows["y"]], np.concatenate([rows["m"], rows["n"]]), similarity)
                yield rows.loc[sketches.may_be_similar(np.arange(len(rows)), np.arange(len(rows)) + len(rows)), ["a", "b"]]

    left = classes.select(F.col("set_id").alias("a"), F.col("sketch").alias("x"), F.col("n_shingles").alias("m"))
    right = classes.select(F.col("set_id").alias("b"), F.col("sketch").alias("y"), F.col("n_shingles").alias("n"))
    return pairs.join(left, "a").join(right, "b").mapInPandas(screen, "a long, b long")


def shingle_sets(ids: DataFrame, documents: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """The shingles of the sets in ``ids`` (set_id), made again from one text each: set_id, shingles."""
    involved = stored(classes.join(ids.distinct(), "set_id", "left_semi").select(F.col("first").alias("doc_id")), "involved")

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batches:
            sets = [shingle_set(text, words) for text in chunk["text"]]
            yield pd.DataFrame({"set_id": list(map(set_id, sets)), "shingles": [s.tobytes() for s in sets]})

    texts = rows_of(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), involved)
    return stored(texts.mapInPandas(sets_of, "set_id long, shingles binary").dropDuplicates(["set_id"]), "compared-sets")


def verified(pairs: DataFrame, documents: DataFrame, classes: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Those pairs (a, b) of set ids whose sets are similar enough, compared exactly."""
    similar, of = similarity
    sets = shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), documents, classes, words)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keep = []
            for left, right in zip(rows["left"], rows["right"], strict=True):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                keep.append(of * both >= similar * (len(x) + len(y) - both))
            yield rows.loc[keep, ["a", "b"]]

    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    found = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInPandas(compare, "a long, b long")
    return stored(found, "similar")


def apart(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Signatures that sets of different groups share, with these sets: signature, set_id, component_id, members, one.

    ``one`` is the same set for all rows of a signature.
    """
    placed = met.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    placed = placed.withColumn("component_id", F.coalesce("component_id", "set_id"))
    sides = placed.groupBy("signature").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y"), F.min("set_id").alias("one"))
    return placed.join(sides.where("x <> y").select("signature", "one"), "signature")


def dealt_out(placed: DataFrame, parts: int) -> DataFrame:
    """The sets to compare with each other, by block, and the task of each block: task, block, set_id, component_id.

    The sets of a signature are cut into chunks of about BLOCK, and each pair of
    chunks is a block of its own, so no task needs all sets of a signature.
    Similar sets share many signatures. Of signatures with a set in common, the
    same pair of chunks is dealt to SPREAD tasks, where most of the repeated
    work shows and is left out.
    """
    chunks = F.ceil(F.col("members") / BLOCK).cast("int")
    rows = placed.withColumn("chunk", F.pmod(F.xxhash64("set_id"), chunks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    pair = F.least("chunk", "other"), F.greatest("chunk", "other")
    task = F.pmod(F.xxhash64("one", F.pmod("signature.key", F.lit(SPREAD)), *pair), F.lit(parts))
    return rows.select(task.alias("task"), F.xxhash64("signature", *pair).alias("block"), "set_id", "component_id")


def member_blocks(rows: pd.DataFrame) -> Iterator[np.ndarray]:
    """The places of each block's sets in ``rows``; blocks with the same sets come once."""
    ids, seen = rows["set_id"].to_numpy(), set()
    for at in rows.groupby("block").indices.values():
        at = at[np.argsort(ids[at])]
        if (members := ids[at].tobytes()) not in seen:
            seen.add(members)
            yield at


def block_pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places in ``rows`` of all pairs of sets that share a block, many at a time."""
    left, right, held = [], [], 0
    for at in member_blocks(rows):
        for k in range(len(at) - 1):
            left.append(np.full(len(at) - k - 1, at[k]))
            right.append(at[k + 1 :])
            held += len(right[-1])
            if held >= PAIRS:
                yield np.concatenate(left), np.concatenate(right)
                left, right, held = [], [], 0
    if held:
        yield np.concatenate(left), np.concatenate(right)


def possible_across(blocks: DataFrame, classes: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Sets of different groups in one block that may be similar: task, a, b.

    A task with few such pairs for its sets returns them. Where many sets are
    alike, their pairs would outnumber them by far, so the task returns each set
    with a partner once, as ``a`` without ``b``.
    """

    def screen(rows: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        ids = sets["met_id"].to_numpy()
        sketches = Sketches(sets["sketch"].tolist(), sets["n_shingles"].to_numpy(), similarity)
        number, group = pd.Index(ids).get_indexer(rows["set_id"]), rows["component_id"].to_numpy()
        found, pairs, held = np.zeros(len(ids), bool), [np.zeros((0, 2), np.int64)], 0
        for x, y in block_pairs(rows):
            apart = group[x] != group[y]
            x, y = number[x[apart]], number[y[apart]]
            if held > PAIRS_PER_SET * len(ids):
                # A pair of sets that have a partner already needs no look.
                new = ~(found[x] & found[y])
                x, y = x[new], y[new]
            else:
                x, y = np.divmod(np.unique(np.minimum(x, y) * len(ids) + np.maximum(x, y)), max(len(ids), 1))
            near = sketches.may_be_similar(x, y)
            found[x[near]] = found[y[near]] = True
            if held <= PAIRS_PER_SET * len(ids):
                pairs.append(np.stack([x[near], y[near]], 1))
                held += int(near.sum())
        task = rows["task"].iloc[0] if len(rows) else 0
        if held > PAIRS_PER_SET * len(ids):
            return pd.DataFrame({"task": task, "a": ids[found], "b": pd.array([None] * found.sum(), "Int64")})
        few = np.unique(np.sort(ids[np.concatenate(pairs)], 1), axis=0)
        return pd.DataFrame({"task": task, "a": few[:, 0], "b": few[:, 1]})

    met = blocks.select(F.col("task").alias("in_task"), F.col("set_id").alias("met_id")).distinct()
    sets = met.join(classes.select(F.col("set_id").alias("met_id"), "n_shingles", "sketch"), "met_id")
    return stored(blocks.groupBy("task").cogroup(sets.groupBy("in_task")).applyInPandas(screen, "task int, a long, b long"), "possible-pairs")


def links_across(placed: DataFrame, documents: DataFrame, classes: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Links (a, b) that connect all groups with similar sets that share a signature.

    Single pairs are compared by themselves. Where many sets may be alike, they are
    compared within the task: once a link is found, their groups are one there,
    so each link that it returns connects two groups.
    """
    similar, of = similarity
    blocks = stored(dealt_out(placed, 4 * shuffle_parts(placed.sparkSession)), "signature-blocks")
    possible_links = possible_across(blocks, classes, similarity)
    single = verified(possible_links.where("b is not null").select("a", "b").distinct(), documents, classes, words, similarity)
    near = possible_links.where("b is null").select("task", F.col("a").alias("set_id"))
    sets = near.join(shingle_sets(near.select("set_id"), documents, classes, words), "set_id")

    def connect(rows: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(rows) and len(sets):
            shingles = [np.frombuffer(s, np.uint64) for s in sets["shingles"]]
            sizes = np.array(list(map(len, shingles)))
            known, columns = np.unique(np.concatenate(shingles), return_inverse=True)
            columns = np.split(columns, np.cumsum(sizes)[:-1])
            place = {s: k for k, s in enumerate(sets["set_id"])}
            rows = rows.reset_index(drop=True)
            number, ids = rows["set_id"].map(place).to_numpy(), sets["set_id"].to_numpy()
            group = np.zeros(len(ids), np.int64)
            group[number] = rows["component_id"]
            mine = np.zeros(len(known), bool)
            for at in member_blocks(rows):
                at = number[at]
                for k, i in enumerate(at[:-1]):
                    others = at[k + 1 :]
                    others = others[group[others] != group[i]]
                    if not len(others):
                        continue
                    mine[columns[i]] = True
                    starts = np.cumsum(sizes[others]) - sizes[others]
                    both = np.add.reduceat(mine[np.concatenate([columns[j] for j in others])], starts, dtype=np.int64)
                    mine[columns[i]] = False
                    for j in others[of * both >= similar * (sizes[i] + sizes[others] - both)]:
                        if group[j] != group[i]:
                            links.append((ids[i], ids[j]))
                            group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    members = blocks.join(near, ["task", "set_id"], "left_semi")
    return single.unionByName(stored(members.groupBy("task").cogroup(sets.groupBy("task")).applyInPandas(connect, "a long, b long"), "connecting"))


def similar_documents(documents: DataFrame, words: int = WORDS, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """Connected groups of similar documents: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of shingles share at least
    ``similarity`` (as a fraction) of their union. ``component_id`` is the
    smallest doc_id that links lead to. A text with fewer words than a shingle
    is one shingle; null, empty and blank texts are linked with nothing.
    Repeated rows each have a row in the result; an empty table has none.
    """
    rows = stored(described(documents, words), "shingle-sets")
    classes = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    classes = stored(classes, "equal-sets")
    met = stored(meetings(documents, words, similarity), "meetings")

    often = met.groupBy("set_id").agg(F.sum("members").alias("often"))
    centre = met.join(often, "set_id").groupBy("signature").agg(F.max(F.struct("often", "set_id")).alias("centre"))
    nearest = met.join(centre, "signature").groupBy("set_id").agg(F.max("centre").alias("centre"))
    pairs = nearest.select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).where("a <> b")
    pairs = stored(possible(pairs, classes, similarity), "pairs")
    links = verified(pairs, documents, classes, words, similarity)
    links = links.unionByName(links_across(apart(met, components(links)), documents, classes, words, similarity))

    # In terms of documents: the smallest id of a set stands for it.
    named = classes.select(F.col("set_id").alias("a"), F.col("first").alias("first_a"))
    links = links.join(named, "a").join(named.toDF("b", "first_b"), "b").select("first_a", "first_b")
    grouped = components(links).withColumnRenamed("id", "first")
    ids = classes.join(grouped, "first", "left").where("copies > 1 or component_id is not null")
    ids = ids.select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    found = rows.where("n_shingles > 0").join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return found.unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
