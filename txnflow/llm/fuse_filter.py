"""Static binary fuse filters with 8-bit fingerprints, built and read with numpy.

A filter is built once for a set of distinct 64-bit keys and never changed. It
answers "maybe" for every key of the set and for about 1 in 256 other keys,
at about 9 bits a key.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QIII")
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A bijective mix of 64-bit keys with a seed."""
    x = keys.astype(np.uint64) + np.uint64(seed * int(GOLDEN) % 2**64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots of each hash, in three segments that follow one another."""
    start = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64) * segment
    mask = np.uint64(segment - 1)
    return np.stack([start + i * segment + ((hashes >> np.uint64(s)) & mask).astype(np.int64) for i, s in enumerate((0, 13, 26))])


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * GOLDEN) >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of ``keys`` (repeats are dropped), as bytes; an empty set gives an empty filter."""
    keys = np.unique(keys.astype(np.uint64))
    segment = 1 << max(4, min(13, int(np.log2(max(len(keys), 2)) * 0.67)))
    segments = max(1, -(-int(len(keys) * (1.125 if len(keys) > 100_000 else 1.35) + 32) // segment))
    for seed in range(1, 1000):
        hashes = mixed(keys, seed)
        table = assigned(hashes, segment, segments)
        if table is not None:
            return HEADER.pack(seed, segment, segments, len(keys)) + table.tobytes()
    raise ValueError("no seed gives a filter for these keys")


def assigned(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray | None:
    """Peel keys that are alone in a slot, round by round; then set their slots in reverse order."""
    size = (segments + 2) * segment
    where = slots(hashes, segment, segments)
    count = np.bincount(where.ravel(), minlength=size)
    owners = np.zeros(size, np.int64)
    for row in where:
        np.bitwise_xor.at(owners, row, np.arange(len(hashes)))
    rounds: list[tuple[np.ndarray, np.ndarray]] = []
    left, frontier = len(hashes), np.flatnonzero(count == 1)
    while len(frontier):
        key, first = np.unique(owners[frontier], return_index=True)
        rounds.append((key, frontier[first]))
        touched = where[:, key]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(owners, touched.ravel(), np.tile(key, 3))
        left -= len(key)
        again = np.unique(touched)
        frontier = again[count[again] == 1]
    if left:
        return None
    table, prints = np.zeros(size, np.uint8), fingerprints(hashes)
    for key, slot in reversed(rounds):
        a, b, c = where[:, key]
        table[slot] = prints[key] ^ table[a] ^ table[b] ^ table[c]
    return table


def maybe_contains(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter's set; False is certain."""
    seed, segment, segments, n = HEADER.unpack_from(stored)
    if not n:
        return np.zeros(len(keys), bool)
    table, hashes = np.frombuffer(stored, np.uint8, offset=HEADER.size), mixed(keys.astype(np.uint64), seed)
    a, b, c = slots(hashes, segment, segments)
    return fingerprints(hashes) == table[a] ^ table[b] ^ table[c]
