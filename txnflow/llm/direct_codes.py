"""Directly addressable codes: numbers in few bytes, any of which can be read without decoding others.

A number is split into bytes, lowest first. The first level holds the lowest byte
of every number, and a bitmap that says which numbers go on; the next level holds
the next byte of only those, and so on. The place of a number in the next level is
the number of set bits before it, which a directory of running counts gives at once.
"""

from __future__ import annotations

import numpy as np

LEVEL_BITS = 8
# The directory has a count for every so many bits of a bitmap.
RANK_BITS = 512
BYTE_COUNTS = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def encoded(numbers: np.ndarray) -> bytes:
    """``numbers`` (unsigned, up to 64 bits) as levels, each with its size, bitmap, directory and bytes."""
    out, rest = [], numbers.astype(np.uint64)
    while True:
        low = (rest & np.uint64((1 << LEVEL_BITS) - 1)).astype(np.uint8)
        rest = rest >> np.uint64(LEVEL_BITS)
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(BYTE_COUNTS[bits], np.arange(0, len(bits), RANK_BITS // 8), dtype=np.uint64) if len(bits) else np.zeros(0, np.uint64)
        directory = (np.cumsum(counts) - counts).astype("<u8")
        out += [np.array([len(low)], "<u8").tobytes(), bits.tobytes(), directory.tobytes(), low.tobytes()]
        rest = rest[more]
        if not len(rest):
            return b"".join(out)


class DirectCodes:
    """Reads numbers of :func:`encoded` by their place; nothing is decoded but what is asked for."""

    def __init__(self, data: bytes | memoryview):
        self.levels, at = [], 0
        while at < len(data):
            size = int(np.frombuffer(data, "<u8", 1, at)[0])
            n_bits, n_counts = -(-size // 8), -(-size // RANK_BITS)
            bits = np.frombuffer(data, np.uint8, n_bits, at + 8)
            directory = np.frombuffer(data, "<u8", n_counts, at + 8 + n_bits)
            at += 8 + n_bits + 8 * n_counts
            self.levels.append((bits, directory, np.frombuffer(data, np.uint8, size, at)))
            at += size

    def __len__(self) -> int:
        return len(self.levels[0][2]) if self.levels else 0

    @staticmethod
    def rank(bits: np.ndarray, directory: np.ndarray, place: int) -> int:
        """Number of set bits before ``place``."""
        block, last = place // RANK_BITS, place // 8
        if block == len(directory):
            block -= 1
        if block < 0:
            return 0
        before = int(directory[block]) + int(BYTE_COUNTS[bits[block * RANK_BITS // 8 : last]].sum(dtype=np.int64))
        return before + (int(BYTE_COUNTS[bits[last] & ((1 << place % 8) - 1)]) if place % 8 else 0)

    def __getitem__(self, place: int) -> int:
        """One number."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for level, (bits, directory, low) in enumerate(self.levels):
            value |= int(low[place]) << LEVEL_BITS * level
            if not bits[place // 8] >> place % 8 & 1:
                break
            place = self.rank(bits, directory, place)
        return value

    def between(self, start: int, stop: int) -> np.ndarray:
        """The numbers from ``start`` up to ``stop``."""
        values = np.zeros(stop - start, np.uint64)
        where = slice(None)
        for level, (bits, directory, low) in enumerate(self.levels):
            values[where] |= low[start:stop].astype(np.uint64) << np.uint64(LEVEL_BITS * level)
            first = start // 8
            more = np.unpackbits(bits[first : -(-stop // 8)], bitorder="little")[start - 8 * first : stop - 8 * first]
            going_on = np.flatnonzero(more)
            if not len(going_on):
                break
            where = going_on if level == 0 else where[going_on]
            start = self.rank(bits, directory, start)
            stop = start + len(going_on)
        return values
