"""Word shingles as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a UTF-8 text, with A-Z in lower case.

    A word's hash is a polynomial of its bytes; all words are hashed at once,
    by differences of running sums of byte times power.
    """
    chars = LOWER[np.frombuffer(text, np.uint8)]
    inside = ~WHITE[chars]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * powers(len(chars)), out=sums[1:])
    # Times the inverse power, a word has the same value wherever it stands.
    return mix((sums[ends] - sums[starts]) * inverse_powers(len(chars))[starts] + (ends - starts).astype(np.uint64))


BASE = 0xF1357AEA2E62A9C5
_powers: dict[int, np.ndarray] = {}


def _table(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        filled = np.full(1 << max(16, int(size).bit_length()), base, np.uint64)
        filled[0] = 1
        known = _powers[base] = np.cumprod(filled, dtype=np.uint64)
    return known[:size]


def powers(size: int) -> np.ndarray:
    return _table(BASE, size)


def inverse_powers(size: int) -> np.ndarray:
    return _table(pow(BASE, -1, 2**64), size)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words, sorted; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    joined = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        joined = mix(joined * STEP + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(joined)


def packed_keys(keys: np.ndarray) -> bytes:
    """The upper 48 bits of each key. Within its part that tells signatures apart; a rare clash costs one comparison."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked_keys(stored_keys: bytes) -> np.ndarray:
    out = np.zeros((len(stored_keys) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(stored_keys, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()
