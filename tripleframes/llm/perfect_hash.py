"""A minimal perfect hash over 128-bit keys: n keys get the numbers 0 to n-1.

Keys are thrown at a bit array about twice their number; those alone on
their bit stay, the others go on to the next, smaller array. A key's number
is the rank of its bit. This takes about three bits a key, whatever the key.
"""

from __future__ import annotations

import numpy as np


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bits of the keys, rows of two 64-bit hashes, in the array of a level."""
    x = keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The bit arrays for distinct ``keys``, as booleans."""
    levels, rest = [], keys
    while len(rest):
        if len(levels) == 200:
            raise ValueError("two keys have the same 128-bit hash")
        size = 2 * len(rest) + 1
        at = _places(rest, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        rest = rest[~alone[at]]
    return levels


def numbers(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's number. Other keys get any number, or -1."""
    out, rest, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        at = _places(keys[rest], level, len(alone))
        found = alone[at]
        ranks = np.cumsum(alone)
        out[rest[found]] = before + ranks[at[found]] - 1
        before += int(ranks[-1])
        rest = rest[~found]
    return out


def to_bytes(levels: list[np.ndarray]) -> bytes:
    return np.packbits(np.concatenate([np.zeros(0, bool), *levels])).tobytes()


def from_bytes(bits: bytes, sizes: list[int]) -> list[np.ndarray]:
    flat = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
    ends = np.cumsum([0, *sizes])
    return [flat[a:b] for a, b in zip(ends, ends[1:], strict=False)]
