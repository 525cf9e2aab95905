"""Static binary fuse filters: sets of 64-bit keys in about nine bits each, with no false negatives.

Each key has one cell in each of three neighbouring segments of a table; the cells of a
key that is in the set combine to its fingerprint. About one other key in 256 passes too.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEAD = struct.Struct("<QII")


def _hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys ^ np.uint64(seed)
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _cells(h: np.ndarray, length: int, segments: int) -> np.ndarray:
    """The three cells of each key, by rows."""
    first = ((h >> np.uint64(32)) * np.uint64(segments * length)) >> np.uint64(32)
    inside = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ ((h >> np.uint64(16)) & inside)
    third = (first + np.uint64(2 * length)) ^ (h & inside)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(29))) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter of the given keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    length = 2 ** min(18, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(n))
    segments = max(1, math.ceil(room / length) - 2)
    for seed in range(1, 1000):
        h = _hashes(keys, seed)
        cells = _cells(h, length, segments)
        order = _peel(cells, (segments + 2) * length)
        if order is None:
            continue
        table = np.zeros((segments + 2) * length, np.uint8)
        prints = _fingerprints(h)
        for key, cell in reversed(order):
            a, b, c = cells[:, key]
            table[cell] = prints[key] ^ table[a] ^ table[b] ^ table[c]
        return _HEAD.pack(seed, length, segments) + table.tobytes()
    raise RuntimeError("no seed orders the keys")


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Take away keys that have a cell of their own, round by round; each round as (keys, own cells)."""
    n = cells.shape[1]
    held = np.bincount(cells.ravel(), minlength=size)
    total = np.bincount(cells.ravel(), weights=np.tile(np.arange(n, dtype=float), 3), minlength=size).astype(np.int64)
    rounds, left, own = [], n, np.flatnonzero(held == 1)
    while len(own):
        keys, at = np.unique(total[own], return_index=True)
        own = own[at]
        rounds.append((keys, own))
        left -= len(keys)
        touched = cells[:, keys].ravel()
        np.subtract.at(held, touched, 1)
        np.subtract.at(total, touched, np.tile(keys, 3))
        own = np.unique(touched[held[touched] == 1])
    return None if left else rounds


def may_contain(made: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it; true for all keys that it was built from."""
    seed, length, segments = _HEAD.unpack_from(made)
    table = np.frombuffer(made, np.uint8, offset=_HEAD.size)
    h = _hashes(keys.astype(np.uint64), seed)
    a, b, c = _cells(h, length, segments)
    return (table[a] ^ table[b] ^ table[c]) == _fingerprints(h)
