"""Vectorised word hashing: words are runs of bytes outside ``[\\x20\\x09-\\x0D]``, A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from leavewise.llm.tables import mixed

# Every byte takes several 64-bit numbers while it is hashed, in each worker at once.
CHUNK_BYTES = 1 << 18


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for t in texts:
        b = t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b""
        if chunk and size + len(b) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(b)
        size += len(b) + 1
    if chunk:
        yield chunk


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text its words' 64-bit hashes, in order; null and blank texts have none.

    Texts are hashed about 256 kB at a time, so memory follows the longest text.
    """
    for chunk in _chunks(texts):
        yield from _hash_chunk(chunk)


def _hash_chunk(chunk: list[bytes]) -> Iterator[np.ndarray]:
    b = np.frombuffer(b" ".join(chunk) + b" ", np.uint8)
    inside = ~((b == 32) | ((b >= 9) & (b <= 13)))
    b = np.where((b >= 65) & (b <= 90), b + 32, b)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    # A multilinear hash: each byte times a fixed random odd number of its place in the word.
    at = np.arange(len(b)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(b)]))))
    at[~inside] = 0
    places = mixed(np.arange(1, int(lengths.max(initial=0)) + 2, dtype=np.uint64)) | np.uint64(1)
    terms = np.where(inside, (b.astype(np.uint64) + np.uint64(1)) * places[at], np.uint64(0))
    hashes = mixed(np.add.reduceat(terms, starts) + lengths.astype(np.uint64)) if len(starts) else np.empty(0, np.uint64)
    bounds = np.cumsum([0] + [len(t) + 1 for t in chunk])
    cuts = np.searchsorted(starts, bounds)
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        yield hashes[lo:hi]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words make one shingle, none make none."""
    if len(hashes) == 0:
        return hashes
    n = max(1, len(hashes) - size + 1)
    out = np.full(n, min(len(hashes), size), np.uint64)
    for k in range(min(size, len(hashes))):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return np.unique(out)
