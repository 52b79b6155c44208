"""Word and shingle hashes of whole Arrow batches, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.Generator(np.random.PCG64(20240607))
#: One random 64-bit code per byte; capital ASCII letters share their small letter's.
_CODES = _random.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows holding about ``limit`` bytes of text each (one row at least)."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(run)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def ended_texts(texts: pa.Array, end: str) -> tuple[bytes, np.ndarray]:
    """All ``texts`` in one run of UTF-8 bytes, each followed by ``end``, and where each one's ends; null is empty."""
    wide = pa.large_string()
    joined = pc.binary_join_element_wise(texts.cast(wide).fill_null(""), pa.scalar("", wide), pa.scalar(end, wide))
    _, bounds, data = joined.buffers()
    ends = np.frombuffer(bounds, dtype=np.int64)[joined.offset + 1:joined.offset + len(joined) + 1]
    return data.to_pybytes()[:int(ends[-1])] if len(ends) else b"", ends


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, A-Z lower-cased, and each text's word offsets.

    Text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``; null texts own none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    raw = np.frombuffer(data, dtype=np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    bounds = bounds - first
    inside = ~_SPACE[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    opening = bounds[:-1][bounds[:-1] < len(raw)]
    starts[opening] = inside[opening]
    offsets = np.searchsorted(np.flatnonzero(starts), bounds)
    at = np.flatnonzero(starts[inside])
    if not len(at):
        return np.zeros(0, np.uint64), offsets
    codes = _CODES[raw[inside]]
    lengths = np.diff(at, append=len(codes))
    place = np.arange(len(codes)) - np.repeat(at, lengths)
    codes *= _powers_up_to(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, at)), offsets


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and each text's offsets.

    A text of fewer words has one shingle, its whole sequence; an empty text has none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    out_offsets = np.concatenate(([0], np.cumsum(made)))
    out = np.empty(out_offsets[-1], dtype=np.uint64)
    if len(words) >= size:
        rolled = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for i in range(size):
            rolled = rolled * _BASE + words[i:len(words) - size + 1 + i]
        long = counts >= size
        within = np.repeat(offsets[:-1][long] - out_offsets[:-1][long], made[long])
        target = np.repeat(long, made)
        out[target] = mix(rolled[np.flatnonzero(target) + within])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[i])
        for word in words[offsets[i]:offsets[i + 1]]:
            value = np.uint64((int(value) * int(_STEP) + int(word)) & 0xFFFFFFFFFFFFFFFF)
        out[out_offsets[i]] = mix(np.array([value]))[0]
    return out, out_offsets
