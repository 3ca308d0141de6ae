"""Hashes of all words of a batch of texts, computed on the UTF-8 bytes with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 4 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Letters, digits and all bytes of non-ASCII characters count as parts of words, every other byte separates them.
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bits over all bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _FACTOR
    return values ^ (values >> np.uint64(29))


def _hash_block(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words in ``data``; no word spans a position in ``breaks``."""
    inside = _WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    starts = np.flatnonzero(first[inside])
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    if not len(letters):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _FACTOR))
    return mix(np.add.reduceat(letters * powers[place], starts)), np.flatnonzero(first)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of ``texts`` without regard to case: all hashes in order, and where each text's words begin.

    The second array has one entry more than there are texts.  A null text has no words.  Long texts are
    worked on in blocks cut between words, so memory beside the result stays bounded.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    if isinstance(lower, pa.ChunkedArray):
        lower = lower.combine_chunks()
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    hashes, starts, at = [], [], int(offsets[0])
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        while end < len(data) and _WORD_BYTE[data[end]]:
            end += 1
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        found = _hash_block(data[at:end], inner)
        hashes.append(found[0])
        starts.append(found[1] + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(lower) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
