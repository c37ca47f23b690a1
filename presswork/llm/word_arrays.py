"""Find and hash the words of many texts at once with numpy, on Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Space and the ASCII controls 9 to 13 separate words.
SPACES = (32, 9, 10, 11, 12, 13)

#: Texts are scanned in stretches of about this many bytes, cut between words.
BLOCK_BYTES = 1 << 20


class Words(NamedTuple):
    """Words in one stretch: its bytes (0 for separators), where words start and end in it, and their texts' numbers."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def byte_table(separators: tuple[int, ...] = SPACES) -> np.ndarray:
    """For every byte the one to use: A-Z in lower case, 0 for a separator (a NUL byte counts as byte 1)."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[0] = 1
    table[list(separators)] = 0
    return table


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text, or a single longer one."""
    for batch in batches:
        size = np.cumsum([len(t) if t else 0 for t in map(lambda x: x.as_buffer(), batch.column(column))])
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(size, (size[at - 1] if at else 0) + max_bytes, side="right"))
            end = max(end, at + 1)
            yield batch.slice(at, end - at)
            at = end


def find_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """The words of all texts in order, stretch by stretch. A word never spans two texts or two stretches."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):  # go on to the next separator or text
            stop = int(offsets[np.searchsorted(offsets, end)])
            while end < stop:
                gap = np.flatnonzero(table[data[end : min(end + 4096, stop)]] == 0)
                end = end + int(gap[0]) if len(gap) else min(end + 4096, stop)
                if len(gap):
                    break
        part = table[data[at:end]]
        inside = part != 0
        first = np.zeros(end - at + 1, bool)
        first[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, side="right")] - at] = True
        first[0] = first[-1] = True
        starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
        ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        yield Words(part, starts, ends, np.searchsorted(offsets, starts + at, side="right") - 1)
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2^64."""
    if len(_powers.get("up", ())) < size:
        size = max(size, BLOCK_BYTES + 8192)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, taken from running sums over the stretch."""
    up, down = _power_table(len(words.data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[words.data] * up[: len(words.data)])))
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts] + (words.ends - words.starts).astype(np.uint64))
