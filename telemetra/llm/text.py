"""Vectorised text primitives that run inside Spark tasks.

Words are runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return. They are hashed from their UTF-8 bytes with fixed
constants, so that every worker gives the same word the same number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"
#: The same as a class of a regular expression.
WHITESPACE_CLASS = r"[\x20\x09-\x0D]"
#: A word, as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text worked on at once; a longer single text is taken alone.
CHUNK_BYTES = 1 << 20

_POWERS = 1 << 16


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte, and one for each place within a word.
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE = mixed(np.arange(1, _POWERS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in WHITESPACE]] = True


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of a batch with about ``CHUNK_BYTES`` of text, and their texts."""
    sizes = batch.column(column).cast(pa.large_string())
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1] if len(sizes) else np.zeros(1, np.int64)
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        part = batch.slice(start, stop - start)
        yield part, part.column(column).to_pylist()
        start = stop


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the words in each text."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if not len(joined):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    space = _IS_SPACE[joined]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    stops = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    letters = np.flatnonzero(~space)
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    terms = _BYTE[joined[letters]] * _PLACE[place % _POWERS]
    return mixed(np.add.reduceat(terms, first) + lengths.astype(np.uint64)), counts


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive items, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : n + k]
    return mixed(out)
