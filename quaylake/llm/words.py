"""Words and word shingles of whole text columns, found on their UTF-8 bytes with numpy.

A task gets its rows as Arrow batches. ``text_slices`` cuts them into runs of a few megabytes, so
that memory stays bounded whatever the batch holds; only a single text beyond that size
is held alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

#: A-Z become a-z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of lower-case letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            powers = np.full(size, base, dtype=np.uint64)
            powers[0] = 1
            made.append(np.cumprod(powers, dtype=np.uint64))
        if size > 4 * SLICE_BYTES:  # one very long text; don't keep its powers
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


@dataclass
class Words:
    """Words of consecutive texts: word i is ``data[offsets[i]:offsets[i + 1]]``, and text t has
    the words from ``first[t]`` up to ``first[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    def substring_hashes(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function for 64-bit hashes of ``data[begin:end]``; equal bytes have equal hashes."""
        power, inverse = _powers_up_to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[:len(self.data)],
                  out=sums[1:])

        def hashes(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
        return hashes

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.substring_hashes()(self.offsets[:-1], self.offsets[1:])


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``SLICE_BYTES`` of text; a longer text is alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if row > start and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += int(size)
    if start < len(sizes):
        yield batch.slice(start)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Lower-case A-Z and split each text at the bytes outside ``word_bytes``; null has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    inside = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    starts[begins] = inside[begins]
    kept_starts = np.flatnonzero(starts[inside])
    data = data[inside]
    return Words(data, np.append(kept_starts, len(data)),
                 np.searchsorted(np.flatnonzero(starts), ends))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` consecutive words, their byte lengths, and where texts begin.

    A text with fewer words, but not none, has its whole sequence as its one shingle.
    """
    hashes, first = words.hashes(), words.first
    n = len(hashes)
    factor = np.uint64(0xD6E8FEB86659FD93)
    runs = np.zeros(n, dtype=np.uint64)
    for shift in range(size):
        whole = max(n - shift, 0)
        runs[:whole] = runs[:whole] * factor + hashes[shift:]
    ends = np.minimum(np.arange(n) + size, n)
    valid = np.ones(n, dtype=bool)
    for back in range(1, size):
        last = first[1:] - back
        valid[last[last >= first[:-1]]] = False
    counts = np.diff(first)
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        begin, end = first[text], first[text + 1]
        run = np.uint64(end - begin)
        with np.errstate(over="ignore"):
            for value in hashes[begin:end]:
                run = run * factor + value
        runs[begin], ends[begin], valid[begin] = run, end, True
    lengths = words.offsets[ends] - words.offsets[:-1]
    starts = np.concatenate([[0], np.cumsum(valid)])[first]
    return mix(runs[valid]), lengths[valid], starts
