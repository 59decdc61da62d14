"""Words and word shingles of whole text columns, as 64-bit hashes in numpy.

Operators that compare documents by their words run inside ``mapInArrow``. The
functions here work on the UTF-8 bytes of many texts at once, so no Python
object is made per word. Texts are taken in slices of a bounded number of
bytes; a text longer than that is a slice of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_RANDOM = np.random.default_rng(20240521)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C13)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_ALL = np.arange(256)
#: ASCII digits and letters, and every byte of a character beyond ASCII.
ALPHANUMERIC = (_ALL >= 0x80) | ((_ALL >= 48) & (_ALL <= 57)) | ((_ALL >= 65) & (_ALL <= 90)) | ((_ALL >= 97) & (_ALL <= 122))
#: Everything but ASCII white space.
NOT_SPACE = ~((_ALL == 0x20) | ((_ALL >= 9) & (_ALL <= 13)))


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of every text; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), offsets


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first and last-plus-one row, their bytes, their offsets from 0."""
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Maximal runs of the bytes in ``kind`` within each text, hashed with A-Z lower-cased."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[cuts] = inside[cuts + 1]
    closes[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, offsets)
    return Words(hash_runs(_LOWER[data[inside[1:-1]]], ends - starts), first, starts, ends)


def hash_runs(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each of the runs that the byte codes consist of."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    begins = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    place = np.arange(len(codes)) - np.repeat(begins, lengths)
    weights = powers[place]
    del place
    weights *= _BYTE_CODES[codes]
    return mix(np.add.reduceat(weights, begins))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the index of its first word.

    A text of fewer words, but not none, gives one shingle of all its words.
    """
    counts, n = words.counts(), len(words.hashes)
    span = np.minimum(np.repeat(counts, counts), size)
    at = np.arange(n)
    whole = at + span <= np.repeat(words.first[1:], counts)
    at, span = at[whole], span[whole]
    total = span.astype(np.uint64)
    for place in range(min(size, int(counts.max(initial=0)))):
        part = words.hashes[np.minimum(at + place, n - 1)] * _PLACES[place % 64]
        total += np.where(place < span, part, np.uint64(0))
    return mix(total), at


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all members of the runs, one run after another."""
    begins = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - begins, lengths)


def distinct_per_text(hashes: np.ndarray, texts: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of every text and the offset of each text's first one."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[keep], np.searchsorted(texts[keep], np.arange(n_texts + 1))
