"""Splitting texts into the pieces that byte-level BPE encodes separately.

Gives the same pieces as this pattern, over many texts at once:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import numpy as np

from radlens.llm.words import gather_runs, hash_runs

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    first = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(0x110000)], np.uint8)
    kinds[first == ord("L")] = _LETTER
    kinds[first == ord("N")] = _NUMBER
    kinds[WHITE_SPACE] = _SPACE
    return kinds


@dataclass
class Pieces:
    """Distinct pieces of some texts, and which of them stands where."""

    hashes: np.ndarray
    at: np.ndarray
    lengths: np.ndarray
    order: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def bytes_of(self, which: np.ndarray) -> bytes:
        """The chosen distinct pieces, one after another."""
        return self.data[gather_runs(self.at[which], self.lengths[which])].tobytes()


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces start, in UTF-8 texts that lie at ``offsets``."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    place = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = np.append(_kinds()[points], 255)
    cut = np.zeros(n + 1, bool)  # where a text starts, and behind the last
    cut[np.searchsorted(place, offsets)] = True
    run = cut.copy()
    run[1:n] |= kind[1:n] != kind[:n - 1]
    start = run[:n].copy()

    # a run of white space before a visible character leaves it its last one
    last = np.flatnonzero((kind[:n] == _SPACE) & run[1:] & ~cut[1:])
    start[last] = True
    joined = last[points[last] == 0x20] + 1
    start[joined] = False

    # contractions: an apostrophe that starts a piece and stands alone before certain letters
    quote = np.flatnonzero((points == 0x27) & start & run[:n] & run[1:] & ~cut[1:])
    if len(quote):
        padded = np.append(points, [0, 0, 0])
        one = padded[quote + 1]
        two = np.where(cut[np.minimum(quote + 2, n)], 0, padded[quote + 2])
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b))] = 2
        quote, size = quote[size > 0], size[size > 0]
        start[quote + 1] = False
        after = quote + 1 + size
        start[after[after < n]] = True
    return place[start]


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Distinct pieces sorted by hash; ``order`` names the piece at every place of the texts."""
    starts = piece_starts(data, offsets)
    lengths = np.diff(np.append(starts, len(data)))
    hashes, at, order = np.unique(hash_runs(data, lengths), return_index=True, return_inverse=True)
    return Pieces(hashes, starts[at], lengths[at], order, np.searchsorted(starts, offsets), data)


def assemble(order: np.ndarray, counts: np.ndarray, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of whole texts from the codes of their distinct pieces, and each text's offset among them."""
    begins = np.cumsum(counts) - counts
    sizes = counts[order]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return codes[gather_runs(begins[order], sizes)], ends[first]
