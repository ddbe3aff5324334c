"""Whole texts as byte arrays, so that numpy can work on many documents at once.

Spark hands a Python task its rows as Arrow columns. ``text_blocks`` cuts such a column
into blocks of about 256 KB (a longer text is a block of its own), each one array of
UTF-8 bytes in which a line feed ends every text. The helpers below find words and lines
in a block and hash them, without a Python loop over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII capitals map to small letters, all other bytes to themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Letters count in small form, and so do all bytes above ASCII; anything else is a blank.
LETTERS = np.full(256, 0x20, np.uint8)
LETTERS[128:] = np.arange(128, 256)
for _range in (range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1)):
    LETTERS[_range] = LOWER[_range]

_ODD = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class TextBlock:
    """``data`` holds the texts, each ended by a line feed; text i is data[bounds[i]:bounds[i + 1] - 1]."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of consecutive texts; a null text counts as empty."""
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        part = pc.binary_join_element_wise(texts[first:last], *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
        bounds = np.concatenate([[0], ends[first:last] - before])
        data = np.frombuffer(part.buffers()[2], np.uint8, count=int(bounds[-1]))
        yield TextBlock(data, bounds, first)
        first = last


def word_spans(block: TextBlock, blank: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the index of its first word (one more at the end)."""
    edges = np.flatnonzero(np.diff(~blank[block.data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, block.bounds)


def line_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each line without its line feed, and the index of each text's first line."""
    ends = np.flatnonzero(block.data == 0x0A)
    starts = np.concatenate([[0], ends[:-1] + 1])
    return starts, ends, np.searchsorted(starts, block.bounds)


def _powers_of(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class SpanHasher:
    """64-bit hashes of byte ranges by prefix sums of a polynomial, for ranges of any length."""

    def __init__(self) -> None:
        self._powers = np.ones(1, np.uint64)
        self._inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            size = max(size, BLOCK_BYTES + 1)
            self._powers, self._inverse = _powers_of(_ODD, size), _powers_of(pow(_ODD, -1, 1 << 64), size)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._powers[: len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._inverse[starts])


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text, where text i owns values[firsts[i]:firsts[i + 1]]."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[firsts[1:]] - sums[firsts[:-1]]
