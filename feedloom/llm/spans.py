"""Words, lines and windows of many texts at once, as NumPy arrays.

An Arrow text column is one run of UTF-8 bytes with document borders.  Every
separator used here is an ASCII byte, so words are cut and hashed on the bytes
themselves, for a whole block of documents in a few array passes.

A hash is a 64-bit polynomial hash of the bytes (or of the word hashes, for a
window), so that any span's hash is a difference of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BYTE = np.arange(256)
# White space: blank and the control characters from tab to carriage return.
BLANK = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))
# Every ASCII character that is neither a letter nor a digit; used on lower-cased text,
# where the upper-case letters are letters too.
PUNCTUATION = (_BYTE < 0x80) & ~(
    ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
    | ((_BYTE >= 0x41) & (_BYTE <= 0x5A))
)
LINE_END = _BYTE == 0x0A

_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_PLAIN = mixed(np.arange(1, 257, dtype=np.uint64))
_LOWER = _PLAIN.copy()
_LOWER[0x41:0x5B] = _PLAIN[0x61:0x7B]


class _Powers:
    """Powers of the hash multiplier and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            grown = max(size, 2 * len(cls.up))
            for name, factor in (("up", _STEP), ("down", _UNSTEP)):
                steps = np.full(grown, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:size], cls.down[:size]


def _sums(values: np.ndarray) -> np.ndarray:
    up, _ = _Powers.of(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return sums


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``starts`` up to ``ends``, from their running sums."""
    _, down = _Powers.of(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some whole documents: their bytes, and where each one starts and ends."""

    first: int
    data: np.ndarray
    borders: np.ndarray

    def __len__(self) -> int:
        return len(self.borders) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.borders[i]:self.borders[i + 1]].tobytes()


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole documents of about ``size`` bytes.

    A null text counts as empty.  A document longer than ``size`` is a block of
    its own, so memory is bounded by the longest document.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, raw = texts.buffers()
    borders = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(borders, borders[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        low, high = borders[first], borders[last]
        yield Block(first, data[low:high], borders[first:last + 1] - low)
        first = last


@dataclass
class Spans:
    """Parts of a block's documents in text order: words, lines or single bytes.

    ``firsts[d]`` is the index of document d's first part; the last entry is
    their number.  ``hashes`` are 64-bit hashes of the parts' contents.
    """

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())


def words(block: Block, separators: np.ndarray = BLANK, lower: bool = False) -> Spans:
    """The longest runs of bytes outside ``separators``, within each document."""
    inside = ~separators[block.data]
    before = np.zeros_like(inside)
    after = np.zeros_like(inside)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    inner = block.borders[(block.borders > 0) & (block.borders < len(inside))]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = _sums((_LOWER if lower else _PLAIN)[block.data])
    return Spans(starts, ends, np.searchsorted(starts, block.borders), between(sums, starts, ends))


def lines(block: Block) -> Spans:
    """The parts between line ends, empty ones included; an empty text has one."""
    cuts = np.flatnonzero(LINE_END[block.data])
    starts = np.sort(np.concatenate([block.borders[:-1], cuts + 1]))
    ends = np.sort(np.concatenate([cuts, block.borders[1:]]))
    owners = np.searchsorted(cuts, block.borders)
    return Spans(starts, ends, owners + np.arange(len(block) + 1), between(_sums(_PLAIN[block.data]), starts, ends))


def single_bytes(block: Block) -> Spans:
    """Every byte as a part of its own."""
    at = np.arange(len(block.data))
    return Spans(at, at + 1, block.borders, _PLAIN[block.data])


def span_hashes(parts: Spans, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the sequences of parts from ``starts`` up to ``ends``."""
    return between(_sums(parts.hashes), starts, ends)


def running_sums(parts: Spans) -> np.ndarray:
    """Sums over the parts' hashes, from which ``between`` takes the hash of any run of parts."""
    return _sums(parts.hashes)


def run_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` parts from each part on, as ``span_hashes`` gives it."""
    _, down = _Powers.of(len(sums))
    return mixed((sums[length:] - sums[:-length]) * down[:len(sums) - length] + np.uint64(length))


def windows(parts: Spans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First part and hash of every run of ``length`` parts inside one document."""
    last = np.maximum(parts.firsts[1:] - length + 1, parts.firsts[:-1])
    counts = last - parts.firsts[:-1]
    starts = np.arange(counts.sum()) + np.repeat(parts.firsts[:-1] - (np.cumsum(counts) - counts), counts)
    return starts, span_hashes(parts, starts, starts + length)


def covered(size: int, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Which of ``size`` parts lie in a window that starts at one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def per_document(parts: Spans, flags: np.ndarray) -> np.ndarray:
    """How many of each document's parts are flagged."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[parts.firsts[1:]] - sums[parts.firsts[:-1]]
