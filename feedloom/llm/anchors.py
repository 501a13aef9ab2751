"""Group the windows of a text by the rarest-looking short run inside each one.

Of all runs of ``inner`` parts in a window, the one with the smallest hash is the
window's anchor (the first of equal ones).  Equal windows have equal anchors, and
consecutive windows mostly share one, so a text has far fewer anchors than
windows.  Windows in a row with the same anchor form a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from feedloom.llm.spans import Spans, between, run_hashes, running_sums

_PLACE = np.uint64((1 << 30) - 1)


@dataclass
class Groups:
    """First and last window start of each group, its anchor's hash and its whole text's hash."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    path: np.ndarray


def window_starts(parts: Spans, length: int) -> np.ndarray:
    """First part of every window of ``length`` parts that lies within one document."""
    ends = np.maximum(parts.firsts[1:] - length + 1, parts.firsts[:-1])
    return ranges(parts.firsts[:-1], ends - parts.firsts[:-1])


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


def window_groups(parts: Spans, length: int, inner: int, starts: np.ndarray | None = None,
                  apart: np.ndarray | None = None) -> Groups:
    """The groups of the windows at ``starts``, by default all of them.

    Windows with different values in ``apart`` are never in one group.
    """
    starts = window_starts(parts, length) if starts is None else starts
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Groups(none, none, none.astype(np.uint64), none.astype(np.uint64))
    sums = running_sums(parts)
    hashes = run_hashes(sums, inner)
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = length - inner + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchors = (least[starts] & _PLACE).astype(np.int64)
    new = np.append(True, anchors[1:] != anchors[:-1])
    if apart is not None:
        new[1:] |= apart[1:] != apart[:-1]
    first = starts[new]
    last = np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1])
    return Groups(first, last, hashes[anchors[new]], between(sums, first, last + length))
