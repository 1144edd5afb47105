"""Words of a text as byte positions, found with array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. All of these are single bytes in UTF-8, so texts are scanned
without decoding them.
"""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(text: bytes | None, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words joined by single spaces, and where each word starts and ends in that.

    ``lower`` turns A-Z into a-z and leaves every other character alone.
    """
    data = np.frombuffer(text or b"", np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    first, last = edges[0::2], edges[1::2]
    keep = inside
    keep[last[:-1]] = True
    joined = data[keep]
    ends = np.cumsum(last - first + 1) - 1
    starts = ends - (last - first)
    joined[ends[:-1]] = 32
    return (_LOWER[joined] if lower else joined), starts, ends
