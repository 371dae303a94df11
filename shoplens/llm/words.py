"""Words of many texts at once, as places in their bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Words(NamedTuple):
    """The words of all texts in a row: where each starts and ends, and each text's first word.

    ``first`` has one entry more than there are texts, the number of all words.
    """

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def of_text(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Runs of bytes that belong to words; a word ends where its text does.

    ``data`` and ``offsets`` are those of :func:`shoplens.llm.buffers.flat_bytes`; ``inside``
    says for each of the 256 byte values whether it is part of a word.
    """
    member = inside[data]
    opens, closes = member.copy(), member.copy()
    opens[1:] &= ~member[:-1]
    closes[:-1] &= ~member[1:]
    filled = np.diff(offsets) > 0
    begins, last = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[begins] = member[begins]
    closes[last] = member[last]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words one after the other, each followed by one space, and where each starts (and the last ends)."""
    sizes = ends - starts + 1
    places = np.append(0, np.cumsum(sizes))
    out = np.append(data, np.uint8(0x20))[np.arange(places[-1]) + np.repeat(starts - places[:-1], sizes)]
    out[places[1:] - 1] = 0x20
    return out, places


def joined_words(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """For each text its words marked in ``kept``, joined by one space."""
    out, places = spaced_words(data, words.starts[kept], words.ends[kept])
    count = np.append(0, np.cumsum(kept))[words.first]
    begins, stops = places[count[:-1]], places[count[1:]]
    # The space after a text's last word isn't part of it.
    stops = np.where(count[1:] > count[:-1], stops - 1, stops)
    solid = np.ones(len(out), bool)
    solid[stops[count[1:] > count[:-1]]] = False
    offsets = np.append(0, np.cumsum(stops - begins))
    return pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[solid])])
