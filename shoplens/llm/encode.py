"""Token ids of whole texts by a stored tokenizer, with repeated words encoded once.

A byte-level tokenizer splits a text into words first and encodes each word by itself. A
text can therefore be cut wherever a new word must begin, and a piece seen before needs no
second encoding. On prose this takes a fraction of the time of encoding every text anew,
and gives the same ids.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoplens.llm.buffers import flat_bytes, random_words, run_hashes

SPACE, LETTER, MARK = 1, 2, 3
# Pieces remembered by one process; beyond it the memory starts afresh.
REMEMBERED = 1_500_000


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    for code in range(0x21, 0x7F):
        kinds[code] = LETTER if chr(code).isalpha() else MARK
    kinds[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = SPACE
    return kinds


KINDS = _kinds()
PLAIN_MARK = np.array([KINDS[c] == MARK and not chr(c).isdigit() for c in range(256)])
# Second-last bytes of the white-space characters beyond ASCII.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer always begins a new word.

    These are: where white space follows something else, and where an ASCII mark follows an
    ASCII letter. Beyond ASCII, only characters that can't be white space count.
    """
    first = np.zeros(len(data), bool)
    kind = KINDS[data]
    solid = kind[:-1] >= LETTER
    solid[1:] |= (data[1:-1] >= 0x80) & ~WIDE_SPACE[data[:-2]]
    first[1:] = (kind[1:] == SPACE) & solid | PLAIN_MARK[data[1:]] & (kind[:-1] == LETTER)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(first)


class Encoder:
    """Encodes columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        # Pieces hold no special token; this keeps one from forming where two of them are joined.
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.added = [x["content"].encode() for x in spec.get("added_tokens") or []]
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
            and not (spec.get("truncation") or spec.get("padding"))
        )
        # A byte-level vocabulary writes each byte as one character.
        self.width = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.width[i] = len(token)
        self._forget()

    @cached_property
    def whole(self) -> Tokenizer:
        """The tokenizer as it is, for texts that aren't cut; few processes need it."""
        return Tokenizer.from_file(self.path)

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.checks = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (and the last's end)."""
        data, offsets = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if not self.by_piece:
            return self._plain(texts)
        special = self._with_added_tokens(data, offsets)
        if len(special):
            return self._apart(texts, special)
        first = piece_starts(data, offsets)
        lengths = np.diff(np.append(first, len(data)))
        keys = run_hashes(random_words(11, 256)[data], first, lengths, 12)
        checks = run_hashes(random_words(13, 256)[data], first, lengths, 14)
        unique, at, back = np.unique(keys, return_index=True, return_inverse=True)
        if (checks[at][back] != checks).any() or not self._learn(data, unique, checks[at], first[at], lengths[at]):
            return self._plain(texts)  # two pieces share a hash
        entry = np.searchsorted(self.keys, unique)[back]
        counts = self.counts[entry]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[entry] - (ends - counts), counts)]
        return ids, np.append(0, ends)[np.searchsorted(first, offsets)]

    def _with_added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The texts that contain the name of a special token, which has an id of its own."""
        joined, found = data.tobytes(), []
        for name in self.added:
            at = joined.find(name)
            while at >= 0:
                found.append(int(np.searchsorted(offsets, at, side="right")) - 1)
                at = joined.find(name, int(offsets[found[-1] + 1]))
        return np.unique(np.array(found, np.int64))

    def _apart(self, texts: pa.Array, special: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the given texts as they are, and all others by piece."""
        is_special = np.zeros(len(texts), bool)
        is_special[special] = True
        rest, starts = self.encode(pc.if_else(pa.array(is_special), "", texts))
        own, own_starts = self._plain(texts.take(pa.array(special)))
        parts, done = [], 0
        for k, row in enumerate(special):
            parts += [rest[done : starts[row]], own[own_starts[k] : own_starts[k + 1]]]
            done = starts[row]
        counts = np.diff(starts)
        counts[special] = np.diff(own_starts)
        return np.concatenate([*parts, rest[done:]]), np.append(0, np.cumsum(counts))

    def _learn(self, data, keys, checks, starts, lengths) -> bool:
        """Encode the pieces not seen before; False if a known piece has another's hash."""
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        if (self.checks[at[known]] != checks[known]).any():
            return False
        new = np.flatnonzero(~known)
        if not len(new):
            return True
        # The new pieces in a row are again a text that is cut where words begin.
        new = new[np.argsort(starts[new])]
        size = lengths[new]
        ends = np.cumsum(size)
        joined = data[np.arange(ends[-1]) + np.repeat(starts[new] - (ends - size), size)].tobytes()
        opens_with_space = KINDS[data[starts[new]]] == SPACE
        ids, first = self._joined(joined, ends, opens_with_space)
        order = np.argsort(np.concatenate([self.keys, keys[new]]), kind="stable")
        counts = np.diff(np.append(first, len(ids)))
        self.starts = np.concatenate([self.starts, first + len(self.ids)])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.checks = np.concatenate([self.checks, checks[new]])[order]
        self.keys = np.concatenate([self.keys, keys[new]])[order]
        self.ids = np.concatenate([self.ids, ids])
        return True

    def _joined(self, joined: bytes, ends: np.ndarray, spaced: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces laid end to end, and the first id of each.

        A piece that opens with a space can follow another that doesn't end with one in the
        same text; the rest are encoded as texts of their own.
        """
        begins = np.append(0, ends[:-1])
        last = np.frombuffer(joined, np.uint8)[ends - 1]
        follows = np.append(False, spaced[1:] & (KINDS[last[:-1]] >= LETTER))
        # Texts of a few thousand bytes suit the tokenizer best.
        follows &= begins // 4096 == np.append(0, begins[:-1] // 4096)
        cuts = np.append(begins[~follows], len(joined))
        texts = [joined[a:b].decode("utf-8") for a, b in zip(cuts[:-1], cuts[1:])]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        return ids, np.searchsorted(np.append(0, np.cumsum(self.width[ids])), begins)

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self.whole.encode_batch_fast([x or "" for x in texts.to_pylist()], add_special_tokens=False)
        ids = [np.array(x.ids, np.uint32) for x in found]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.append(0, np.cumsum([len(x) for x in ids], dtype=np.int64))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; what it remembers serves later batches."""
    return Encoder(path)
