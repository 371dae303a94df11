"""Credentials in texts: known patterns, and formats learned from what the patterns find.

Patterns find a credential where it is announced (``password=...``) or has a known shape. The
values they find are examples of formats. For each kind, a probabilistic automaton is inferred
from its examples: a tree of all their prefixes, whose states are merged wherever the counts of
what follows are statistically alike (ALERGIA; Carrasco and Oncina, 1994). Another automaton learns
what ordinary long tokens of the corpus look like. Every other token is then scored by how much
likelier a format makes it than ordinary text does, so a key that lost its announcement is found.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, stored

KINDS = ("assign", "access", "hex")
# Letters match in either case; only A-Z and a-z, whatever the language.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Candidates: long tokens with letters and digits. Prose has few.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Examples that each format is learned from, at most.
EXAMPLES = 500
ALPHA = 0.05
# Ordinary tokens are words and names of some length; so many of each text can be drawn as examples.
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
OF_EACH_TEXT = 2
SPAN = "struct<kind:string,start:int,end:int,text:string>"
FOUND = f"doc_id long, spans array<{SPAN}>, tokens array<{SPAN}>, ordinary array<string>"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of every match, by start and then kind."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def outside(tokens: Iterator[re.Match], taken: list[tuple[str, int, int, str]]) -> Iterator[re.Match]:
    """The matches that touch no span; both come by their start."""
    k, end = 0, 0
    for m in tokens:
        while k < len(taken) and taken[k][1] < m.end():
            end = max(end, taken[k][2])
            k += 1
        if end <= m.start():
            yield m


def other_tokens(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long tokens with letters and digits outside of the spans already found."""
    return [("", m.start(), m.end(), m[0]) for m in outside(TOKEN.finditer(text), taken) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]


def ordinary_tokens(text: str, taken: list[tuple[str, int, int, str]], candidates: list[tuple[str, int, int, str]]) -> list[str]:
    """A few tokens that are neither in a span nor a candidate, drawn by their checksums."""
    found = {m[0] for m in outside(ORDINARY.finditer(text), taken)} - {x[3] for x in candidates}
    return heapq.nsmallest(OF_EACH_TEXT, found, key=lambda x: (zlib.crc32(x.encode()), x))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))
    named = lambda found: [dict(zip(("kind", "start", "end", "text"), x)) for x in found]
    for batch in batches:
        texts = [x or "" for x in batch.column("text").to_pylist()]
        found = [pattern_spans(x) for x in texts]
        tokens = [other_tokens(x, y) for x, y in zip(texts, found)]
        columns = [batch.column("doc_id"), pa.array(map(named, found), spans), pa.array(map(named, tokens), spans)]
        columns.append(pa.array(map(ordinary_tokens, texts, found, tokens), pa.list_(pa.string())))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "tokens", "ordinary"])


def symbols(text: str) -> list[str]:
    """The characters, and "" for the end."""
    return [*text, ""]


class Automaton:
    """A probabilistic automaton inferred from examples. States are numbers; 0 begins a text."""

    def __init__(self, examples: list[str], alpha: float = ALPHA):
        self.next: list[dict[str, int]] = [{}]
        self.counts: list[Counter] = [Counter()]
        for text in examples:
            state = 0
            for symbol in symbols(text):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append(Counter())
                state = self.next[state][symbol]
        self._merge(math.sqrt(0.5 * math.log(2 / alpha)))

    def _alike(self, a: int, b: int, bound: float) -> bool:
        """Whether all that follows two states can be chance draws from one (Hoeffding's bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            x, y = self.counts[a], self.counts[b]
            n, m = x.total(), y.total()
            if n and m and any(abs(x[s] / n - y[s] / m) > bound * (n**-0.5 + m**-0.5) for s in x | y):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree that begins at ``b`` to what follows ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a].update(self.counts[b])
            for symbol, state in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], state))
                else:
                    self.next[a][symbol] = state

    def _merge(self, bound: float) -> None:
        """Compare the most visited state next to the settled ones with each of them: merge or settle it."""
        settled = [0]
        while edge := [(r, s, t) for r in settled for s, t in self.next[r].items() if t not in settled]:
            parent, symbol, state = max(edge, key=lambda x: (self.counts[x[2]].total(), -x[2]))
            match = next((r for r in settled if self._alike(r, state, bound)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[parent][symbol] = match
                self._fold(match, state)
        self.next = [x if k in settled else {} for k, x in enumerate(self.next)]
        self.counts = [x if k in settled else Counter() for k, x in enumerate(self.counts)]
        while self.next and len(self.next) - 1 not in settled:
            self.next.pop(), self.counts.pop()

    def likelihood(self, text: str) -> float:
        """Mean log-likelihood per symbol; a symbol never seen in its place counts as rare."""
        state, total, read = 0, 0.0, symbols(text)
        for symbol in read:
            seen = self.counts[state] if state is not None else Counter()
            total += math.log((seen[symbol] + 0.01) / (seen.total() + 1))
            state = self.next[state].get(symbol) if state is not None else None
        return total / len(read)


class Formats(NamedTuple):
    """What credentials look like, by kind, what ordinary tokens look like, and how far a token must
    lean to a kind to count as one."""

    kinds: dict[str, Automaton]
    ordinary: Automaton
    least: dict[str, float]

    def kind_of(self, text: str) -> str | None:
        """The kind that explains a token best, if it does so clearly better than ordinary text."""
        usual = self.ordinary.likelihood(text)
        gains = {k: x.likelihood(text) - usual for k, x in self.kinds.items()}
        fitting = [k for k in gains if gains[k] >= self.least[k]]
        return max(fitting, key=gains.get, default=None)


def fit_formats(examples: dict[str, list[str]], ordinary: list[str]) -> Formats:
    """Learn from four fifths of all tokens and set each kind's threshold on the rest.

    It lies half way between what nearly all credentials reach and what hardly an ordinary token does.
    """
    held_out = lambda tokens: tokens[::5] if len(tokens) >= 5 else tokens
    learned = lambda tokens: [x for k, x in enumerate(tokens) if k % 5] if len(tokens) >= 5 else tokens
    usual = Automaton(learned(ordinary))
    kinds = {k: Automaton(learned(tokens)) for k, tokens in examples.items() if tokens}
    least = {}
    for k, x in kinds.items():
        gains = lambda tokens: [x.likelihood(t) - usual.likelihood(t) for t in held_out(tokens)]
        reached = float(np.quantile(gains(examples[k]), 0.02))
        chance = max(0.0, float(np.quantile(gains(ordinary), 0.999))) if ordinary else 0.0
        least[k] = max(chance, (reached + chance) / 2)
    return Formats(kinds, usual, least)


def learn_formats(found: DataFrame, examples: int = EXAMPLES) -> Formats:
    """Formats from up to ``examples`` distinct credentials of each kind, and four times as many
    ordinary tokens, all drawn by their hash."""
    drawn = lambda texts, most: [r[0] for r in texts.distinct().orderBy(F.xxhash64("text"), "text").limit(most).collect()]
    spans = found.select(F.explode("spans").alias("x")).select("x.kind", "x.text")
    return fit_formats(
        {k: drawn(spans.filter(F.col("kind") == k).select("text"), examples) for k in KINDS},
        drawn(found.select(F.explode("ordinary").alias("text")), 4 * examples),
    )


def find_secrets(docs: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``patterns`` and ``spans``.

    Both list kind, start and end (in characters, end exclusive) in order; ``patterns`` holds
    what the patterns match, ``spans`` also the tokens with a learned format. A null or empty
    text has none. A corpus without any match has no formats, and so nothing to add.
    """
    found = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, FOUND), "credentials")
    formats = learn_formats(found, examples)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = []
            for known, tokens in zip(batch.column("spans").to_pylist(), batch.column("tokens").to_pylist()):
                new = [x | {"kind": formats.kind_of(x["text"])} for x in tokens]
                merged = sorted(known + [x for x in new if x["kind"]], key=lambda x: (x["start"], KINDS.index(x["kind"])))
                every.append([{k: x[k] for k in ("kind", "start", "end")} for x in merged])
            known = [[{k: x[k] for k in ("kind", "start", "end")} for x in y] for y in batch.column("spans").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, spans), pa.array(every, spans)], ["doc_id", "patterns", "spans"])

    span = "array<struct<kind:string,start:int,end:int>>"
    return found.mapInArrow(judge, f"doc_id long, patterns {span}, spans {span}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: numbers by kind, a checksum of the patterns' finds, and all spans."""
    found = find_secrets(documents(spark, folder))
    joined = lambda c: F.array_join(F.transform(c, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.col("patterns.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("patterns"), 256).alias("base_sha256"), joined("spans").alias("spans"))
