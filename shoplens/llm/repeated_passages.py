"""Removal of long passages that occur more than once in a corpus, exact to the byte.

A byte goes if some string of 400 bytes that covers it also starts anywhere else, in the same
document or another.

Equal strings are found as in a suffix array that is built column by column for many texts at
once: every round takes one more symbol of each text, sorts the texts anew by it, and updates
how far each text agrees with its neighbour (Bauer, Cox and Rosone 2013; Cox and others 2016).
Over whole documents this takes as many rounds as the longest has bytes. So the texts here are
short passages around anchors. An anchor is the least of the hashed 32-byte strings within a
window of 400 bytes; equal windows have equal anchors, so only passages that share their anchor
with another can hold a repeated string, and they are already aligned.
"""

from __future__ import annotations


from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.buffers import flat_bytes, mixed, random_words, slices, whole_groups
from shoplens.llm.shared import documents, stored

LENGTH, ANCHOR = 400, 32
BEFORE = LENGTH - ANCHOR
WIDTH = BEFORE + LENGTH
ENDED = 0xFF  # never a byte of UTF-8 text
PLACES = random_words(31, ANCHOR // 8)
# Passages sorted together; an anchor with more of them has its windows counted instead.
TOGETHER = 20_000


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all 400-byte windows that lie within a text."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.repeat(offsets[1:], np.diff(offsets))[:count] - np.arange(count) >= LENGTH
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data), "<u8", padded, strides=(1,))
    size = len(data) - ANCHOR + 1
    hashes = np.zeros(size, np.uint64)
    for k, factor in enumerate(PLACES):
        hashes += eights[8 * k : 8 * k + size] * factor
    hashes = mixed(hashes)
    # The least value of each window, with its place in the lower bits; the first of equals wins.
    window, low = BEFORE + 1, np.uint64(2**31 - 1)
    keyed = np.full(-(-size // window) * window, np.uint64(2**64 - 1))
    keyed[:size] = hashes & ~low | np.arange(size, dtype=np.uint64)
    blocks = keyed.reshape(-1, window)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(down[:count], up[window - 1 : window - 1 + count])
    places = np.unique((least[inside] & low).astype(np.int64))
    return places, hashes[places]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            data, offsets = flat_bytes(rows.column("text"))
            places, hashes = anchors(data, offsets)
            row = np.searchsorted(offsets, places, side="right") - 1
            ids = rows.column("doc_id").take(pa.array(row))
            yield pa.RecordBatch.from_arrays([ids, pa.array(places - offsets[row]), pa.array(hashes.view(np.int64))], ["doc_id", "place", "anchor"])


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passage around each anchor. Of equal passages in one document one goes on, and all are
    repeated as a whole; this keeps a long run of one character short."""
    for batch in batches:
        for rows in slices(batch, "text"):
            out = []
            for doc_id, text, places in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                text, seen = text.encode(), {}
                for place in places:
                    part = text[max(0, place - BEFORE) : place + LENGTH]
                    left = b"\xff" * max(0, BEFORE - place)
                    key = xxhash.xxh3_128_digest(left + part)
                    if key in seen:
                        out += [(doc_id, x, None, None) for x in {place, seen[key]}]
                    else:
                        seen[key] = place
                        anchor = int.from_bytes(text[place : place + ANCHOR][:8], "little", signed=True) ^ xxhash.xxh64_intdigest(text[place : place + ANCHOR]) >> 1
                        out.append((doc_id, place, anchor, left + part))
                if len(out) > 5_000:
                    yield _passages(out)
                    out = []
            if out:
                yield _passages(out)


def _passages(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["doc_id", "place", "anchor", "passage"])


def repeated_windows(columns: np.ndarray) -> np.ndarray:
    """Which 400-byte windows of aligned texts occur in another of them.

    ``columns``: one row for each place, one column for each text. Returns for each window and
    text whether it is repeated.
    """
    width, count = columns.shape
    order, since = np.arange(count), np.zeros(count + 1, np.int64)
    repeated = np.zeros((width - LENGTH + 1, count), bool)
    for place in range(width):
        symbols = columns[place][order]
        turn = np.argsort(symbols, kind="stable")
        a, b = turn[:-1], turn[1:]
        # Texts agree since the latest difference among all that stood between them.
        now = since[turn]
        apart = np.flatnonzero(b != a + 1)
        if len(apart):
            spans = np.column_stack([a[apart] + 1, b[apart] + 1]).ravel()
            same = symbols[a[apart]] == symbols[b[apart]]
            spans = spans.reshape(-1, 2)[same].ravel()
            if len(spans):
                now[apart[same] + 1] = np.maximum.reduceat(since, spans)[::2]
            now[apart[~same] + 1] = place + 1
        now[1:][symbols[a] != symbols[b]] = place + 1
        now[0] = place + 1
        order, since = order[turn], np.append(now, 0)
        if place >= LENGTH - 1:
            like_last = now <= place + 1 - LENGTH
            repeated[place - LENGTH + 1, order] = like_last | np.append(like_last[1:], False)
    return repeated


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare passages that arrive sorted by ``anchor``, many groups at a time."""

    def judged(rows: pa.Table) -> pa.RecordBatch:
        passages = rows["passage"].to_pylist()
        texts = np.frombuffer(b"".join(x.ljust(WIDTH, b"\xff") for x in passages), np.uint8).reshape(-1, WIDTH)
        repeated = repeated_windows(np.ascontiguousarray(texts.T))
        # A window that leaves the document isn't one.
        ended = np.array([len(x) for x in passages])
        begun = (texts == ENDED)[:, :BEFORE].sum(axis=1)
        starts = np.arange(WIDTH - LENGTH + 1)[:, None]
        repeated &= (starts >= begun) & (starts + LENGTH <= ended)
        edges = np.diff(np.pad(repeated.T, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] - 1 + LENGTH
        base = rows["place"].to_numpy()[row] - BEFORE
        spans: list[list] = [[] for _ in passages]
        for k, x, y in zip(row.tolist(), (base + begin).tolist(), (base + end).tolist()):
            spans[k].append({"begin": x, "end": y})
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([rows["doc_id"].combine_chunks(), pa.array(spans, kind)], ["doc_id", "spans"])

    for rows in whole_groups(batches, ["anchor"], TOGETHER):
        yield judged(rows)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans, whole in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans", "whole"))):
            text = text.encode()
            merged: list[list[int]] = []
            for x in [{"begin": 0, "end": len(text)}] if whole else sorted(spans or [], key=lambda x: x["begin"]):
                if merged and x["begin"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], x["end"])
                else:
                    merged.append([x["begin"], x["end"]])
            ends = [0, *(x for y in merged for x in y), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
            rows.append((doc_id, len(text), merged, kept))
        types = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["doc_id", "n_bytes", "removed", "kept"])


def _crowded_spans(passages: DataFrame) -> DataFrame:
    """Repeated windows of anchors with very many passages, found by counting every window by itself.

    This spreads one common anchor over all tasks. Windows are told apart by 96 bits of hashes.
    """
    window = lambda begin: F.substring(F.col("passage"), begin + 1, F.lit(LENGTH))
    hashed = F.transform(F.sequence(F.lit(0), F.octet_length("passage") - LENGTH), lambda x: F.struct(x.alias("begin"), F.xxhash64(window(x)).alias("h1"), F.hash(window(x)).alias("h2"), F.substring(F.col("passage"), x + 1, F.lit(1)).alias("opens")))
    windows = (
        passages.filter(F.octet_length("passage") >= LENGTH)
        .select("doc_id", "place", F.explode(hashed).alias("w"))
        .filter(F.col("w.opens") != F.lit(bytes([ENDED])))
        .select("doc_id", (F.col("place") - BEFORE + F.col("w.begin")).alias("begin"), "w.h1", "w.h2")
    )
    # A window around two anchors is listed twice, but begins at one place.
    place = F.struct("doc_id", "begin")
    repeated = windows.groupBy("h1", "h2").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a <> b")
    return windows.join(repeated, ["h1", "h2"], "left_semi").select("doc_id", F.struct("begin", (F.col("begin") + LENGTH).alias("end")).alias("span"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (begin and end of each run of
    removed bytes) and ``kept`` (the bytes left, which can begin or end within a character).

    A null text is empty. Documents that equal another, of 400 bytes or more, go as a whole; one
    of them is compared with the rest.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    long = texts.filter(F.octet_length("text") >= LENGTH)
    named = stored(long.select("doc_id", F.unhex(F.md5("text")).alias("name")), "texts")
    copied = named.groupBy("name").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    whole = stored(named.join(copied, "name").select("doc_id", "first").distinct(), "copies")

    found = stored(long.mapInArrow(_find_anchors, "doc_id long, place long, anchor long"), "anchors")
    single = found.join(whole.filter("doc_id <> first"), "doc_id", "left_anti")
    shared = single.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    places = single.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.sort_array(F.collect_list("place")).alias("places"))
    passages = stored(
        long.join(places, "doc_id").mapInArrow(_cut_passages, "doc_id long, place long, anchor long, passage binary"), "passages"
    )

    span = F.struct(F.greatest(F.col("place") - BEFORE, F.lit(0)).alias("begin"), (F.col("place") + LENGTH).alias("end"))
    sizes = long.select("doc_id", F.octet_length("text").cast("long").alias("size"))
    spans = [passages.filter("passage is null").join(sizes, "doc_id").select("doc_id", F.struct(span["begin"].alias("begin"), F.least(span["end"], "size").alias("end")).alias("span"))]
    left = passages.filter("passage is not null")
    crowded = stored(left.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > TOGETHER), "crowded")
    compared = (
        left.join(crowded, "anchor", "left_anti")
        .select("doc_id", "place", "anchor", "passage")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare, "doc_id long, spans array<struct<begin:long,end:long>>")
    )
    spans.append(compared.select("doc_id", F.explode("spans").alias("span")))
    spans.append(_crowded_spans(left.join(crowded, "anchor", "left_semi")))

    every = spans[0]
    for x in spans[1:]:
        every = every.unionByName(x)
    by_doc = every.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    marked = texts.join(by_doc, "doc_id", "left").join(whole.select("doc_id", F.lit(True).alias("whole")), "doc_id", "left")
    return marked.select("doc_id", "text", "spans", F.coalesce("whole", F.lit(False)).alias("whole")).mapInArrow(
        _remove, "doc_id long, n_bytes long, removed array<array<long>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are gone."""
    out = drop_repeated_passages(documents(spark, folder))
    return out.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        # A removed passage can begin or end within a character; what is left of one is marked.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
