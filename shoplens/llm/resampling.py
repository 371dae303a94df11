"""Importance resampling: drawing the documents of a corpus that resemble a target collection.

Both collections are described by how often each hashed word or short word sequence occurs. A
sequence that is commoner in the target than in the corpus gains, one that is rarer loses. A
document's weight is the sum over its sequences, and adding random Gumbel noise to the weights and
taking the highest draws documents with a probability that grows with them. (Xie and others: Data
Selection for Language Models via Importance Resampling, 2023.)

Web text repeats itself: menus, notices and copied pages are the same lines again and again. Texts
are therefore cut at line ends, and each distinct line is taken apart once. Its counts are
multiplied by how often it occurs, and its weight is looked up wherever it stands. Sequences that
run over a line end are counted by themselves.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.buffers import flat_bytes, slices
from shoplens.llm.shared import documents, numbered, stored
from shoplens.llm.words import Words, find_words, spaced_words

BUCKETS = 10_000
# Words are runs of digits, letters and anything beyond ASCII, in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])
# What one byte does to a CRC-32, for each value of its lowest byte.
CRC_STEPS = np.array([zlib.crc32(bytes([0xFF ^ x])) ^ 0xFF000000 for x in range(256)], np.uint32)
# Longer sequences are handed to zlib one by one.
LONG = 64


def slice_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice of ``data``."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    order = order[np.searchsorted(-sizes[order], -LONG) :]
    begins, ascending = starts[order], sizes[order][::-1]
    crcs = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(int(ascending[-1]) if len(order) else 0):
        more = len(order) - np.searchsorted(ascending, k, side="right")
        crcs[:more] = CRC_STEPS[(crcs[:more] ^ data[begins[:more] + k]) & np.uint32(0xFF)] ^ crcs[:more] >> np.uint32(8)
    out = np.zeros(len(starts), np.uint32)
    out[order] = ~crcs
    for i in np.flatnonzero(sizes > LONG):
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes())
    return out


def text_features(texts: pa.Array, longest: int, buckets: int, crossing: bool) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of all texts, and the text and bucket of every sequence of up to ``longest`` words.

    With ``crossing`` only of those that run over a line end.
    """
    data, offsets = flat_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, IN_WORD)
    spaced, places = spaced_words(data, words.starts, words.ends)
    text = words.of_text()
    line = np.searchsorted(np.flatnonzero(data == 0x0A), words.starts) if crossing else text
    owners, hashed = [], []
    for size in range(1, longest + 1):
        a, b = np.arange(max(0, len(text) - size + 1)), np.arange(size - 1, max(len(text), size - 1))
        own = (text[a] == text[b]) & (line[a] != line[b] if crossing else True)
        owners.append(text[a[own]])
        hashed.append(slice_crcs(spaced, places[a[own]], places[b[own] + 1] - 1) % np.uint32(buckets))
    return words, np.concatenate(owners), np.concatenate(hashed)


def _features(longest: int, buckets: int, crossing: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each row's number of words and its features' buckets, in place of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words, owner, hashed = text_features(rows.column("text"), longest, buckets, crossing)
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=rows.num_rows)))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashed[np.argsort(owner, kind="stable")].astype(np.int32)))
                kept = [c for c in rows.schema.names if c != "text"]
                n_words = np.zeros(rows.num_rows, np.int64) if crossing else np.diff(words.first)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(n_words), lists], [*kept, "n_words", "features"])

    return run


def _bucket_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in all rows together, every row counted ``times`` times."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        lists = batch.column("features")
        times = np.repeat(batch.column("times").to_numpy(), lists.value_lengths().to_numpy())
        sums = np.bincount(lists.flatten().to_numpy(), times, len(total)).astype(np.int64)
        sums[: len(total)] += total
        total = sums
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])


def _weights(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The number of features and the sum of their gains, in place of the features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column("features")
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            sums = np.append(0, np.cumsum(gains[lists.flatten().to_numpy()]))
            kept = [c for c in rows.schema.names if c != "features"]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))], [*kept, "n_features", "weight"])

    return run


def _line_key(line: Column) -> list[Column]:
    """Two independent hashes, which name a line."""
    return [F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2")]


class Features:
    """A collection's lines and line-crossing sequences as hashed features, each distinct line once."""

    def __init__(self, texts: DataFrame, longest: int, buckets: int):
        """``texts``: columns ``id`` and ``text``."""
        lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).filter("text <> ''")
        distinct = lines.groupBy("text").agg(F.count("*").alias("times")).select(*_line_key(F.col("text")), "times", "text")
        kind = "n_words long, features array<int>"
        self.texts = texts
        self.lines = stored(distinct.mapInArrow(_features(longest, buckets, False), f"h1 long, h2 long, times long, {kind}"), "lines")
        self.crossing = None
        if longest > 1:
            self.crossing = stored(texts.mapInArrow(_features(longest, buckets, True), f"id long, {kind}"), "crossing")

    def counts(self, buckets: int) -> np.ndarray:
        """How often each bucket occurs in the whole collection."""
        parts = self.lines.select("times", "features")
        if self.crossing:
            parts = parts.unionByName(self.crossing.select(F.lit(1).cast("long").alias("times"), "features"))
        # One row per bucket.
        rows = parts.mapInArrow(_bucket_sums, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
        out = np.zeros(buckets, np.int64)
        for bucket, n in rows:
            out[bucket] = n
        return out

    def weights(self, gains: np.ndarray) -> DataFrame:
        """One row per id: ``id``, ``n_words``, ``n_features`` and ``weight``."""
        numbers = "n_words long, n_features long, weight long"
        by_line = self.lines.select("h1", "h2", "n_words", "features").mapInArrow(_weights(gains), f"h1 long, h2 long, {numbers}")
        keys = F.transform(F.split("text", "\n"), lambda line: F.struct(*_line_key(line)))
        own = self.texts.select("id", F.explode_outer(keys).alias("key")).select("id", "key.*").join(by_line, ["h1", "h2"], "left").drop("h1", "h2")
        if self.crossing:
            own = own.unionByName(self.crossing.mapInArrow(_weights(gains), f"id long, {numbers}"))
        return own.groupBy("id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_words", "n_features", "weight")])


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight, in thousandths.

    The logarithm of its share of the target over its share of the corpus, every bucket counted
    once more than it occurs.
    """
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, min_words: int = 20, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """One row per ``doc_id``: ``n_features``, ``weight``, ``score`` and ``rank``, from 1, of the drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn. ``docs`` and
    ``target`` need a column ``text``; null and empty texts have no features and a weight of 0. Rows
    that share a ``doc_id``, or have none, count as one document with all their lines. The same
    rows and seed give the same draw.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    features = Features(texts, longest, buckets)
    wanted = Features(target.select(F.lit(0).cast("long").alias("id"), "text"), longest, buckets)
    gains = bucket_gains(features.counts(buckets), wanted.counts(buckets))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + F.lit(0.5)) / F.lit(4294967296.0))))
    scored = stored(features.weights(gains).withColumn("score", F.col("weight") + noise), "scores")
    able = scored.filter(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    rank = F.col("number") + 1
    ranked = numbered(able, F.desc("score"), F.asc_nulls_last("id")).withColumn("rank", F.when(rank <= drawn, rank)).drop("number")
    return ranked.unionByName(scored.filter(F.col("n_words") < min_words), allowMissingColumns=True).select(
        F.col("id").alias("doc_id"), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts, and all weights."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
