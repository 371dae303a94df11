"""Near-duplicate documents by the overlap of their word sequences.

Two documents are linked if their sets of five-word sequences have a Jaccard similarity of at
least 0.75. Candidates come from similarity sketches, which agree in each place with the
probability of that similarity; every candidate is then checked on the full sets.

The sketch throws all sequences of a document into its bins, again and again with new hash
values, until no bin is empty. Earlier throws win over later ones, so a long document needs one
throw and a short one a few, and a last throw for each bin leaves none empty. (Dahlgaard,
Knudsen and Thorup: Fast Similarity Sketching, 2017.)
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.buffers import flat_bytes, mixed, random_words, run_hashes, slices
from shoplens.llm.components import connected_components
from shoplens.llm.shared import documents, free_name, stored

WORDS = 5
PERCENT = 75
# 40 bands of 5 places find all but 1 in 50,000 pairs at a similarity of 0.75.
BANDS, ROWS = 40, 5
# Sets that share crowded buckets are told apart by longer sketches, of which two bits a place are
# compared. At a similarity of 0.75, 300 of 1,600 places differ there on average, and more than
# this in 1 of 50,000 pairs.
LONG_BINS, PLACE_BITS, MOST_DIFFERENT = 1600, 2, 364

_separates = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_VALUES = random_words(21, 256)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
BYTE_VALUES[_separates] = 0
PLACES = random_words(22, WORDS + 1)
THROWS = random_words(23, 2 * LONG_BINS)
BAND_PLACES = random_words(24, ROWS)
NONE = np.uint64(2**64 - 1)


def word_sequences(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct five-word sequences, A-Z in lower case.

    A text of fewer words is one sequence, a text without words has none.
    """
    data, offsets = flat_bytes(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    inside = ~_separates[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opening = offsets[:-1][np.diff(offsets) > 0]
    first[opening] = inside[opening]
    starts = np.flatnonzero(first)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    words = run_hashes(BYTE_VALUES[data], starts, np.add.reduceat(inside, starts, dtype=np.int64), 25)
    joined = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        joined += words[k : k + len(joined)] * PLACES[k]
    joined = mixed(joined)
    at = np.searchsorted(starts, offsets)
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= WORDS:
            out.append(np.unique(joined[a : b - WORDS + 1]))
        else:
            # The number of words keeps it apart from longer sequences.
            one = np.append(words[a:b] * PLACES[: b - a], PLACES[WORDS:] * np.uint64(b - a))
            out.append(mixed(one.sum(dtype=np.uint64, keepdims=True))[: b - a])
    return out


def sketch(items: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """The similarity sketch of a set of 64-bit hashes: for each bin the first and least value in it."""
    out = np.full(bins, NONE)
    low = np.uint64(2**40 - 1)
    # So many items fill all bins as a rule.
    step = int(1.2 * bins * np.log(bins)) // len(items) + 1
    for begin in range(0, bins, step):
        turns = np.arange(begin, min(bins, begin + step))
        values = mixed(items ^ THROWS[turns, None])
        places = ((values >> np.uint64(40)) * np.uint64(bins)) >> np.uint64(24)
        np.minimum.at(out, places.ravel().astype(np.int64), ((values & low) | (turns[:, None].astype(np.uint64) << np.uint64(40))).ravel())
        if (out != NONE).all():
            return out
    for k in np.flatnonzero(out == NONE):
        out[k] = (mixed(items ^ THROWS[bins + k]) & low).min() | np.uint64((bins + int(k)) << 40)
    return out


def band_keys(places: np.ndarray) -> np.ndarray:
    """One key per band of a sketch; sets that agree in all places of a band share it."""
    bands = (places.reshape(BANDS, ROWS) * BAND_PLACES).sum(axis=1, dtype=np.uint64)
    return mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def place_bits(places: np.ndarray) -> np.ndarray:
    """The lowest bits of a sketch's places: for every 64 places a word of their first bits, then one of their second."""
    bits = (places[:, None] >> np.arange(PLACE_BITS, dtype=np.uint64)).astype(np.uint8) & 1
    words = np.pad(bits, ((0, -len(bits) % 64), (0, 0))).reshape(-1, 64, PLACE_BITS)
    return np.packbits(words.transpose(0, 2, 1), axis=-1).ravel().view(np.int64)


def different_places(x: Column, y: Column) -> Column:
    """In how many places two rows of ``place_bits`` differ."""
    words = range(0, -(-LONG_BINS // 64) * PLACE_BITS, PLACE_BITS)
    either = lambda k: reduce(Column.bitwiseOR, [x[k + i].bitwiseXOR(y[k + i]) for i in range(PLACE_BITS)])
    return reduce(Column.__add__, [F.bit_count(either(k)) for k in words])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            sets = word_sequences(rows.column("text"))
            # Two sums over independent hashes name the set.
            first = [int(mixed(x).sum(dtype=np.uint64).view(np.int64)) for x in sets]
            second = [int(mixed(x ^ PLACES[0]).sum(dtype=np.uint64).view(np.int64)) for x in sets]
            keys = pa.array([band_keys(sketch(x)) if len(x) else None for x in sets], pa.list_(pa.int64()))
            columns = [rows.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(first), pa.array(second), keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "h1", "h2", "keys"])


def _long_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            bits = [place_bits(sketch(x, LONG_BINS)) if len(x) else None for x in word_sequences(rows.column("text"))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(bits, pa.list_(pa.int64()))], ["doc_id", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            sets = [x.view(np.int64) for x in word_sequences(rows.column("text"))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough. Only texts in a pair are read into sets.

    Their ids are stored first, so that the planner sees how few they are and leaves the texts in place.
    """
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    sets = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "id long, items array<long>"), "sets")
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.filter(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id it is linked to,
    over any number of links, itself included) and ``kept``.

    Documents with equal sets are compared as one. In every bucket of candidates the first
    document meets all others; only those that this leaves apart meet each other. So a large
    group of copies costs as many comparisons as it has members. Texts without words, and rows
    without ``doc_id``, are linked with nothing. Rows that share a ``doc_id`` stay or go together.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(texts.mapInArrow(_sketches, "doc_id long, n long, h1 long, h2 long, keys array<long>"), "sketches")
    linked = found.filter("n > 0 and doc_id is not null")
    firsts = linked.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
    classes = stored(linked.select("doc_id", "h1", "h2").join(firsts, ["h1", "h2"]).select("doc_id", "first"), "classes")

    # Buckets of two and more sets. ``head`` is the bucket's first.
    sets = linked.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keyed = sets.select("doc_id", "n", F.explode("keys").alias("key"))
    heads = keyed.groupBy("key").agg(F.min(F.struct("doc_id", "n")).alias("head"), F.max("doc_id").alias("last")).filter("last > head.doc_id")
    buckets = stored(keyed.join(heads, "key").select("key", "doc_id", "n", F.col("head.doc_id").alias("head"), F.col("head.n").alias("head_n")), "buckets")

    def close(n, m):
        """Sets of too different sizes can't be similar enough."""
        return F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT

    pairs = stored(buckets.filter(close(F.col("n"), F.col("head_n")) & (F.col("doc_id") != F.col("head"))).select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct(), "pairs")
    links = stored(confirmed(pairs, texts), "links")
    parts = connected_components(links)

    # What is in another component than its bucket's head meets the rest of the bucket, where longer
    # sketches are alike. Buckets hold many sets that fall short of the similarity; this spares most of them.
    of_doc = parts.select(F.col("id").alias("doc_id"), F.col("component").alias("part"))
    of_head = parts.select(F.col("id").alias("head"), F.col("component").alias("head_part"))
    labelled = (
        buckets.filter("doc_id <> head")
        .join(of_doc, "doc_id", "left")
        .join(of_head, "head", "left")
        .select("key", "doc_id", "n", F.coalesce("part", "doc_id").alias("part"), F.coalesce("head_part", "head").alias("head_part"))
    )
    several = labelled.groupBy("key").agg(F.max(F.col("part") != F.col("head_part")).alias("any"), F.min("part").alias("p"), F.max("part").alias("q"))
    crowded = stored(labelled.join(several.filter("any and p <> q").select("key"), "key"), "crowded")
    bits = texts.join(stored(crowded.select("doc_id").distinct(), "wanted"), "doc_id", "left_semi").mapInArrow(_long_sketches, "doc_id long, bits array<long>")
    labelled = crowded.join(stored(bits.distinct(), "bits"), "doc_id").join(sets.select("doc_id", "keys").distinct(), "doc_id")
    apart = labelled.filter("part <> head_part").select("key", F.col("doc_id").alias("x"), F.col("n").alias("m"), F.col("bits").alias("x_bits"), F.col("part").alias("x_part"), F.col("keys").alias("x_keys"))
    alike = different_places(F.col("bits"), F.col("x_bits")) <= MOST_DIFFERENT
    # Two sets meet in one of the buckets that they share, and there once.
    once = ((F.col("part") == F.col("head_part")) | (F.col("x") < F.col("doc_id"))) & (F.array_min(F.array_intersect("keys", "x_keys")) == F.col("key"))
    rest = stored(
        apart.join(labelled, "key")
        .filter((F.col("part") != F.col("x_part")) & close(F.col("n"), F.col("m")) & alike & once)
        .select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b"))
        .distinct()
        .join(pairs, ["a", "b"], "left_anti"),
        "pairs",
    )
    if not rest.isEmpty():
        parts = connected_components(links.unionByName(confirmed(rest, texts)))

    component = F.coalesce("component", "first", "doc_id")
    return (
        found.select("doc_id", F.col("n").alias("n_shingles"))
        .join(classes.distinct(), "doc_id", "left")
        .join(parts, F.col("first") == F.col("id"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for documents that are near-duplicates of one with a smaller id."""
    gone = free_name(docs, "gone")
    copies = near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias(gone))
    return docs.join(copies, F.col("doc_id") == F.col(gone), "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near-duplicates that each belongs to."""
    return near_duplicates(documents(spark, folder))
