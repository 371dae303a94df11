"""Removal of word sequences that already occurred earlier in a corpus.

A window is a number of consecutive words of one document. A word goes if a window that covers it
also starts earlier: in a document with a smaller id, or further up in the same one.

Every window is named by its minimiser, the least hash among the five-word sequences in it. Equal
windows have equal minimisers, and neighbouring windows mostly share theirs. Such a run of windows
travels as one string of words to the minimiser's bucket, where sorting its windows shows which
occur first (the idea of super-k-mers in counting DNA sequences). Only first occurrences are
reported back; what a document has beyond those is repeated. So however often a passage occurs,
its bucket receives each different run once, and nothing is sent to its copies one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.buffers import flat_bytes, mixed, random_words, run_hashes, slices, whole_groups
from shoplens.llm.shared import documents, stored
from shoplens.llm.words import Words, find_words, joined_words

WINDOW, PART = 20, 5
IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_VALUES = random_words(41, 256) * IN_WORD
# A bucket of more strings than this is shared out, and what its shares find first is compared again.
TOGETHER = 20_000
# A run of windows is kept as one number: its first word times this, plus its number of windows.
RUN = 2**16
LAST_ID = 2**63 - 1


class Runs(NamedTuple):
    text: np.ndarray
    begin: np.ndarray
    windows: np.ndarray
    minimiser: np.ndarray
    content: np.ndarray


def sequence_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of every ``length`` consecutive entries."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k, factor in enumerate(random_words(seed, length)):
        out += words[k : k + len(out)] * factor
    return mixed(out)


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return run_hashes(BYTE_VALUES[data], words.starts, words.ends - words.starts, 42)


def whole_windows(words: Words, window: int) -> np.ndarray:
    """For each word whether a window that starts there ends in the same text."""
    return np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.starts)) >= window


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of every ``width`` consecutive values; of equal ones the first.

    Values are compared by their upper 33 bits.
    """
    count, low = len(values) - width + 1, np.uint64(2**31 - 1)
    keyed = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    keyed[: len(values)] = values & ~low | np.arange(len(values), dtype=np.uint64)
    blocks = keyed.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(down[:count], up[width - 1 : width - 1 + count]) & low).astype(np.int64)


def window_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    """Runs of neighbouring windows with the same minimiser; of equal runs in a text the first."""
    words = find_words(data, offsets, IN_WORD)
    count = len(words.starts) - window + 1
    inside = whole_windows(words, window)[: max(0, count)]
    if not inside.any():
        return Runs(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    hashes = word_hashes(data, words)
    parts = sequence_hashes(hashes, PART, 43)
    least = least_places(parts, window - PART + 1)[:count]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    starts = np.flatnonzero(opens)
    windows = np.add.reduceat(inside, starts, dtype=np.int64)
    content = run_hashes(sequence_hashes(hashes, window, 44) * inside, starts, windows, 45)
    text = words.of_text()[starts]
    _, once = np.unique(mixed(content ^ random_words(46, 1)[0] * text.astype(np.uint64)), return_index=True)
    once.sort()
    return Runs(text[once], (starts - words.first[text])[once], windows[once], parts[least[starts]][once], content[once])


def _find_runs(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = window_runs(*flat_bytes(rows.column("text")), window)
                columns = [rows.column("id").take(pa.array(found.text)), found.minimiser.view(np.int64), found.content.view(np.int64), found.begin * RUN + found.windows]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "minimiser", "content", "run"])

    return run


def _cut_strings(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words of each wanted run, joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, offsets = flat_bytes(rows.column("text"))
                words = find_words(data, offsets, IN_WORD)
                wanted = rows.column("wanted")
                text = np.repeat(np.arange(rows.num_rows), wanted.value_lengths().to_numpy())
                wanted = wanted.flatten()
                runs = wanted.field("run").to_numpy()
                size = runs % RUN + window - 1
                first = np.append(0, np.cumsum(size))
                own = np.arange(first[-1]) + np.repeat(words.first[text] + runs // RUN - first[:-1], size)
                strings = joined_words(data, Words(words.starts[own], words.ends[own], first), np.ones(len(own), bool))
                names = ["minimiser", "share", "shares", "run"]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(text)), *(wanted.field(x) for x in names), strings.cast(pa.string())], ["id", *names, "words"]
                )

    return run


def _first_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Which windows of sorted strings occur first within their bucket's share.

    Windows are told apart by 128 bits of hashes. Those of a shared bucket carry them on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["minimiser", "share"], TOGETHER):
            data, offsets = flat_bytes(rows["words"].combine_chunks())
            words = find_words(data, offsets, IN_WORD)
            hashes = word_hashes(data, words)
            at = np.flatnonzero(whole_windows(words, window))
            h1, h2 = sequence_hashes(hashes, window, 44)[at], sequence_hashes(hashes, window, 47)[at]
            row = words.of_text()[at]
            ids, begin = rows["id"].to_numpy()[row], rows["run"].to_numpy()[row] // RUN + at - words.first[row]
            share, shared = rows["share"].to_numpy()[row], rows["shares"].to_numpy()[row] > 1
            order = np.lexsort((begin, ids, share, h2, h1))
            new = np.ones(len(order), bool)
            for x in (h1, h2, share):
                x = x[order]
                new[1:] &= x[1:] == x[:-1]
            new[1:] = ~new[1:]
            first = np.zeros(len(order), bool)
            first[order[new]] = True
            # Neighbouring first windows of a string make one run again, but in shared buckets.
            opens = first.copy()
            opens[1:] &= ~first[:-1] | (row[1:] != row[:-1]) | shared[1:]
            starts = np.flatnonzero(opens)
            count = np.add.reduceat(first, starts, dtype=np.int64) if len(starts) else starts
            settled = ~shared[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[starts]), pa.array(begin[starts] * RUN + count), *(pa.array(x[starts].view(np.int64), mask=settled) for x in (h1, h2))],
                ["id", "run", "h1", "h2"],
            )

    return run


def _keep_words(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, offsets = flat_bytes(rows.column("text"))
                words = find_words(data, offsets, IN_WORD)
                firsts = rows.column("firsts")
                text = np.repeat(np.arange(rows.num_rows), firsts.value_lengths().fill_null(0).to_numpy())
                runs = firsts.flatten().to_numpy()
                begin = words.first[text] + runs // RUN
                count = len(words.starts)

                def covered(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
                    steps = np.bincount(begins, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
                    return np.cumsum(steps)[:count] > 0

                repeated = np.flatnonzero(whole_windows(words, window) & ~covered(begin, begin + runs % RUN))
                gone = covered(repeated, repeated + window)
                n_words = np.diff(words.first)
                n_removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
                kept = joined_words(data, words, ~gone).cast(pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n_words), pa.array(n_removed), kept], ["doc_id", "n_words", "n_removed", "kept"])

    return run


def drop_repeated_phrases(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left.

    Kept words are joined by one space. A null text has no words. Texts shorter than a window stay
    whole. Rows without ``doc_id`` come after all others. Rows that share a ``doc_id`` count as one
    document: a passage that occurs first there stays in at least one of them.

    ``window``: at least five words, and fewer than 65,000.
    """
    if not PART <= window < 65_000:
        raise ValueError(f"no windows of {window} words")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), "text")
    found = texts.select("id", "text").mapInArrow(_find_runs(window), "id long, minimiser long, content long, run long")
    # Of equal runs the first document's.
    distinct = stored(found.groupBy("minimiser", "content").agg(F.min("id").alias("id"), F.min_by("run", "id").alias("run")), "runs")
    several = distinct.groupBy("minimiser").agg(F.count("*").alias("n")).filter("n > 1")
    runs = stored(distinct.join(several, "minimiser", "left"), "runs")

    shares = F.ceil(F.col("n") / TOGETHER)
    wanted = (
        runs.filter("n is not null")
        .withColumn("shares", shares)
        .groupBy("id")
        .agg(F.collect_list(F.struct("minimiser", F.pmod("content", "shares").alias("share"), "shares", "run")).alias("wanted"))
    )
    strings = (
        texts.select("id", "text")
        .join(wanted, "id")
        .select("id", "text", "wanted")
        .mapInArrow(_cut_strings(window), "id long, minimiser long, share long, shares long, run long, words string")
    )
    compared = stored(
        strings.repartition("minimiser", "share").sortWithinPartitions("minimiser", "share").mapInArrow(_first_windows(window), "id long, run long, h1 long, h2 long"),
        "windows",
    )
    again = compared.filter("h1 is not null").groupBy("h1", "h2").agg(F.min(F.struct("id", "run")).alias("first")).select("first.*")
    firsts = (
        runs.filter("n is null")
        .select("id", "run")
        .unionByName(compared.filter("h1 is null").select("id", "run"))
        .unionByName(again)
        .groupBy("id")
        .agg(F.collect_list("run").alias("firsts"))
    )
    return texts.join(firsts, "id", "left").select("doc_id", "text", "firsts").mapInArrow(_keep_words(window), "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once sequences of 20 words that occurred before are gone."""
    left = drop_repeated_phrases(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.col("kept").alias("text"))
