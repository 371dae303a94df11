"""Packing documents into training sequences of a fixed length, with few gaps.

Only the number of pieces of each length matters for a good packing, so best fit runs over
that histogram, which has at most as many rows as a sequence has tokens. The plan names, for
the first, second, ... piece of each length, its sequence and place; the pieces then take
their places by their rank within their length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.buffers import slices
from shoplens.llm.encode import encoder
from shoplens.llm.shared import documents, stored
from shoplens.llm.vocabulary import byte_level

PIECES = "doc_id long, row long, piece int, start long, length long, ids binary, part long, nth long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, row long"
# Rows are numbered within each task's output; this lies between the numbers of two tasks.
TASK_ROWS = 2**40


class Slots(NamedTuple):
    """Pieces of ``length`` ranked ``first`` and on (``count`` of them) go to the sequences from
    ``sequence`` on, one to each, at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def plan_slots(histogram: dict[int, int], size: int) -> list[Slots]:
    """Best fit, longest pieces first, on the number of pieces of each length.

    Sequences with equal space left are handled together, so the work depends on ``size`` and
    not on the number of pieces. The outcome is that of best fit on the single pieces.
    """
    slots: list[Slots] = []
    # Space left, first sequence and number of sequences; sorted, so the tightest fit is found first.
    open_: list[tuple[int, int, int]] = []
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(open_, (length,))
            if at < len(open_):
                space, first, count = open_.pop(at)
            else:
                each = size // length
                space, first, count = size, sequences, -(-left // each)
                sequences += count
            each = space // length
            # So many sequences take as many pieces as fit, and one more the rest.
            for per, used in ((each, min(count, left // each)), (left % each, 1)):
                if not per or not used or not count or not left:
                    continue
                for k in range(per):
                    slots.append(Slots(length, rank, used, first, size - space + k * length))
                    rank += used
                if rest := space - per * length:
                    bisect.insort(open_, (rest, first, used))
                first, count, left = first + used, count - used, left - per * used
            if count:
                bisect.insort(open_, (space, first, count))
    return slots


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode ``text`` of every row, add the end id and cut what is longer than ``size``.

    The first piece takes what is over, all others are full. ``part`` and ``nth`` number the
    pieces of equal length within each task's output. ``row`` names the row that a piece is from,
    also where several share a ``doc_id``. A null text has only the end id. The result is stored,
    so the numbers stay as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, encode = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64), encoder(tokenizer)
        row = part * TASK_ROWS
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = encode.encode(rows.column("text"))
                out = []
                for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                    own = np.append(ids[starts[k] : starts[k + 1]], np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(own) % size or size, len(own) + 1, size)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        out.append((doc_id, row, piece, a, b - a, own[a:b].tobytes(), part, int(seen[b - a])))
                        seen[b - a] += 1
                    row += 1
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], [x.split()[0] for x in PIECES.split(", ")])

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES), "pieces")


def place_pieces(pieces: DataFrame, size: int, with_ids: bool = False) -> DataFrame:
    """Give every piece its sequence and its offset there. Its token ids come along if wanted.

    Ranks within a length add up from the counts of each task's output, so no task sees all
    pieces of a length, however common it is.
    """
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = sorted(plan_slots(histogram, size))
    table = np.array(slots, np.int64).reshape(-1, 5)
    first_slot = np.searchsorted(table[:, 0], np.arange(size + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.zeros(len(length), np.int64)
            for x in np.unique(length):
                own = length == x
                begin, end = first_slot[x], first_slot[x + 1]
                at[own] = begin + np.searchsorted(table[begin:end, 1], rank[own], side="right") - 1
            places = table[at]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(places[:, 3] + rank - places[:, 1]), pa.array(places[:, 4]), batch.column("row")]
            columns += [batch.column(c) for c in ids]
            yield pa.RecordBatch.from_arrays(columns, [*(x.split()[0] for x in PLACED.split(", ")), *ids])

    ids = ["ids"] if with_ids else []
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = (
        pieces.withColumn("ids_crc32", F.crc32("ids"))
        .join(firsts, ["length", "part"])
        .select("doc_id", "row", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"), *ids)
    )
    return ranked.mapInArrow(place, ", ".join([PLACED, *(f"{c} binary" for c in ids)]))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` (unsigned little-endian 32-bit) and ``pieces``.

    ``pieces`` lists what a sequence is made of, in order: ``offset`` there, ``length``, and the
    piece's ``doc_id``, ``row``, ``piece`` and ``start``. A sequence has at most one piece per token.
    ``placed`` comes with its ids.
    """
    part = F.struct("offset", "length", "doc_id", "row", "piece", "start", "ids")
    return (
        placed.groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(part)).alias("parts"))
        .select(
            "sequence_id",
            F.expr("aggregate(parts, X'', (a, p) -> concat(a, p.ids))").alias("ids"),
            F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"),
        )
    )


def pack_sequences(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Pack all rows; one row per sequence with its token ids and what they come from."""
    return packed_sequences(place_pieces(cut_pieces(docs, tokenizer or byte_level(), end_id, size), size, with_ids=True))


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Pack all rows; one row per piece with its sequence, offset there and checksum of its ids.

    Rows that share a ``doc_id`` are packed each for itself; an empty table gives no rows.
    """
    return place_pieces(cut_pieces(docs, tokenizer or byte_level(), end_id, size), size)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack(documents(spark, folder))
