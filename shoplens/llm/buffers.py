"""Text columns as flat byte arrays, for numpy code that runs inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Numpy steps hold several 8-byte numbers for each byte of text, so batches are cut to this size.
SLICE_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of at most ``most`` bytes of text each, or of one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last one ends).

    A null text has no bytes.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def random_words(seed: int, count: int) -> np.ndarray:
    """Fixed random odd 64-bit numbers, the same in every process."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all of their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each run of ``values`` that begins at ``starts``.

    ``values`` holds a random number for each byte, and 0 for bytes outside of the runs.
    Every place in a run has its own multiplier, so order counts.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    gaps = np.diff(np.append(starts, len(values)))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, gaps)
    factors = random_words(seed, int(place.max()) + 1)
    return mixed(np.add.reduceat(values[starts[0] :] * factors[place], starts - starts[0]) + lengths.astype(np.uint64))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Sorted batches regrouped into tables of about ``rows`` rows that never split a group of ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        values = np.column_stack([table[k].to_numpy() for k in keys])
        done = np.flatnonzero((values != values[-1]).any(axis=1))  # the last group may go on
        if len(done):
            yield table.slice(0, done[-1] + 1)
            held = table.slice(done[-1] + 1).to_batches()
    if held:
        yield pa.Table.from_batches(held)
