"""Token ids of all documents as seekable compressed files.

One file holds the documents of one range of ids, in ascending order:

* a skippable frame with the width of a token id in bytes (2 or 4) and the documents' ids,
* one zstandard frame for each document with its token ids, little-endian and unsigned,
* the seek table of the zstandard seekable format: a skippable frame at the end with each
  frame's compressed size, full size and checksum (the low half of XXH64 of its content).

A reader fetches the seek table, then only the frames of the documents it wants.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.buffers import slices
from shoplens.llm.encode import encoder
from shoplens.llm.shared import documents, new_folder, stored
from shoplens.llm.vocabulary import byte_level

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = -(2**63)
LEVEL = 1


class FrameWriter:
    """Writes one file; it appears under its name only when it is complete."""

    def __init__(self, path: str, width: int):
        self.fs, self.path = fs.FileSystem.from_uri(path)
        self.width, self.entries, self.ids = width, [], []
        self.fs.create_dir(self.path.rpartition("/")[0])
        self.part = f"{self.path}.{TaskContext.get().taskAttemptId() if TaskContext.get() else 0}.part"
        self.out = self.fs.open_output_stream(self.part)
        self.packer = zstandard.ZstdCompressor(level=LEVEL)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        content = ids.astype(f"<u{self.width}").tobytes()
        frame = self.packer.compress(content)
        self.out.write(frame)
        self.entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        head = struct.pack("<I", self.width) + np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(head)) + head)
        self.entries.append((8 + len(head), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(self.entries, "<u4").tobytes() + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()
        self.fs.move(self.part, self.path)


class FrameReader:
    """Reads documents of one file without decompressing the others."""

    def __init__(self, path: str):
        system, path = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(path)
        size = self.file.size()
        count, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE or not flags & HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        self.entries = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        ends = np.cumsum(self.entries[:, 0], dtype=np.int64)
        self.starts = ends - self.entries[:, 0]
        head = self.file.read_at(int(self.entries[-1, 0]) - 8, int(self.starts[-1]) + 8)
        self.width = struct.unpack("<I", head[:4])[0]
        self.ids = [None if i == NO_ID else int(i) for i in np.frombuffer(head[4:], "<i8")]
        self.unpacker = zstandard.ZstdDecompressor()

    def tokens(self, frame: int) -> np.ndarray:
        """The token ids in one frame; a damaged frame raises an error."""
        packed, full, checksum = map(int, self.entries[frame])
        content = self.unpacker.decompress(self.file.read_at(packed, int(self.starts[frame])), max_output_size=full)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} doesn't match its checksum")
        return np.frombuffer(content, f"<u{self.width}").astype("<u4")

    def find(self, doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
        """The token ids of the wanted documents that this file holds."""
        wanted = set(doc_ids)
        return {x: self.tokens(k) for k, x in enumerate(self.ids) if x in wanted}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``text`` of all rows and write them under ``folder`` in ascending ``doc_id`` order.

    Returns one row per file: ``path``, ``part`` (files in order), ``first_token`` (ids in all
    files before it) and ``n_tokens``. A null text has only the end id; rows without ``doc_id``
    come first; rows that share a ``doc_id`` are all kept. An empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out, total = TaskContext.get().partitionId(), None, 0
        encode = encoder(tokenizer)
        path = f"{folder}/part-{part:06d}.zst"
        for batch in batches:
            for rows in slices(batch, "text"):
                out = out or FrameWriter(path, 2 if len(encode.width) <= 2**16 and end_id < 2**16 else 4)
                ids, starts = encode.encode(rows.column("text"))
                for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                    own = np.append(ids[starts[k] : starts[k + 1]], np.uint32(end_id))
                    out.add(doc_id, own)
                    total += len(own)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "part": [part], "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "path string, part long, n_tokens long"), "token-files")
    # One row per file, so a single ordered pass over them stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it), ``ids`` (unsigned
    little-endian 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source, start = FrameReader(row["path"]), row["first_token"]
                rows, held = [], 0
                for k, doc_id in enumerate(source.ids):
                    ids = source.tokens(k)
                    rows.append((doc_id, start, ids.tobytes()))
                    start, held = start + len(ids), held + ids.nbytes
                    if held > 8_000_000 or k == len(source.ids) - 1:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                            ["doc_id", "start", "ids"],
                        )
                        rows, held = [], 0

    spread = files.select("path", "first_token").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_digest(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Write all documents as token files and read them back.

    One row per document: its place in the whole sequence of ids, its length and a checksum.
    """
    files = write_token_files(documents(spark, folder), new_folder(spark, "tokens"), tokenizer or byte_level(), end_id)
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
