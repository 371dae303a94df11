"""Fill-in-the-middle examples: a text's middle part moves to its end, behind markers.

A model that reads prefix and suffix first learns to write what belongs between them. Half of
the examples show the prefix first, half the suffix.

Texts are cut at lines or at characters. Arrow holds them as UTF-8 bytes, where a character can
take up to four. For each batch only the characters beyond ASCII are listed, with the excess
bytes up to each; a binary search in that short list turns a place in bytes into one in
characters and back, and between two entries the difference is constant.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.buffers import flat_bytes, slices
from shoplens.llm.shared import documents, free_name

NEWLINE = 0x0A


class CharacterIndex:
    """Places in bytes and in characters of one run of UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)  # first bytes of the longer characters
        lead = data[self.bytes]
        self.excess = np.append(0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0)))
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """Characters before each place in bytes, which must be where a character begins."""
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each place in characters."""
        return places + self.excess[np.searchsorted(self.characters, places)]


@dataclass(frozen=True)
class Format:
    """How examples are drawn and written.

    ``changed_percent`` of the texts become examples, ``suffix_first_percent`` of those show the
    suffix first. ``unit`` is ``line`` or ``character``. The markers must differ, and none may
    begin with what another ends with, so that they can be told from the text around them.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    changed_percent: int = 100
    suffix_first_percent: int = 50
    unit: str = "line"
    seed: int = 7

    def __post_init__(self):
        markers = self.markers()
        overlap = any(a[i:] == b[: len(a) - i] for a in markers for b in markers for i in range(1, len(a)))
        if self.unit not in ("line", "character") or len(set(markers)) < 3 or not all(markers) or overlap or any(a in b for a in markers for b in markers if a != b):
            raise ValueError(f"not a usable format: {self}")

    def markers(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def _line_cuts(data: np.ndarray, offsets: np.ndarray, index: CharacterIndex) -> tuple[np.ndarray, Callable]:
    """The number of lines of each text, and a function from a number of lines to a place in bytes."""
    ends = np.flatnonzero(data == NEWLINE) + 1
    before = np.searchsorted(ends, offsets, side="right")
    closed = np.diff(before)
    last = np.where(closed > 0, np.append(ends, 0)[np.maximum(before[1:] - 1, 0)], offsets[:-1])
    units = closed + (last < offsets[1:])

    def place(wanted: np.ndarray) -> np.ndarray:
        inner = np.append(ends, 0)[np.minimum(before[:-1] + np.maximum(wanted, 1) - 1, len(ends))]
        return np.where(wanted == 0, offsets[:-1], np.where(wanted <= closed, inner, offsets[1:]))

    return units, place


def _character_cuts(data: np.ndarray, offsets: np.ndarray, index: CharacterIndex) -> tuple[np.ndarray, Callable]:
    begins = index.to_characters(offsets)
    return np.diff(begins), lambda wanted: index.to_bytes(begins[:-1] + wanted)


def _rearranged(form: Format, names: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``names`` gives the columns: the text, the four draws and the results."""
    p, s, m = (x.encode() for x in form.markers())
    cuts_of = _line_cuts if form.unit == "line" else _character_cuts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, names["text"]):
                data, offsets = flat_bytes(rows.column(names["text"]))
                index = CharacterIndex(data)
                units, place = cuts_of(data, offsets, index)
                first, second, changed, order = (rows.column(names[x]).to_numpy() for x in ("first", "second", "changed", "order"))
                a, b = place(np.minimum(first % (units + 1), second % (units + 1))), place(np.maximum(first % (units + 1), second % (units + 1)))
                whole = data.tobytes()
                forms, texts = [], []
                for i, (begin, x, y, end) in enumerate(zip(offsets[:-1].tolist(), a.tolist(), b.tolist(), offsets[1:].tolist())):
                    text = whole[begin:end]
                    if not text or changed[i] % 100 >= form.changed_percent or p in text or s in text or m in text:
                        forms.append("plain")
                        texts.append(text)
                    elif order[i] % 100 < form.suffix_first_percent:
                        forms.append("spm")
                        texts.append(b"".join((s, whole[y:end], p, whole[begin:x], m, whole[x:y])))
                    else:
                        forms.append("psm")
                        texts.append(b"".join((p, whole[begin:x], s, whole[y:end], m, whole[x:y])))
                plain = np.array([x == "plain" for x in forms], bool)
                in_characters = index.to_characters
                made = {
                    "units": pa.array(units, pa.int64()),
                    "form": pa.array(forms, pa.string()),
                    "prefix_chars": pa.array(in_characters(a) - in_characters(offsets[:-1]), pa.int64(), mask=plain),
                    "middle_chars": pa.array(in_characters(b) - in_characters(a), pa.int64(), mask=plain),
                    "output": pa.array(texts, pa.binary()).cast(pa.string()),
                }
                kept = [c for c in rows.schema.names if c not in {names[x] for x in ("first", "second", "changed", "order")}]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *made.values()], [*kept, *(names[x] for x in made)])

    return run


def with_middle_last(docs: DataFrame, form: Format = Format(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with five further columns.

    ``units``: lines or characters of the text. ``form``: ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain`` (left as it is). ``prefix_chars`` and
    ``middle_chars``: lengths in characters, null for plain texts. ``output``: the new text.

    Null and empty texts, and those that contain a marker, are plain; a null text gives an empty
    output. The draws depend on ``key`` alone: rows that share it, or have none, are cut alike.
    If ``docs`` has a column of one of these names, the new one's name ends in ``_``.
    """
    names = {"text": text}
    for x in ("first", "second", "changed", "order", "units", "form", "prefix_chars", "middle_chars", "output"):
        names[x] = free_name(docs, x)
    digest = F.sha2(F.concat(F.lit(f"{form.seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = {names[x]: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i, x in enumerate(("first", "second", "changed", "order"))}
    kinds = {"units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}
    schema = docs.select("*")
    for x, kind in kinds.items():
        schema = schema.withColumn(names[x], F.lit(None).cast(kind))
    return docs.withColumns(draws).mapInArrow(_rearranged(form, names), schema.schema)


def original_text(output: Column, form: Column, markers: Format = Format()) -> Column:
    """The text that an example was made from."""
    between = lambda a, b: F.substring_index(F.substring_index(output, b, 1), a, -1)
    p, s, m = markers.markers()
    middle = F.substring_index(output, m, -1)
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(output)
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as an example cut at lines, with digests of it and of the text rebuilt from it."""
    made = with_middle_last(documents(spark, folder).select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
