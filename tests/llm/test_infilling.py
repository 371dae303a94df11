"""Fill-in-the-middle examples against a plain version of the same cuts. All texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.infilling import CharacterIndex, Format, original_text, with_middle_last

TEXTS = [None, "", "\n", "\n\n", "one", "one\ntwo\n", "é\n日本語 𝄞\nlast", "a <M> marker\nin it", "x" * 5000 + "\né" * 300, "<P", "S>\n<S\n>"]


def plain_version(doc_id: int | None, text: str | None, form: Format):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if form.unit == "line" else list(text)
    digest = hashlib.sha256(f"{form.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(x in text for x in form.markers()) or draws[2] % 100 >= form.changed_percent:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < form.suffix_first_percent:
        return len(units), "spm", len(prefix), len(middle), form.suffix + suffix + form.prefix + prefix + form.middle + middle
    return len(units), "psm", len(prefix), len(middle), form.prefix + prefix + form.suffix + suffix + form.middle + middle


@pytest.mark.parametrize("form", [Format(), Format(unit="character", seed=3), Format(changed_percent=50, suffix_first_percent=0)])
def test_examples_equal_plain_version(spark, form):
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = with_middle_last(docs, form).withColumn("restored", original_text(F.col("output"), F.col("form_"), form)).collect()
    found = sorted((str(r["doc_id"]), r["text"] or "", (r["units"], r["form_"], r["prefix_chars"], r["middle_chars"], r["output"])) for r in made)
    assert found == sorted((str(i), t or "", plain_version(i, t, form)) for i, t, _ in rows)
    assert all(r["restored"] == (r["text"] or "") and r["form"] == "x" for r in made)


def test_places_in_bytes_and_characters():
    text = "aé日𝄞b\né"
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    in_bytes = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == in_bytes.tolist()
    assert index.to_characters(in_bytes).tolist() == list(range(len(text) + 1))


def test_markers_must_be_distinct(spark):
    for markers in [("<P>", "<P>", "<M>"), ("<P>", "><", "<M>"), ("", "<S>", "<M>"), ("<P>", "P", "<M>")]:
        with pytest.raises(ValueError):
            Format(*markers)
    assert with_middle_last(spark.createDataFrame([], "doc_id long, text string")).count() == 0
