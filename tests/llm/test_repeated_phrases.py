"""Removal of word sequences that occurred before, against brute force. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from shoplens.llm import repeated_phrases
from shoplens.llm.repeated_phrases import drop_repeated_phrases


def brute_force(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone: set[int] = set()
        for start in range(len(words) - window + 1):
            sequence = tuple(words[start : start + window])
            if sequence in seen:
                gone.update(range(start, start + window))
            seen.add(sequence)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choice(["ash", "bay", "cöd", "dew", "elm", "日本"]) + str(draw.randint(0, 30)) for _ in range(n))
    notice = prose(60)
    texts = [f"{prose(draw.randint(0, 50))}\n {notice} \t{prose(draw.randint(0, 50))}" for _ in range(60)]
    texts += [texts[3]] * 4 + [None, "", " \n", "word", "la " * 300, "la " * 20, "la la lo " * 40, prose(3000), notice[:-1], "x" * 9000]
    order = list(range(len(texts)))
    draw.shuffle(order)
    return [(3 * i, t) for i, t in zip(order, texts)]


@pytest.mark.parametrize("window,together", [(20, 20_000), (20, 3), (7, 20_000), (5, 2)])
def test_equals_brute_force(spark, rows, window, together, monkeypatch):
    # Small shares take the way of very crowded buckets.
    monkeypatch.setattr(repeated_phrases, "TOGETHER", together)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, id string").repartition(4)
    out = {r["doc_id"]: tuple(r)[1:] for r in drop_repeated_phrases(docs, window).collect()}
    assert out == brute_force(rows, window)


def test_rows_without_own_id(spark):
    words = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, words), (1, words), (1, words), (2, words), (None, "other")], "doc_id long, text string")
    out = sorted((str(r["doc_id"]), r["n_removed"]) for r in drop_repeated_phrases(docs).collect())
    assert out == [("1", 0), ("1", 0), ("2", 40), ("None", 0), ("None", 40)]
    assert drop_repeated_phrases(docs.filter("false")).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_phrases(docs, 4)
