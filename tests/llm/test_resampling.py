"""Importance resampling against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm.resampling import resample, slice_crcs


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts() -> tuple[list[str | None], list[str | None]]:
    draw = random.Random(7)
    prose = lambda words, n: "".join(draw.choice(words) + draw.choice([" ", " ", "\n", "-", "! "]) for _ in range(n))
    plain, wanted = ["tea", "Milk", "jam", "çay", "x1"], ["atom", "Force", "jam", "日本"]
    menu = "Home | Tea\n"
    corpus = [menu * draw.randint(0, 3) + prose(draw.choice([plain, plain, wanted]), draw.randint(0, 60)) for _ in range(150)]
    return [*corpus, corpus[0], corpus[0], None, "", "\n\n", "z" * 500, "ÀÉ"], [prose(wanted, 40) for _ in range(9)] + [None, ""]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_brute_force(spark, texts, longest):
    corpus, target = texts
    own = [features(t, longest) for t in corpus]
    s, t = Counter(x for _, f in own for x in f), Counter(x for text in target for x in features(text, longest)[1])
    gains = [math.floor(1000 * math.log((t[k] + 1) * (s.total() + 10_000) / ((s[k] + 1) * (t.total() + 10_000)))) for k in range(10_000)]
    want = {}
    for i, (_, found) in enumerate(own):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[x] for x in found)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-want[i][2], i) for i, (n, _) in enumerate(own) if n >= 20)
    for rank, (_, i) in enumerate(able[: len(able) // 10], start=1):
        want[i][3] = rank
    docs = spark.createDataFrame([(i, x, "a") for i, x in enumerate(corpus)], "doc_id int, text string, weight string").repartition(3)
    out = resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), longest=longest)
    assert {r["doc_id"]: list(r)[1:] for r in out.collect()} == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "c d e"), (2, None)], "doc_id long, text string")
    out = resample(docs, docs.filter("false"), percent=100, min_words=1)
    assert sorted((str(r["doc_id"]), r["n_features"], r["rank"] is None) for r in out.collect()) == [("1", 4, False), ("2", 0, True), ("None", 2, False)]
    assert resample(docs.filter("false"), docs).count() == 0


def test_slice_crcs():
    data = np.random.default_rng(2).integers(0, 256, 900, np.uint8)
    starts, ends = np.array([0, 5, 5, 7, 100, 30]), np.array([900, 5, 6, 71, 165, 94])
    assert slice_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
