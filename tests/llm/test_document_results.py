"""What each text operation returns for a folder of documents, against plain Python.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import fingerprints, mixing, packing, quality, repeated_passages, secrets, token_files
from shoplens.llm.vocabulary import byte_level

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice(["an", "th", "ion", "re", "ou", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(12)
    shared = prose(draw, 150)
    made = [prose(draw, draw.randint(1, 400)) for _ in range(60)]
    made += [f"{prose(draw, 20)} {shared} {prose(draw, 20)}" for _ in range(4)] + made[:3]
    made += [None, "", " \n", "x", "ab" * 600, "日本 <|endoftext|> é", "password = hunter22 Token: 'abc' api_key=ABC.def-123", "AKIA" + "Z9" * 9 + " " + "0af3" * 7 + "PASSWD:=x secret:abcdef"]
    made.append(prose(draw, 3000))
    return {7 * i + 3: t for i, t in enumerate(made)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i % 5 == 0 else "en", [None, "a", "b"][i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_fingerprints(spark, folder, texts):
    out = by_id(fingerprints.document_fingerprints(spark, folder))
    assert out.keys() == texts.keys()
    ids = sorted(texts, reverse=True)
    like = lambda a, b: max(0.0, math.cos((int(a, 16) ^ int(b, 16)).bit_count() * math.pi / 128))
    of_text: dict[str, set] = {}
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, row = texts[i] or "", out[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + (texts[after] or "")[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha(edited))
        assert row["near_edited"] == pytest.approx(like(row["fingerprint"], row["edited_fingerprint"]))
        assert row["near_next"] == pytest.approx(like(row["fingerprint"], out[after]["fingerprint"]))
        of_text.setdefault(text, set()).add(row["fingerprint"])
        of_text.setdefault(edited, set()).add(row["edited_fingerprint"])
    assert all(len(x) == 1 for x in of_text.values())
    long = [r for i, r in out.items() if len(texts[i] or "") > 1000]
    assert np.mean([r["near_edited"] for r in long]) > 0.2 + np.mean([r["near_next"] for r in long])


def test_token_files(spark, folder, texts):
    coder, start = Tokenizer.from_file(byte_level()), 0
    out = by_id(token_files.token_file_digest(spark, folder))
    assert out.keys() == texts.keys()
    for i, text in sorted(texts.items()):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (out[i]["start"], out[i]["n_tokens"], out[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing(spark, folder, texts):
    coder = Tokenizer.from_file(byte_level())
    pieces: dict[int, list] = {}
    places: dict[int, list] = {}
    for r in packing.packed_documents(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    total = 0
    for i, text in texts.items():
        ids, start = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert len(own) == -(-len(ids) // 1024) and all(r["length"] == 1024 for r in own[1:])
        for k, r in enumerate(own):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, start, zlib.crc32(ids[start : start + r["length"]].tobytes()))
            start += r["length"]
        assert start == len(ids)
        total += len(ids)
    for held in places.values():
        held.sort()
        assert [a for a, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(held[-1]) <= 1024
    assert len(places) <= -(-total // 1024) + 1


def test_secrets(spark, folder, texts):
    assign = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    out = by_id(secrets.document_secrets(spark, folder))
    assert out.keys() == texts.keys()
    for i, text in texts.items():
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        count, row = Counter(x[2] for x in found), out[i]
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (count["assign"], count["access"], count["hex"])
        assert row["base_sha256"] == sha(",".join(spans)) and set(spans) <= set(row["spans"].split(",") if row["spans"] else [])


def test_repeated_passages(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts = Counter(x[s : s + 400] for x in data.values() for s in range(len(x) - 399))
    out = by_id(repeated_passages.documents_without_repeats(spark, folder))
    assert out.keys() == texts.keys()
    for i, x in data.items():
        gone = np.zeros(len(x) + 2, bool)
        for s in range(len(x) - 399):
            if starts[x[s : s + 400]] > 1:
                gone[s + 1 : s + 401] = True
        kept = bytes(b for b, g in zip(x, gone[1:]) if not g)
        runs = int((np.diff(gone.astype(int)) == 1).sum())
        assert (out[i]["n_bytes"], out[i]["n_removed"], out[i]["n_spans"], out[i]["kept_sha256"]) == (len(x), len(x) - len(kept), runs, sha(kept))


def test_source_mix(spark, folder, texts):
    out = by_id(mixing.document_mix(spark, folder))
    assert out.keys() == texts.keys()
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    total = sum(size.values())
    weights = {1: 5, 2: 2, 0: 1}  # sources a, b and none
    own = {k: sum(n for i, n in size.items() if i % 3 == k) for k in weights}
    capped: dict[int, float] = {}
    while True:
        free = {k: w for k, w in weights.items() if k not in capped}
        share = (total - sum(capped.values())) / sum(free.values())
        above = {k: 3.0 * own[k] for k, w in free.items() if w * share > 3 * own[k]}
        if not above:
            break
        capped |= above
    target = capped | {k: w * share for k, w in free.items()}
    for i, r in out.items():
        assert (r["size"], r["source_size"]) == (size[i], own[i % 3]) and r["target"] == pytest.approx(target[i % 3])
        assert 0 <= r["taken"] <= 3 * size[i]
    for k in weights:
        assert sum(r["taken"] for i, r in out.items() if i % 3 == k) == pytest.approx(target[k], rel=0.05)


def test_quality(spark, tmp_path):
    draw = random.Random(2)
    rows, labels = [(1000, None), (1001, ""), (1002, "x" * 50_000)], []
    for i in range(600):
        good = i % 2
        text = prose(draw, 80).capitalize() + "." if good else " ".join(draw.choice(["CLICK!!!", "$$$", "free", "9999"]) for _ in range(80))
        rows.append((i, text))
        labels.append((i, good))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    out = by_id(quality.document_quality(spark, str(tmp_path)))
    assert len(out) == len(rows)
    for i, r in out.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
    unseen = [(out[i]["predicted"], good) for i, good in labels if out[i]["held_out"]]
    assert np.mean([a == b for a, b in unseen]) > 0.95
