"""The text operations against brute force and round trips, on small made-up rows.

All texts, names and credentials here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import encode, fingerprints, mixing, near_text, near_vectors, packing, quality, repeated_passages, secrets, site_lines, token_files
from shoplens.llm.vocabulary import byte_level

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, n double"


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice(["an", "th", "ion", "re", "ou", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(4)
    long = prose(draw, 900)
    base = [prose(draw, 120) for _ in range(6)]
    edited = base[0].replace(" ", " x ", 1)
    odd = [None, "", " ", "\n\n", "one", "one two three", "aaaa" * 700, "Ünïcode text 日本 <|endoftext|>"]
    return [*base, base[0], base[0], edited, long, long[2000:] + base[2], base[3] + "\nMENU", *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns clash with names that the operations could use.
    rows = [(i, t, None, [None, "a", "b"][i % 3], len(t or ""), "x", float(i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_encoder_equals_the_library(texts):
    plain, coder = Tokenizer.from_file(byte_level()), encode.Encoder(byte_level())
    # Names of special tokens, whole, cut, and where one text ends and the next begins.
    odd = ["a <|endoftext|> b", "<|endoftext|>" * 3, "<|endof", "text|>", " <|endoftext|>", "x<|endoftext", "|>"]
    for column in ([*texts, *odd], [*odd, None], texts[:3]) * 2:  # with and without pieces to remember
        ids, starts = coder.encode(pa.array(column))
        own = [plain.encode(x or "", add_special_tokens=False).ids for x in column]
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == own


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path), byte_level(), 0)
    rows = token_files.read_token_files(files).orderBy("doc_id").collect()
    coder, start = encode.Encoder(byte_level()), 0
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts):
        ids = [*coder.encode(pa.array([text]))[0].tolist(), 0]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["start"] == start
        start += len(ids)
    path = files.first()["path"]
    one = token_files.FrameReader(path)
    assert list(one.find([one.ids[-1]])) == [one.ids[-1]]
    damaged = bytearray(open(path, "rb").read())
    damaged[int(one.starts[0]) + int(one.entries[0, 0]) - 1] ^= 1
    (tmp_path / "damaged.zst").write_bytes(damaged)
    with pytest.raises(Exception):
        token_files.FrameReader(str(tmp_path / "damaged.zst")).tokens(0)


def test_packing_fills_sequences_without_gaps(docs, texts):
    pieces = packing.cut_pieces(docs, byte_level(), 2, 64)
    placed = packing.place_pieces(pieces, 64)
    rows = sorted(placed.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    ends: dict[int, int] = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64 and len({r["doc_id"] for r in rows}) == len(texts)
    assert len(ends) <= -(-sum(ends.values()) // 64) + 1
    joined = {r["sequence_id"]: bytes(r["ids"]) for r in packing.packed_sequences(packing.place_pieces(pieces, 64, with_ids=True)).collect()}
    for r in rows:
        own = joined[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])]
        assert zlib.crc32(own) == r["ids_crc32"]


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    rows = near_text.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_text.drop_near_duplicates(docs).count() == len(set(group))


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(1)
    items = draw.integers(0, 2**63, 3000, np.uint64)
    equal = [np.mean(near_text.sketch(items[i : i + 1000]) == near_text.sketch(items[i + 200 : i + 1200])) for i in range(0, 1800, 90)]
    assert abs(np.mean(equal) - 800 / 1200) < 0.05
    assert (near_text.sketch(items[:1]) != near_text.NONE).all()


def test_repeated_passages_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, list] = {}
    for i, x in enumerate(data):
        for s in range(len(x) - 399):
            places.setdefault(x[s : s + 400], []).append((i, s))
    gone = [set() for _ in data]
    for found in places.values():
        if len(found) > 1:
            for i, s in found:
                gone[i].update(range(s, s + 400))
    want = {i: bytes(c for k, c in enumerate(x) if k not in gone[i]) for i, x in enumerate(data)}
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.drop_repeated_passages(docs).collect()} == want


def test_crowded_anchors_give_the_same_result(docs, monkeypatch):
    want = sorted((r["doc_id"], bytes(r["kept"])) for r in repeated_passages.drop_repeated_passages(docs).collect())
    monkeypatch.setattr(repeated_passages, "TOGETHER", 1)
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in repeated_passages.drop_repeated_passages(docs).collect()) == want


def test_fingerprints(spark, docs):
    prints = fingerprints.with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).collect()
    by_id = {r["doc_id"]: (r["high"], r["low"]) for r in prints}
    assert by_id[0] == by_id[6] == by_id[7] and by_id[12] == by_id[13] == (0, 0)
    bits = lambda a, b: sum((x ^ y & (2**64 - 1)).bit_count() if x >= 0 else ((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))
    assert bits(by_id[0], by_id[8]) < bits(by_id[0], by_id[1])
    draw = random.Random(2)
    made = [(draw.getrandbits(63), draw.getrandbits(63)) for _ in range(40)]
    made += [(a ^ (1 << draw.randrange(63)), b ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63))) for a, b in made]
    for a, b in made[:40]:
        both = a << 64 | b
        for bit in draw.sample([x for x in range(127) if x != 63], draw.randint(4, 9)):
            both ^= 1 << bit
        made.append((both >> 64, both & (1 << 64) - 1))
    found = fingerprints.close_fingerprints(spark.createDataFrame(made, "high long, low long")).collect()
    want = {tuple(sorted((a, b))) for a in made for b in made if a != b and (a[0] ^ b[0]).bit_count() + (a[1] ^ b[1]).bit_count() <= 7}
    assert {tuple(sorted((tuple(r)[:2], tuple(r)[2:]))) for r in found} == want


def test_fingerprint_tables_stay_on_executors(spark):
    pairs = fingerprints.close_fingerprints(spark.createDataFrame([(1, 1), (1, 3)], "high long, low long"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [(1, 1, 1, 3)]


def test_site_lines(spark):
    rows = [(i, f"Home | About\nStory {i} of this site\n\nMore {i}", "a") for i in range(20)]
    rows += [(20 + i, "Copied page\nwith two lines", "a") for i in range(9)] + [(40, None, "a"), (41, "", None), (42, "Home | About\nalone", "b"), (43, "Home | About", "a")]
    out = {r["doc_id"]: r for r in site_lines.drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[3]["text"] == "Story 3 of this site\n\nMore 3" and out[3]["n_dropped"] == 1
    assert out[25]["text"] == "Copied page\nwith two lines" and out[40]["text"] is None and out[42]["text"] == "Home | About\nalone"
    assert out[43]["text"] == "" and out[43]["n_dropped"] == 1


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    rows = [(i, " ".join("w" * draw.randint(5, 60)), "abc"[i % 3] if i % 10 else None) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix(docs).collect()
    assert len(out) == 1500 and max(r["copies"] for r in out) <= 3
    for source in ("a", "b", "c", None):
        own = [r for r in out if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
        assert own[0]["target"] <= 3 * own[0]["source_size"]
    assert sum({r["source"]: r["target"] for r in out}.values()) == pytest.approx(sum(r["size"] for r in out))
    assert sorted(map(tuple, mixing.mix(docs.repartition(5)).select("doc_id", "copies").collect())) == sorted((r["doc_id"], r["copies"]) for r in out)
    assert mixing.mixed_documents(docs).count() == sum(r["copies"] for r in out)


def test_mix_of_few_long_documents(spark):
    draw = random.Random(13)
    rows = []
    for source in range(8):
        lengths = [4000, 1500, 900, *(draw.randint(1, 400) for _ in range(60))]
        rows += [(100 * source + i, "w " * n, f"s{source}") for i, n in enumerate(lengths)]
    out = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(out) == len(rows)
    for source in {r["source"] for r in out}:
        own = [r for r in out if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)


def test_quality_rules_hold_out(spark):
    draw = random.Random(8)
    rows = [(i, prose(draw, 60).capitalize() + "." if i % 3 else "BUY!! NOW!! " * 20, int(i % 3 > 0)) for i in range(600)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    model = quality.quality_model(docs, labels)
    scored = quality.with_score(docs, model).join(labels, "doc_id").filter(quality.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 100 and all((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored)
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.quality_model(docs, labels.filter("false")).rules == ()


def test_secrets(spark):
    draw = random.Random(9)
    hexes = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"text password={hexes(20)} and more") for i in range(200)]
    loose = hexes(10) + "a1" + hexes(10)
    rows += [(200, f"é lost {loose} here"), (201, "build page-1234567890-section done"), (202, None), (203, 'TOKEN = "abc" token=token: abcdefgh')]
    out = {r["doc_id"]: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(x) for x in out[0]["patterns"]] == [("assign", 5, 34)]
    assert out[200]["patterns"] == [] and [tuple(x)[1:] for x in out[200]["spans"]] == [(7, 29)]
    assert out[201]["spans"] == out[202]["spans"] == out[203]["spans"] == []


def test_learned_formats_find_unannounced_keys():
    draw = random.Random(10)
    key = lambda alphabet, n: "".join(draw.choice(alphabet) for _ in range(n))
    base62 = string.ascii_letters + string.digits
    makers = {"hex": lambda: key("0123456789abcdef", 20), "base62": lambda: key(base62, 40), "prefixed": lambda: "ghp_" + key(base62, 36)}
    word = lambda: "".join(draw.choice(["an", "th", "ion", "re", "ou", "St", "ing", "ver"]) for _ in range(draw.randint(4, 9)))
    usual = lambda: draw.choice([word, lambda: f"{word()}-{draw.randint(1, 2020)}", lambda: f"{word()}_{word()}_v{draw.randint(1, 9)}"])()
    for name, make in makers.items():
        formats = secrets.fit_formats({"assign": [make() for _ in range(400)]}, [usual() for _ in range(1600)])
        assert sum(formats.kind_of(make()) == "assign" for _ in range(200)) >= 195, name
        assert sum(formats.kind_of(usual()) is not None for _ in range(2000)) <= 4, name
    # All kinds of keys stand behind the same announcement.
    formats = secrets.fit_formats({"assign": [draw.choice([*makers.values()])() for _ in range(500)]}, [usual() for _ in range(1600)])
    assert all(sum(formats.kind_of(make()) == "assign" for _ in range(200)) >= 180 for make in makers.values())
    assert secrets.fit_formats({"hex": []}, []).kind_of("a1" * 10) is None


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 32))
    rows = [*base, *(base[:20] + 0.1 * draw.normal(size=(20, 32))), *base[:5]]
    made = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(90, None), (91, [0.0] * 32), (92, [float("nan")] * 32), (93, [1.0]), (94, [None] * 32)]
    unit = np.array([v / np.linalg.norm(v) for v in rows])
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    out = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>")).collect()}
    assert [out[i]["n_links"] for i in range(len(rows))] == links.tolist()
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i in range(90, 95))
    assert out[60]["component_id"] == out[80]["component_id"] == 0


def test_near_vectors_find_pairs_that_are_just_similar_enough(spark):
    draw = np.random.default_rng(8)
    left, other = draw.normal(size=(2, 4000, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= (other * left).sum(axis=1, keepdims=True) * left
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = draw.uniform(0.9001, 0.92, size=(4000, 1))
    rows = np.vstack([left, cosine * left + np.sqrt(1 - cosine**2) * other])
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    out = near_vectors.near_vectors(made).filter("n_links = 1 and component_id = vec_id % 4000").count()
    assert out >= 0.998 * len(rows)


def test_empty_tables(docs):
    none = docs.filter("false")
    results = [near_text.near_duplicates(none), packing.pack(none), mixing.mix(none), site_lines.drop_site_boilerplate(none), secrets.find_secrets(none), repeated_passages.drop_repeated_passages(none), fingerprints.with_next_document(none)]
    results.append(near_vectors.near_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array("n").alias("embedding"))))
    assert [r.count() for r in results] == [0] * len(results)
