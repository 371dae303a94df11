"""The whole way from documents to training sequences, on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm.vocabulary import byte_level


def test_sequences_rebuild_the_mixed_texts(spark, tmp_path):
    draw = random.Random(12)
    syllables = ["an", "th", "ion", "re", "ou", "é"]
    prose = lambda n: " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(n)).capitalize() + "."
    rows = []
    for i in range(240):
        text = "BUY!! NOW!! " * 20 if i % 4 == 0 else f"Home | About\n{prose(draw.randint(30, 90))}"
        rows.append((i, text, "en", "ab"[i % 2], len(text), i, "x", 0.5, "y"))
    # The mix takes all documents of source a, and only some of b.
    rows += [(1000, rows[1][1], *rows[1][2:]), (1001, prose(3000), *rows[2][2:]), (1002, None, *rows[1][2:]), (1003, "", *rows[1][2:])]
    # The last columns have names that the stages could use for themselves.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, label int, gone string, score double, taken string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] % 4 > 0), 0) for r in rows[:240]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns, name
    texts = kept.collect()
    ids = {r["doc_id"] for r in texts}
    assert 1000 not in ids and 1001 in ids and all(i % 4 for i in ids if i < 240)
    assert not any("Home | About" in (r["text"] or "") for r in texts)

    tokenizer, parts = Tokenizer.from_file(byte_level()), {}
    sequences = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path)).collect()
    for s in sequences:
        tokens = np.frombuffer(s["ids"], "<u4").tolist()
        assert sum(p["length"] for p in s["pieces"]) == len(tokens) <= 1024
        for p in s["pieces"]:
            parts.setdefault((p["doc_id"], p["row"]), []).append((p["start"], tokens[p["offset"] : p["offset"] + p["length"]]))
    rebuilt = Counter()
    for (doc_id, _), own in parts.items():
        tokens = [t for _, piece in sorted(own) for t in piece]
        assert tokens[-1] == 2
        rebuilt[doc_id, tokenizer.decode(tokens[:-1], skip_special_tokens=False)] += 1
    assert rebuilt == Counter((r["doc_id"], r["text"] or "") for r in texts)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
