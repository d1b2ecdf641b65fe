"""All stages of the corpus pipeline in a row, over a few made-up documents."""

import os
import random
import tempfile

import numpy as np

import corpus_pipeline
from aerobook.llm import bpe
from tests.llm.test_corpus_operators import TOKENIZERS, needs_tokenizers


@needs_tokenizers
def test_each_stage_does_its_work(spark, scratch):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(900)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    first, passage, item, own = text(120), text(40), text(30), [text(80) for _ in range(4)]
    rows = {
        1: first,
        2: first,  # a copy
        3: "too short",
        4: "again and again " * 60,  # repeats itself
        5: f"{own[0]}\n{passage}\n{own[1]}",
        6: f"{own[2]}\n{passage}\n{own[3]}",  # its passage stands in 5 before
        7: f"{text(60)} {item} {text(60)}",  # holds benchmark text
        8: None,
        9: "",
    }
    folder = tempfile.mkdtemp(prefix="pipeline-", dir=scratch)
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert {name: sorted(ids) for name, ids in kept.items()} == {
        "quality rules": [1, 2, 5, 6, 7], "near duplicates": [1, 5, 6, 7], "repeated passages": [1, 5, 6, 7], "benchmark text": [1, 5, 6]
    }
    want = {1: first, 5: rows[5], 6: f"{own[2]} {own[3]}"}
    assert kept["benchmark text"] == want

    encoded = corpus_pipeline.run(spark, folder).collect()
    coder = bpe.ByteBpe(os.path.join(TOKENIZERS, bpe.FILE))
    assert {r.doc_id: coder.decode(r.ids) for r in encoded} == want
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in encoded)
