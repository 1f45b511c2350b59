"""The stages in a row on a small corpus. All texts are made up for the test."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_stages_take_effect(spark):
    draw = random.Random(3)
    pool = [f"word{i}" for i in range(300)]
    clean = [" ".join(draw.choices(pool, k=60)) for _ in range(250)]
    toxic = [" ".join([*draw.choices(pool, k=30), "zargish", *draw.choices(pool, k=30)]) for _ in range(150)]
    near = [t + " more" for t in clean[:5]]
    texts = [*clean, *toxic, *near, *clean[:7], clean[8].replace(" ", "\n"), None]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(250 <= i < 400)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    assert len(kept[0] & set(range(250, 400))) <= 5 and len(kept[0] & set(range(250))) >= 245
    assert kept[1] == {i for i in kept[0] if i < 405 or texts[i] is None}
    assert kept[2] == {i for i in kept[1] if i < 400 or texts[i] is None}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == kept[2]
