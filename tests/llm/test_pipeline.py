"""The corpus pipeline from end to end, on documents with repeated ids, copies and nulls."""

from __future__ import annotations

from collections import Counter

import numpy as np

from txscreen.llm.storage import work_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages(spark):
    import corpus_pipeline

    draw = np.random.default_rng(9)
    texts = [" ".join(f"w{x}" for x in draw.integers(0, 500, 60)) for _ in range(300)]
    # Made-up toxic documents: each holds one marked word.
    rows = [(i, t + " badword" * (i % 5 == 0), "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    clean = [t for i, t in enumerate(texts) if i % 5]
    extra = [(1, "a text of its own under an id that repeats", "en", None, 9), (1, rows[1][1], "en", "a", 9), (None, rows[2][1].upper(), "en", "a", 9),
             (None, "no id", None, "b", 5), (None, "no id", None, "b", 5), (2, None, None, None, None), (7, rows[7][1] + " end", "en", "b", 9)]
    folder = work_folder(spark)
    spark.createDataFrame(rows + extra, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        seen.append(Counter((r.text or "").lower() for r in docs.collect()))
    toxic, exact, near = seen
    assert not any("badword" in t for t in toxic) and all(t in toxic for t in clean)
    assert set(exact) == set(toxic) and set(exact.values()) == {1}
    assert set(exact) - set(near) in ({texts[7]}, {texts[7] + " end"}) and len(near) == len(exact) - 1

    ids = corpus_pipeline.run(spark, folder)
    assert ids.where("not restored").isEmpty() and ids.count() > 200
