"""Near duplicates among pages that share most of their words but aren't alike."""

from __future__ import annotations

from txscreen.llm import near_duplicates as near


def test_pages_with_the_same_frame_never_meet(spark, monkeypatch):
    frame = " ".join(f"frame{i}" for i in range(100))
    texts = [f"{frame} " + " ".join(f"own{i}x{k}" for k in range(20)) for i in range(300)]
    texts += [texts[0] + " one more", texts[1].replace("own1x19", "else")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = []
    search = near._across_components
    monkeypatch.setattr(near, "_across_components", lambda *args: pairs.append(search(*args)) or pairs[-1])
    found = {r.doc_id: r.component_id for r in near.near_duplicates(docs).collect()}
    assert {i: c for i, c in found.items() if c != i} == {300: 0, 301: 1}
    assert pairs[0].count() <= 2
