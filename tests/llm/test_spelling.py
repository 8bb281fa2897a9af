"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import itertools
import random

from txscreen.llm.spelling import letter_runs, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts: dict[str, int], ratio: float) -> dict:
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(4)
    # Few letters, so that words have repeated letters and many neighbours.
    counts = {"".join(draw.choices("aabé😀$", k=draw.randint(3, 5))): draw.choice((2, 3, 7, 40, 900)) for _ in range(160)}
    counts |= {"a" * 300: 2, "a" * 301: 50, "\\%_": 2, "\\%": 9}  # very long words, and characters that patterns treat as special
    words = [w for w, n in counts.items() for _ in range(n)] + [None, "", "once", "aab\0", "aab\0"]
    rows = spark.createDataFrame([(w, 1, "k") for w in words], "word string, n int, key string")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(rows, shortest=2, ratio=4).collect()}
    expected = _expected({w: n for w, n in counts.items() if len(w) >= 2}, 4)
    assert got == expected
    assert len({root for _, root, *_ in expected.values()}) < len(expected)
    assert spelling_variants(rows.limit(0)).count() == 0


def test_letter_runs_are_maximal(spark):
    texts = [None, "", "Straße, ÉTÉ x_1y", "été" * 50_000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    runs = sorted(map(tuple, letter_runs(docs).collect()))
    assert runs == [(2, "straße"), (2, "x"), (2, "y"), (2, "ÉtÉ"), (3, "été" * 50_000)]
    assert [tuple(r) for r in letter_runs(docs.where("doc_id = 2"), shortest=4).collect()] == [(2, "straße")]
    assert list(itertools.chain(letter_runs(docs.limit(0)).collect())) == []
