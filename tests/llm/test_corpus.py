"""Corpus operators against brute force, the tokenizer libraries and small hand-made cases."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest

from txscreen.llm.exact_duplicates import DigestIndex, exact_duplicates
from txscreen.llm.licences import BSD_CLAUSES, BSD_NAMES, BSD_START, BSD_WARRANTY, TEMPLATES, Matcher, licence_notices
from txscreen.llm.main_text import extract, main_texts
from txscreen.llm.mixing import mix, repeated
from txscreen.llm.near_duplicates import near_duplicates
from txscreen.llm.sentence_pieces import Vocabulary, encode_documents, encode_unit, encode_units
from txscreen.llm.storage import work_folder
from txscreen.llm.token_counts import TokenTotals, deleted, inserted, revised, with_token_count
from txscreen.llm.top_k import top_k
from txscreen.llm.toxicity import toxicity_scores, train_chain
from txscreen.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, source string, id long, key string, component string"
LONG = " ".join(f"word{i % 977}x{i}" for i in range(40_000))


def _docs(spark, texts, source="a"):
    """Documents with extra columns whose names an operator might use for itself."""
    return spark.createDataFrame([(i, t, source if i % 3 else None, None, "k", "c") for i, t in enumerate(texts)], SCHEMA)


def _odd_texts():
    base = " ".join(f"w{i}" for i in range(100))
    return [None, "", "  \n ", "one", "ONE", "one two", base, base + " end", base.upper(), "x " + base, LONG, LONG + " z", base.replace("w50", "é")]


def _edited_copies():
    """Copies of one text with up to 7 words replaced, so that many pairs lie just below or above the threshold."""
    draw = np.random.default_rng(5)
    copies = []
    for i in range(80):
        words = [f"w{k}" for k in range(120)]
        for place in draw.choice(120, i % 8, replace=False):
            words[place] = f"new{i}x{place}"
        copies.append(" ".join(words))
    return copies


@pytest.mark.parametrize("texts", [_odd_texts(), _edited_copies()], ids=["odd texts", "edited copies"])
def test_near_duplicates_equal_brute_force(spark, texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = near_duplicates(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_exact_duplicates_keep_the_index_over_batches(spark):
    path = work_folder(spark)
    texts = _odd_texts()
    first = {r.doc_id: r for r in exact_duplicates(_docs(spark, texts), DigestIndex(spark, path, 4)).collect()}
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "").lower() == (t or "").lower()]
        assert (first[i].keep_id, first[i].group_size, first[i].kept) == (max(same), len(same), i == max(same))
        assert first[i].text_sha256 == hashlib.sha256((t or "").lower().encode()).hexdigest()
    later = spark.createDataFrame([(900, "ONE"), (901, "new"), (None, "new")], "doc_id long, text string")
    index = DigestIndex(spark, path, 4)
    for _ in range(2):  # the same batch again changes nothing
        got = {r.doc_id: (r.keep_id, r.kept) for r in exact_duplicates(later, index).collect()}
        assert got == {900: (4, False), 901: (901, True), None: (901, False)}
    assert index.rows().count() == len({(t or "").lower() for t in texts}) + 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(90)]
    bad = [(100, None), (101, [1.0, None]), (120, [float("nan")] * 4), (140, [float("inf")] * 4), (160, [1.0])]
    got = [tuple(r) for r in top_k(spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>"), k=7, block=3, bins=4).collect()]
    usable = [(i, [np.floor(64 * x) for x in v] + [0] * (4 - len(v))) for i, v in [*vectors, bad[-1]]]
    want = []
    for q, v in usable:
        if q % 20 == 0:
            best = sorted((-int(np.dot(v, w)), i) for i, w in usable if i != q)[:7]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(got) == want
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_mix_meets_each_budget(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 50), f"s{i % 4}" if i % 9 else None) for i in range(900)] + [(7, "w " * 7, "s3")] * 3,
                                 "doc_id long, text string, source string")
    rows = mix(docs).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix(docs.repartition(5)).select("doc_id", "source", "mix.*").collect()), key=str)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
    total = sum(r["size"] for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * total) < 1e-6 * total
    assert repeated(mix(docs)).columns == docs.columns
    assert mix(docs.limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x", "http://net", "http://x.net/de", "https://example.com/de/5#t", "http://b.org/fr/",
            "http://planet/", *(f"http://casino.example.com/en/{i}" for i in range(30)), *(f"http://good.example.com/en/{i}" for i in range(30))]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    found = [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(8)]
    assert found == [("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net", "/en/1", "example.net/en/", "allow"),
                     ("net", "", None, "allow"), ("x.net", "/de", "net/", "block"), ("example.com", "/de/5", "example.com/de/", "block"),
                     ("b.org", "/fr/", "org/fr/", "allow"), ("planet", "/", None, "allow")]
    assert {rows[i].verdict for i in range(8, 38)} == {"block"} and {rows[i].verdict for i in range(38, 68)} == {"allow"}


def test_one_bad_branch_of_a_host(spark):
    # Made-up pages: those of one section are labelled bad, and one page in ten elsewhere.
    pages = [(k * 100 + i, f"http://good.example.com/{part}/{i}", part == "forum" or i % 10 == 0)
             for k, part in enumerate(("news", "forum", "shop")) for i in range(40)]
    pages += [(1000 + i, f"http://plain.example.org/{i}", True) for i in range(30)] + [(2000, "http://good.example.com/forum/new", None)]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, bad boolean"), bad_col="bad").collect()
    assert len(rows) == len(pages)
    assert {r.page_id for r in rows if r.verdict == "block"} == {i for i, url, _ in pages if "/forum/" in url or "plain" in url}


def test_a_deep_branch_and_labels_against_the_host_name(spark):
    # Made-up pages: a bad section five levels down, and good pages on a host whose name speaks against it.
    pages = [(k * 100 + i, f"http://good.example.com/a/b/c/d/{part}/{i}", part == "forum") for k, part in enumerate(("news", "forum", "shop")) for i in range(40)]
    pages += [(1000 + i, f"http://casino.example.org/{i}", False) for i in range(30)] + [(2000, "http://x.example.org/" + "s/" * 5000, None)]
    docs = spark.createDataFrame([(*p, "h", "t", 1) for p in pages], "page_id long, url string, bad boolean, host string, template string, n int")
    rows = judge_urls(docs, bad_col="bad").collect()
    assert len(rows) == len(pages)
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(100, 140))
    assert judge_urls(docs.limit(0)).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three"
            "<div class='ad'>buy this now and here</div><p>four</article><section id=comments>me too</section><footer>end</footer>")
    assert extract(page, {}) == "A & B one two three four"
    assert extract(page.replace("article", "div"), {}) == "A & B one two three four"
    rows = main_texts(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string"))
    assert [(r.page_id, r.n_chars) for r in rows.orderBy("page_id").collect()] == [(1, 24), (2, 0), (3, 0), (4, 0)]


@pytest.mark.parametrize("element", ["<svg-icon name=a></svg-icon>", "<title-bar>", "<svg viewBox='0 0 1 1'/>", "<svg/>", "<svg><title>x</title></svg>",
                                     "<svg\nid=a><text>x</text></svg>", "<template-part/>"])
def test_main_text_goes_on_after(element):
    assert extract(f"<body><p>one two three</p>{element}<p>four five six</p></body>", {}) == "one two three four five six"


@pytest.mark.parametrize("name", ["elementor-widget", "widget", "content has-sidebar", "no-sidebar", "comments-open"])
@pytest.mark.parametrize("around", ["article", "div"])
def test_main_text_in_wrappers(name, around):
    title, text = "A title of some words", "one two three four five six"
    noise = "<div class=sidebar>seven eight</div><div id=comments>" + "<p>me too</p>" * 20 + "</div>"
    page = f"<body><nav>menu</nav><{around}><div class='{name}'><h1>{title}</h1><p>{text}</p>{noise}</div></{around}><footer>end</footer>"
    assert extract(page, {}) == f"{title} {text}"
    parts = "".join(f"<div class='elementor-widget'><p>{text}</p></div>" for _ in range(3))
    assert extract(f"<body><{around}><h1>{title}</h1>{parts}{noise}</{around}>", {}) == " ".join([title, text, text, text])


def test_licence_notices(spark):
    texts = [None, "", "hello", "some words here\nReleased under the MIT License.\nand more", "licensed under CC BY-NC 4.0", LONG]
    found = [[n.licence for n in r.notices] for r in licence_notices(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert found == [[], [], [], ["MIT"], ["CC-BY-NC-4.0"], []]


def test_each_licence_text_is_told_from_its_neighbours():
    matcher = Matcher(TEMPLATES, 0.8)
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert [n["licence"] for n in matcher.find(f"Some words before it. {text} And some words after it.")] == [name], text


@pytest.mark.parametrize("licence, text", [
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("LGPL-2.1", "This software is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
     "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("GPL-1.0", "Licensed under the GNU General Public License v1."),
    ("GPL", "Licensed under the GNU General Public License v9."),
    ("GPL", "Some words. It is under the GNU General Public License."),
    ("MPL-1.0", "Licensed under the Mozilla Public License, version 1.0."),
    ("Apache-2.0", "Apache License\n    Version 2.0, January 2004\n http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"),
    ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later\nint x = 1;"),
    ("MIT", "# SPDX-License-Identifier: MIT"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, "
     "Version 1.3 or any later version published by the Free Software Foundation; with no Invariant Sections"),
    ("BSD-2-Clause", f"{BSD_START} {BSD_CLAUSES} {BSD_WARRANTY}".replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "AUTHOR")),
    ("BSD-3-Clause", f"{BSD_START} {BSD_CLAUSES} {BSD_NAMES} {BSD_WARRANTY}".replace("the copyright holder", "Example Ltd")),
])
def test_licence_notices_in_other_words(licence, text):
    assert [n["licence"] for n in Matcher(TEMPLATES, 0.8).find(text)] == [licence]


def test_notices_of_unknown_versions_and_repeated_notices():
    matcher = Matcher(TEMPLATES, 0.8)
    assert matcher.find("Licensed under the Mozilla Public License, version 7.3.") == []
    many = matcher.find("Released under the MIT License. Some other words here. " * 3000)
    assert [n["first_word"] for n in many] == [9 * i for i in range(3000)]


def test_notices_equal_a_plain_scan():
    # Made-up texts: notices with words replaced, among other words.
    draw = np.random.default_rng(3)
    names = {"MIT": TEMPLATES["MIT"][:2], "CC-BY-4.0": TEMPLATES["CC-BY-4.0"][:2], "ISC": TEMPLATES["ISC"][:1]}
    matcher = Matcher(names, 0.8)

    def pairs(text):
        words = re.findall(r"[a-z0-9]+", text.lower())
        return list(zip(words, words[1:]))

    for _ in range(200):
        name = str(draw.choice(list(names)))
        words = str(draw.choice(names[name])).split()
        for place in draw.choice(len(words), min(len(words), int(draw.integers(0, 4))), replace=False):
            words[place] = "other"
        text = "some words before " + " ".join(words) + " and after"
        row, fits = pairs(text), set()
        for licence, texts in names.items():
            for t in texts:
                own, size = set(pairs(t)), min(len(pairs(t)), len(row))
                for i in range(len(row) - size + 1):
                    stretch = set(row[i:i + size])
                    if 2 * len(stretch & own) >= 0.8 * (len(stretch) + len(own)) and (licence != "CC-BY-4.0" or "4.0" in text):
                        fits.add(licence)
        found = {n["licence"] for n in matcher.find(text)}
        assert found <= fits and bool(found) == bool(fits), text


def test_token_totals_follow_changes(spark):
    docs = with_token_count(spark.createDataFrame([(1, "a b c", "s", "en"), (2, None, "s", "en"), (3, "hello", None, None)],
                                                  "doc_id long, text string, source string, lang string"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    totals = TokenTotals(spark, work_folder(spark))
    for _ in range(2):
        totals.commit("first", inserted(docs))
    assert {(r.source, r.documents, r.tokens) for r in totals.totals().collect()} == {("s", 2, 3), (None, 1, 1)}
    totals.commit("second", deleted(docs.where("source is null")))
    one = docs.where("doc_id = 1")
    totals.commit("third", revised(one, one.selectExpr("source", "lang", "version", "tokens + 5 as tokens")))
    assert {(r.source, r.documents, r.tokens) for r in totals.totals().collect()} == {("s", 2, 8)}


@pytest.fixture(scope="module")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_ids_equal_the_library(spark, piece_model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    texts = [*_odd_texts(), "  two  spaces ", "tab\tline\r\nend\n", "日本語 😀 über", "a" * 3000]
    for row in encode_documents(_docs(spark, texts), piece_model, most_units=60).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.restored and library.decode(row.ids) == text


def test_unigram_units_take_the_best_path(spark):
    pieces = {"▁a": -2.0, "b": -3.0, "▁ab": -5.5, "bc": -3.5, "c": -3.0, "▁": -4.0, "a": -4.0}
    model = Vocabulary({p: i + 300 for i, p in enumerate(pieces)}, pieces, 3, True, True)
    units = ["▁abc", "▁ab", "abcé", "▁"]
    rows = {r.unit: tuple(r.ids) for r in encode_units(spark.createDataFrame([(u,) for u in units], "unit string"), model).collect()}
    assert rows == {u: encode_unit(u, model) for u in units} and rows["▁abc"] == (300, 303)


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(2)
    # Made-up texts: random syllables, with one marked word in the toxic ones.
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 300, 60)) + (" badword" if i % 5 == 0 else ""), int(i % 7 == 0), int(i % 5 == 0))
            for i in range(900)] + [(901, None, 0, 0), (902, "", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, poor int, toxic int")
    chain = train_chain(docs.where("doc_id < 600 or doc_id > 900"), ("poor", "toxic"))
    held_out = toxicity_scores(docs.where("doc_id >= 600"), chain).select("toxic", "toxicity.toxic").toDF("label", "p").collect()
    assert all((r.p >= 0.5) == bool(r.label) for r in held_out)
