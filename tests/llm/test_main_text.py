"""Main text of pages with comments, teasers and broken markup, and the search for the best region. All pages are made up."""

from __future__ import annotations

import random

import pytest

from txscreen.llm.main_text import best_region, extract

POST = "<h1>A title</h1><p>one two three four five six</p><p>seven eight nine ten</p>"
TEXT = "A title one two three four five six seven eight nine ten"


@pytest.mark.parametrize("after", [
    '<div id="comments"><h2>2 replies</h2><article class="comment-body"><p>I do not agree at all</p></article><article>Nor do I</article></div>',
    '<section class="related"><article><h3>Another post</h3><p>a teaser of it</p></article></section>',
    "<aside><article>one more</article></aside><footer>the end</footer>"])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_articles_around_the_post_are_left_out(tag, after):
    assert extract(f"<body><nav>home</nav><{tag}>{POST}</{tag}>{after}</body>", {}) == TEXT
    assert extract(f"<body><{tag}>{POST}{after}</{tag}></body>", {}) == TEXT


def test_posts_behind_or_inside_unusual_elements_are_kept():
    assert extract(f"<body><nav>home<article>{POST}</article></body>", {}) == TEXT  # the menu was never closed
    assert extract(f"<body><form id='page'><article>{POST}</article></form></body>", {}) == TEXT
    assert extract(f"<body><div><article><div class='ad'>buy{POST.replace('<h1>', '</div><h1>')}</article></div></body>", {}) == TEXT


@pytest.mark.parametrize("tag", ['<p title="abc>', "<p title='abc>", '<p class=x" id=y>'])
def test_a_quote_that_never_ends_leaves_no_markup(tag):
    assert extract(f"{tag}Hello dear reader", {}) == "Hello dear reader"


def test_best_region_equals_a_search_of_all():
    draw = random.Random(6)
    for _ in range(300):
        scores = [float(draw.randint(-3, 3)) for _ in range(draw.randint(0, 12))]
        sums = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
        best = max(sums.values(), default=0)
        start, end = best_region(scores)
        assert sum(scores[start:end]) == max(best, 0) and (best > 0) == (end > start)
