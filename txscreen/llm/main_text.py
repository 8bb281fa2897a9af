"""Main text of web pages: the run of tokens that scores highest as content.

A page becomes a row of tokens, its words and its tags. Each kind of token has
a weight, positive if it is commoner inside articles than around them; pages
that mark their article serve as the labelled ones. One linear scan finds the
contiguous region with the highest sum, and its text is the result.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<svg(?=[\s/>])[^>]*/>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
#: Elements that flow with the words around them; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that never hold main text.
AROUND = frozenset("head nav footer aside form button select dialog menu".split())
#: The same, said by a word in the element's class, id or role; see ``wrappers`` for names that don't count.
AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
REPLIES = frozenset("comment comments disqus".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def _around_names(attributes: str) -> set[str]:
    """The class names, ids and roles that hold a word for what lies around the main text."""
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower().split() if attributes else []
    return {name for name in names if not AROUND_WORDS.isdisjoint(re.split(r"[\W_]+", name))}


def _count_names(page: str, pieces: list[re.Match[str]], left_out: set[str]) -> tuple[Counter[tuple[str, bool]], set[str]]:
    """Words by the names they lie under ("" for all) and whether in a marked article, and the names that hold an ``h1``.

    Links, menus and the elements of ``left_out`` don't count.
    """
    words: Counter[tuple[str, bool]] = Counter()
    headed: set[str] = set()
    opened: dict[str, list[set[str]]] = {}  # by tag, the names of each open element
    names: Counter[str] = Counter()
    at = article = depth = 0
    link, around = False, ""
    for m in [*pieces, None]:
        end = m.start() if m else len(page)
        if end > at and not link and not around and left_out.isdisjoint(names):
            n = len(page[at:end].split())
            for name in ("", *names) if n else ():
                words[name, article > 0] += n
        if not m:
            break
        at, tag, ends = m.end(), (m[3] or "").lower(), bool(m[2])
        if tag in ARTICLE:
            if not (around and article):
                link, around, article = False, "", max(0, article + (-1 if ends else 1))
        elif around:
            if tag == around:
                depth += -1 if ends else 1
                around = around if depth else ""
        elif not ends and (tag in AROUND or (tag == "header" and not article)):
            around, depth = tag, 1
        elif tag == "a":
            link = not ends
        elif tag and tag not in VOID and tag not in ("html", "body"):
            if tag == "h1":
                headed.update(names)
            if not ends:
                own = _around_names(m[4])
                if own or tag in opened:
                    opened.setdefault(tag, []).append(own)
                    names.update(own)
            elif opened.get(tag):
                names -= Counter(opened[tag].pop())
    return words, headed


def wrappers(page: str, pieces: list[re.Match[str]]) -> set[str]:
    """Names such as ``has-sidebar`` or ``elementor-widget`` whose elements hold most of the page's words.

    All elements of a name count together, as page builders wrap each
    paragraph on its own. Only words that could be main text count, on a page
    that marks its article those inside. Side bars, adverts and reader comments
    can be longer than the article, so names that are a listed word by
    themselves or speak of comments never count without a main heading inside.
    """
    words, headed = _count_names(page, pieces, set())
    certain = {name for name, _ in words if name not in headed and name != "widget" and (
        name in AROUND_WORDS or not REPLIES.isdisjoint(re.split(r"[\W_]+", name)))}
    if certain:
        words, _ = _count_names(page, pieces, certain)
    marked = words["", True] > 0
    return {name for name, inside in words if name and inside == marked and 2 * words[name, inside] > words["", inside]}


def _is_around(tag: str, attributes: str, in_article: bool, ignored: set[str]) -> bool:
    if tag in ("html", "body") or tag in ARTICLE:
        return False
    return tag in AROUND or (tag == "header" and not in_article) or not _around_names(attributes) <= ignored


def _ends(pieces: list[re.Match[str]]) -> dict[int, tuple[int, bool]]:
    """For each start tag, the piece that ends its element, and whether that is its own end tag.

    An end tag also ends what was opened inside its element and never closed.
    """
    ends: dict[int, tuple[int, bool]] = {}
    opened: list[tuple[str, int]] = []
    counts: Counter[str] = Counter()
    for i, m in enumerate(pieces):
        tag = (m[3] or "").lower()
        if tag and not m[2] and tag not in VOID:
            opened.append((tag, i))
            counts[tag] += 1
        elif tag and counts[tag]:
            while True:
                inner, start = opened.pop()
                counts[inner] -= 1
                ends[start] = i, inner == tag
                if inner == tag:
                    break
    return ends


def tokens(page: str) -> Iterator[tuple[str, str, bool, int]]:
    """Pieces of a page as (kind, text, whether in a marked article, number of words).

    The kind is ``word`` for text, ``around`` for all that lies in menus,
    adverts and the like, or else the name of a tag, which carries no text.
    An element that is left out goes on to its end tag, with all articles in it, such as comments and teasers. One
    without an end tag stops where an article begins, as does a form, since some pages put everything into one.
    """
    at = article = 0
    around, until, closed = False, -1, False  # whether an element is being left out, and how that ends
    pieces = list(TOKEN.finditer(page))
    ignored, ends = wrappers(page, pieces), _ends(pieces)
    for i, m in enumerate(pieces):
        if m.start() > at:
            text = page[at:m.start()]
            yield ("around" if around else "word"), text, article > 0, len(text.split())
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        own_end = around and i == until
        around = around and not own_end and (closed or article > 0 or tag not in ARTICLE)
        if tag in ARTICLE and not around:
            article = max(0, article + (-1 if m[2] else 1))
        elif not around and not own_end and not m[2] and tag not in VOID and _is_around(tag, m[4], article > 0, ignored):
            until, closed = ends.get(i, (-1, False))
            around, closed = True, closed and tag != "form"
        yield ("around" if around else tag), "", article > 0, 0
    if at < len(page):
        yield ("around" if around else "word"), page[at:], article > 0, len(page[at:].split())


def token_weights(pages: DataFrame, smoothing: float = 1.0) -> dict[str, float]:
    """Log ratio of each kind's share inside marked articles and outside, over all pages that mark one.

    Without such pages the result is empty, and words count 1, tags -1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column("html"):
                own = list(tokens(page.as_py() or ""))
                if any(inside for _, _, inside, _ in own):
                    for kind, text, inside, n in own:
                        counts[kind, inside] += n if text else 1
        rows = list(counts.items())
        yield pa.RecordBatch.from_arrays([pa.array([k for (k, _), _ in rows], pa.string()), pa.array([i for (_, i), _ in rows], pa.bool_()),
                                          pa.array([n for _, n in rows], pa.int64())], ["kind", "inside", "n"])

    counted = pages.select("html").mapInArrow(run, "kind string, inside boolean, n long").groupBy("kind").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "kind").limit(1000).collect()  # rarer kinds count as unknown
    inside, outside = sum(r["inside"] for r in rows), sum(r["n"] - r["inside"] for r in rows)
    return {r["kind"]: math.log((r["inside"] + smoothing) / (inside + smoothing)) - math.log(
        (r["n"] - r["inside"] + smoothing) / (outside + smoothing)) for r in rows} if inside else {}


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the highest sum; the longest of equals, (0, 0) if none is above 0."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > 0 and (total > best or (total == best and i + 1 - start > found[1] - found[0])):
            best, found = total, (start, i + 1)
    return found


def extract(page: str, weights: dict[str, float]) -> str:
    """The main text of one page: blocks in order, each with single spaces, joined by one space.

    On a page that marks its article, words outside of it count against a
    region, and tags inside cost nothing, so short first and last paragraphs
    stay. Elsewhere each tag costs up to one word. What is left out anyway
    costs nothing, so an advert doesn't split the text around it.
    """
    row = list(tokens(page))
    marked = any(inside for _, _, inside, _ in row)
    word = max(weights.get("word", 1.0), 0.01)

    def score(kind: str, text: str, inside: bool, n: int) -> float:
        if kind == "around" or (inside and not text):
            return 0.0
        if text:
            return n * word if inside or not marked else -n * word
        return max(-word, min(0.0, weights.get(kind, -word / 2)))

    start, end = best_region([score(*token) for token in row])
    return " ".join("".join(html.unescape(text) if text else "" if kind in INLINE else " "
                            for kind, text, _, _ in row[start:end] if kind != "around").split())


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extracts the main text of every page.

    Menus, site headers, footers, side bars, notices, adverts, forms, scripts,
    styles and reader comments are left out, character references are decoded,
    and white space becomes single spaces. Broken and cut-off pages are read
    as far as they go. Returns the id, the url, ``text`` (empty for null or
    empty pages and those without content) and ``n_chars``.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    weights = token_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py() or "", weights) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    found = pages.mapInArrow(run, f"id {kinds['id']}, url string, text string, n_chars long")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")
