"""URL filters: fixed rules, and templates learned from the paths of each host.

The paths of a host form a tree. Segments that vary from page to page become
wildcards, and branches whose labelled pages are bad about as often as those of
their siblings are merged. A template is rejected by its share of bad pages,
smoothed towards the share of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.llm.exact_duplicates import CAPITALS
from txscreen.llm.storage import materialise

#: (verdict, host and path): a rule holds for the host, its subdomains and all paths that begin with its own.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Words in a host name that label those of its pages as bad which have no label of their own.
BAD_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
DEPTH = 8  # most path segments of the tree; what lies deeper counts as one last segment


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def _segments() -> Column:
    return F.filter(F.split("path", "/"), lambda s: s != "")


def path_templates(paths: DataFrame, depth: int = DEPTH, least_children: int = 5, most_visits: float = 20.0) -> DataFrame:
    """Adds ``template`` to (host, path, n): an array of segments, ``*`` where the segment varies.

    The children of a node vary if there are ``least_children`` or more and
    a child has fewer than ``most_visits`` pages on average.
    """
    last = F.when(F.size("all") > DEPTH, F.array(F.array_join(F.slice("all", DEPTH, 1 << 30), "/"))).otherwise(F.slice("all", DEPTH, 1))
    rows = paths.withColumn("all", _segments()).withColumn("segments", F.concat(F.slice("all", 1, DEPTH - 1), last)).drop("all")
    rows = materialise(rows.withColumn("template", F.array().cast("array<string>")))
    for level in range(depth):
        own = F.get("segments", F.lit(level))
        nodes = (rows.where(own.isNotNull()).groupBy("host", "template", own.alias("segment")).agg(F.sum("n").alias("n"))
                 .groupBy("host", "template").agg(F.count("*").alias("children"), F.sum("n").alias("pages")))
        varies = nodes.select("host", "template", ((F.col("children") >= least_children) & (
            F.col("pages") < most_visits * F.col("children"))).alias("varies"))
        rows = materialise(rows.join(varies, ["host", "template"], "left").withColumn("template", F.when(
            own.isNull(), F.col("template")).otherwise(F.concat("template", F.array(F.when(F.col("varies"), "*").otherwise(own))))).drop("varies"))
    return rows.drop("segments")


def merged_branches(leaves: DataFrame, depth: int = DEPTH, most_z: float = 2.0) -> DataFrame:
    """Adds ``merged`` to (host, template, labelled, bad): the template with like branches made one.

    From the deepest segment up, a branch joins the branches beside it unless
    its number of bad pages is ``most_z`` standard deviations or more from
    what their common share predicts.
    """
    rows = leaves.withColumn("merged", F.col("template"))
    for level in reversed(range(depth)):
        beside = F.transform("merged", lambda s, i: F.when(i == level, "*").otherwise(s))
        branches = rows.withColumn("beside", beside).groupBy("host", "beside", "merged").agg(
            F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        pooled = branches.groupBy("host", "beside").agg((F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).alias("rate"))
        spread = F.sqrt(F.col("labelled") * F.col("rate") * (1 - F.col("rate")))
        alike = F.abs(F.col("bad") - F.col("labelled") * F.col("rate")) <= most_z * spread
        renamed = branches.join(pooled, ["host", "beside"]).select("host", "merged", F.when(alike, F.col("beside")).otherwise(F.col("merged")).alias("now"))
        rows = materialise(rows.join(renamed, ["host", "merged"]).withColumn("merged", F.col("now")).drop("now"))
    return rows


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, bad_host_words: Sequence[str] = BAD_HOST_WORDS,
               reject_at: float = 0.5, smoothing: float = 1.0, id_col: str = "page_id", url_col: str = "url",
               bad_col: str | None = None) -> DataFrame:
    """Allows or blocks the URL of every page.

    The longest fitting rule decides. Other URLs are blocked if the smoothed
    share of bad pages in their template is ``reject_at`` or more. Pages are
    labelled good by the rules that allow them, others by ``bad_col``, a
    boolean column on the page itself, such as on its text, and where that is
    null or not given, bad by words in the host's name. Blocking rules label nothing, as
    they say where they end. Returns the id, ``host``, ``path``, ``rule`` and ``verdict``, and with them the
    ``template`` and its ``bad_share``. URLs that are null or lack ``://``
    have an empty host and path, and are allowed unless a rule says otherwise.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    own = F.col(bad_col).cast("int") if bad_col else F.lit(None).cast("int")
    judged = materialise(pages.select(F.col(id_col), host.alias("host"), path.alias("path"), own.alias("own")).withColumn(
        "found", longest_rule(F.col("host"), F.col("path"), rules)))
    named = F.when(F.exists(F.split("host", "[.-]"), lambda word: word.isin(list(bad_host_words))), F.lit(1))
    bad = F.when(F.col("found.verdict") == "allow", F.lit(0)).otherwise(F.coalesce("own", named))
    # Levels that no path reaches would change nothing.
    depth = min(DEPTH, judged.agg(F.max(F.size(_segments()))).first()[0] or 0)
    paths = path_templates(judged.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count(bad).alias("labelled"), F.coalesce(F.sum(bad), F.lit(0)).alias("bad")), depth)
    leaves = merged_branches(paths.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")), depth)
    # Pages without a label count as good here, so a template needs bad pages of its own to be rejected.
    corpus = min(reject_at / 2, paths.agg((F.sum("bad") / F.sum("n")).alias("rate")).first()["rate"] or 0.0)
    shares = leaves.groupBy("host", "merged").agg(
        ((F.sum("bad") + smoothing * corpus) / (F.sum("labelled") + smoothing)).alias("bad_share"))
    templates = materialise(leaves.join(shares, ["host", "merged"]).select("host", "template", "merged", "bad_share"))
    known = materialise(paths.join(templates, ["host", "template"]).select(
        "host", "path", F.concat(F.lit("/"), F.array_join("merged", "/")).alias("template"), "bad_share"))
    method = F.when((F.col("bad_share") >= reject_at) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.join(known, ["host", "path"]).select(
        id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", method).alias("verdict"), "template", "bad_share")
