"""Grouping spelling variants of words, by sorted rotations.

A word gets an end mark and is written in all of its rotations. Two words that
differ in one letter have rotations that are equal but for the last letter, and
a word without a letter has a rotation that is the other's without its last
letter. So all words at one edit from each other meet when rotations are sorted
with and without their last letter, and no word is compared with one that is
further away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.llm.exact_duplicates import CAPITALS
from txscreen.llm.storage import materialise

END = "\0"  # marks the end of a word within its rotations
LETTERS = "[a-zÀ-ÿ]"  # after lower-casing A-Z


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 1) -> DataFrame:
    """Every maximal run of at least ``shortest`` Latin letters, as (id, ``word``), with A-Z in lower case."""
    lowered = F.translate(text_col, CAPITALS, CAPITALS.lower())
    runs = F.regexp_extract_all(lowered, F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """The places at which each word meets its neighbours.

    ``whole`` marks a full rotation; the others lack their last letter. Taking
    any letter out of a run of equal ones gives the same word, so ``last`` marks
    the one place that counts for this.
    """
    turned = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.concat(
        F.substring("word", i + 1, F.length("word")), F.lit(END), F.substring("word", F.lit(1), i)))
    turned = words.select("word", "n", F.explode(turned).alias("turned"))
    short = F.struct(F.expr("left(turned, length(turned) - 1)").alias("key"), F.lit(False).alias("whole"),
                     (F.right("turned", F.lit(1)) != F.left("turned", F.lit(1))).alias("last"))
    full = F.struct(F.col("turned").alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("last"))
    both = F.when(F.endswith("turned", F.lit(END)), F.array(full)).otherwise(F.array(full, short))
    return turned.select("word", "n", F.explode(both).alias("place")).select("word", "n", "place.*")


def near_words(words: DataFrame) -> DataFrame:
    """Of distinct (word, n): ``n_near``, the number of words at one edit, and ``nearest``, the most frequent of them.

    Words without such neighbours are left out. Words that meet at a place
    differ in one letter there, so there are at most as many of them as the alphabet has letters.
    """
    places = _rotations(words).withColumn("met", F.count("*").over(Window.partitionBy("key"))).where("met > 1")
    member = F.struct((-F.col("n")).alias("order"), "word", "whole", "last")
    met = places.groupBy("key").agg(F.collect_list(member).alias("members")).select("members", F.explode("members").alias("one"))

    def near(other: Column) -> Column:
        one = F.col("one")
        replaced = ~one["whole"] & ~other["whole"] & (one["word"] != other["word"])
        return replaced | (one["whole"] & other["last"]) | (one["last"] & other["whole"])

    found = met.select("one.word", F.filter("members", near).alias("near")).where("size(near) > 0")
    best = F.array_min(F.transform("near", lambda w: F.struct(w["order"].alias("order"), w["word"].alias("word"))))
    found = found.select("word", F.size("near").alias("n"), best.alias("best"))
    return found.groupBy("word").agg(F.sum("n").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.order")).alias("n")).alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """Of (word, form): the last word that following forms leads to. Each pass doubles the steps taken."""
    steps = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialise(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                      F.col("further").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        steps = longer.drop("moved")


def spelling_variants(words: DataFrame, word_col: str = "word", shortest: int = 7, least: int = 2, ratio: float = 10) -> DataFrame:
    """Leads each word to the far more frequent one that it is probably a variant of.

    ``words`` has a row for every occurrence of a word. Those of at least
    ``shortest`` letters that occur ``least`` times or more are grouped. A word's
    ``form`` is the most frequent word at one inserted, deleted or replaced
    letter, if that occurs ``ratio`` (above 1) times as often or more; ties go to the
    first in code-point order. ``root`` is the last word reached by following
    forms, or the word itself.

    Returns a row for each word: ``word``, ``form``, ``root``, ``n`` (its
    occurrences), ``n_near`` (words at one edit) and ``form_n``. Nulls, and words with a NUL character, are left out.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead round in circles")
    word = F.col(word_col)
    words = words.select(word.alias("word")).where((F.length("word") >= shortest) & ~F.contains("word", F.lit(END)))
    counts = materialise(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    common = F.col("nearest.n") >= ratio * F.col("n")
    formed = materialise(counts.join(near_words(counts), "word", "left").select(
        "word", F.when(common, F.col("nearest.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("nearest.n")).alias("form_n")))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
