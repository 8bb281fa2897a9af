"""Mining hard negatives by threshold joins over an inverted index of dimensions.

For each anchor, rows are searched whose inner product reaches a threshold.
Vectors are posted under their dimensions, but for a tail of dimensions so short
that it can't lift a score to the threshold on its own. Scores add up along the
posting lists. What a pair could still gain is bounded by the norms of the
dimensions left, and pairs that can't reach the threshold are given up. The
threshold starts high and is lowered for those anchors whose windows aren't full.

Anchors and rows meet in blocks of a fixed size, each pair of blocks in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.llm.storage import materialise

NUMBERS = 1 << 19  # in a block of vectors
ANCHORS = 64  # scored at once
STEP = 8  # dimensions with a posting list in common
NONE = -2.0**62  # stands for the score of a pair that was given up
KEY = ["anchor_id", "positive_id"]


def labelled_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, v) with v = floor(scale * x), one row for each id, without rows that lack a part or hold NaN or infinity."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    v = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), v.alias("v")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with 0."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _norms_left(rows: np.ndarray) -> np.ndarray:
    """Of each row, the norm of its dimensions from each step on; a little more, for rounding."""
    squares = np.add.reduceat(rows**2, np.arange(0, rows.shape[1], STEP), axis=1)
    norms = np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1]) * (1 + 1e-9)
    return np.hstack((norms, np.zeros((len(rows), 1))))


def scores_from(low: np.ndarray, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors and rows that reach the anchor's threshold, and ``NONE`` for all others."""
    by_weight = np.argsort(-(rows**2).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, by_weight], rows[:, by_weight]
    anchors_left, rows_left = _norms_left(anchors), _norms_left(rows)
    # Steps under which each row is posted. Rows with most of them come first, so a posting list is a range of rows.
    posted = (rows_left[:, :-1] * anchors_left[:, :-1].max(axis=0) >= low.min()).sum(axis=1)
    order = np.argsort(-posted, kind="stable")
    rows, rows_left, posted = rows[order], rows_left[order], posted[order]
    steps = [slice(at, at + STEP) for at in range(0, rows.shape[1], STEP)]
    sums = np.zeros((len(anchors), len(rows)))
    for number, step in enumerate(steps):
        length = np.count_nonzero(posted > number)
        sums[:, :length] += anchors[:, step] @ rows[:length, step].T

    a, r = np.nonzero(sums + anchors_left[:, posted] * rows_left[np.arange(len(rows)), posted] >= low[:, None])
    found = sums[a, r]
    for number in range(posted.min(initial=len(steps)), len(steps)):
        due, step = np.flatnonzero(posted[r] <= number), steps[number]
        found[due] += np.einsum("ij,ij->i", anchors[a[due], step], rows[r[due], step])
        after = np.maximum(posted[r], number + 1)
        able = found + anchors_left[a, after] * rows_left[r, after] >= low[a]
        a, r, found = a[able], r[able], found[able]
    out = np.full(sums.shape, NONE)
    reached = found >= low[a]
    out[a[reached], order[r[reached]]] = found[reached]
    return out


def _highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of each row; of equal ones, the first."""
    if scores.shape[1] > k:
        kth = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > kth, scores == kth
        taken = above | (equal & (equal.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
        return np.nonzero(taken & (scores > NONE))
    return np.nonzero(scores > NONE)


def _search(searches: DataFrame, vectors: DataFrame, size: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """Of each search, the k highest scores from ``low`` to ``high`` among rows of the same label, or of all others."""
    count, width = size
    blocks = -(-count * width // NUMBERS)
    groups = max(1, -(-searches.select("anchor_id").distinct().count() * width // NUMBERS))

    def run(searches: pa.Table, rows: pa.Table) -> pa.Table:
        parts = [[], [], [], []]
        if searches.num_rows and rows.num_rows:
            rows = rows.sort_by("id")
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"], width)
            searches = searches.sort_by("anchor_id")
            anchor_ids, first, which = np.unique(searches["anchor_id"].to_numpy(), return_index=True, return_inverse=True)
            anchors, anchor_labels = _matrix(searches["v"].take(first), width), searches["label"].to_numpy()[first]
            goals, low, high = (searches[c].to_numpy() for c in ("positive_id", "low", "high"))
            for start in range(0, len(first), ANCHORS):
                some = slice(start, start + ANCHORS)
                at = np.flatnonzero((which >= start) & (which < start + ANCHORS))
                lowest = np.minimum.reduceat(low[at], np.flatnonzero(np.diff(which[at], prepend=-1)))
                scores = scores_from(lowest, anchors[some], vectors)
                wanted = (anchor_labels[some, None] == labels) == same_label
                scores[~wanted | (anchor_ids[some, None] == ids)] = NONE
                scores = scores[which[at] - start]
                scores[(scores < low[at, None]) | (scores > high[at, None])] = NONE
                search, row = _highest(scores, k)
                for part, column in zip(parts, (anchor_ids[which[at[search]]], goals[at[search]], ids[row], scores[search, row]), strict=True):
                    part.append(column.astype(np.int64))
        columns = [pa.array(np.concatenate(part) if part else [], pa.int64()) for part in parts]
        return pa.Table.from_arrays(columns, [*KEY, "id", "score"])

    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block_of = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    left = searches.withColumn("group", block_of("anchor_id", groups)).withColumn("block", spread(blocks))
    right = vectors.withColumn("block", block_of("id", blocks)).withColumn("group", spread(groups))
    return left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(
        run, "anchor_id long, positive_id long, id long, score long")


def _filled(searches: DataFrame, lows: Sequence[Column], vectors: DataFrame, size: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """The first k hits of each search. Searches with fewer than k go on with the next lower threshold, up to the last."""
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.desc("score"), "id"))
    done = []
    for number, low in enumerate(lows):
        hits = materialise(_search(searches.withColumn("low", low.cast("double")), vectors, size, k, same_label)
                           .withColumn("rank", rank).where(F.col("rank") <= k))
        if number < len(lows) - 1:
            full = hits.where(F.col("rank") == k).select(*KEY)
            searches = materialise(searches.join(full, KEY, "left_anti"))
            hits = hits.join(full, KEY, "left_semi")
        done.append(hits)
        if searches.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return materialise(found)


def hard_negatives(rows: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Finds rows of other labels that are nearly as close to an anchor as its positives are, but not closer.

    Anchors are the rows whose id is divisible by ``anchor_every``. Components
    become floor(scale * x), and scores are integer inner products, exact up to
    2**52. Higher scores come first, ties go to the smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label; for each of
    them, up to ``negatives`` rows of other labels are taken whose scores are
    at least ``percent`` of the positive's and not above it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id, label or vector, or with a null, NaN
    or infinite component, take no part. Shorter vectors count as filled up with zeros. Of rows that share an id, the one
    with the smallest label and vector counts.
    """
    vectors = materialise(labelled_vectors(rows, id_col, vector_col, label_col, scale))
    count, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    size = (max(1, count), max(1, width or 0))
    square = F.expr("aggregate(v, 0D, (s, x) -> s + double(x) * x)")
    anchors = vectors.where(F.col("id") % anchor_every == 0).select(F.col("id").alias("anchor_id"), "label", "v")
    # Until its positives are known, an anchor stands in their place.
    first = anchors.withColumns({"positive_id": F.col("anchor_id"), "high": F.lit(-NONE)})
    nearest = _filled(first, [square * share for share in (0.5, 0.35, 0.25, 0.15)] + [F.lit(NONE / 2)], vectors, size, positives, True)
    nearest = nearest.where("score >= 0").select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    windows = materialise(nearest.join(anchors, "anchor_id").withColumn("high", F.col("positive_score").cast("double")))
    lowest = F.ceil(F.col("high") * percent / 100)
    found = _filled(windows.drop("positive_score"), [F.greatest(F.col("high") * (100 + percent) / 200, lowest), lowest], vectors, size, negatives, False)
    return found.join(nearest, KEY).select(*KEY, "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
