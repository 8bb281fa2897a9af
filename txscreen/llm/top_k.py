"""Exact top-k search by inner product, by distributed selection over score histograms.

Every query is scored against every vector. A first pass counts scores in
coarse bins, and further passes split the bin that holds each query's k-th
highest score, until that score is known. A last pass keeps what lies above
it, and the smallest ids among what equals it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txscreen.llm.storage import materialise


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v) with v = floor(scale * x); without null ids and vectors that are null or hold null, NaN or infinity."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with 0; ``width`` is that of the longest."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scan(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, schema: str,
          found: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """Applies ``found(scores, own, vector ids)`` to the scores of all queries against a few vectors at a time."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                others = part.column("id").to_numpy()
                scores = (queries @ _matrix(part.column("v"), queries.shape[1], queries.dtype.type).T).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found(scores, ids[:, None] == others, others)], names)

    return vectors.mapInArrow(run, schema)


def _count_bins(low: np.ndarray, step: np.ndarray, k: int, bins: int) -> Callable:
    """Counts scores per query and bin. The last bin holds all that is higher, the first all that is lower.

    Bins below the k-th score of the vectors at hand can't hold the k-th score of all, and are left out.
    """

    def found(scores: np.ndarray, own: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
        place = np.clip((scores - low[:, None]) // step[:, None] + 1, 0, bins + 1)
        place += np.arange(len(scores))[:, None] * (bins + 2)
        counts = np.bincount(place[~own], minlength=len(scores) * (bins + 2)).reshape(len(scores), -1)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bin_ = np.nonzero((counts > 0) & (above < k))
        return [query, bin_, counts[query, bin_]]

    return found


def _kth_scores(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, bound: int, k: int, bins: int) -> np.ndarray:
    """Each query's k-th highest score, or ``-bound`` if it has fewer than k."""
    low, high = np.full(len(ids), -bound), np.full(len(ids), bound + 1)  # low <= k-th score < high
    while (high - low > 1).any():
        step = np.maximum(1, -(-(high - low) // bins))
        counts = (_scan(vectors, ids, queries, "query long, bin long, n long", _count_bins(low, step, k, bins))
                  .groupBy("query", "bin").agg(F.sum("n").alias("n")))
        higher = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        place = np.zeros(len(ids), np.int64)
        # One row for each query of the block.
        kth = counts.withColumn("higher", higher).where(F.col("higher") >= k).groupBy("query").agg(F.max("bin").alias("bin")).toPandas()
        place[kth["query"]] = kth["bin"]
        low, high = np.where(place > 0, low + (place - 1) * step, low), np.where(place > 0, np.minimum(high, low + place * step), low + 1)
    return low


def _at_least(lowest: np.ndarray, k: int) -> Callable:
    """All scores above each query's k-th, and of those equal to it the k smallest ids at hand."""

    def found(scores: np.ndarray, own: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(others, kind="stable")
        scores, own, others = scores[:, order], own[:, order], others[order]
        equal = (scores == lowest[:, None]) & ~own
        keep = ((scores > lowest[:, None]) & ~own) | (equal & (equal.cumsum(axis=1) <= k))
        query, vector = np.nonzero(keep)
        return [query, others[vector], scores[query, vector]]

    return found


def top_k(vectors: DataFrame, k: int = 20, query_every: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 64, block: int = 4096, bins: int = 256) -> DataFrame:
    """The k highest inner products of each query with all vectors but itself.

    Components are turned into floor(scale * x) and scores are integers, so
    results are exact. Queries are the vectors whose id is divisible by
    ``query_every``; they are taken in blocks of at most ``block``, which
    bounds what is broadcast. Ties go to the smaller id. Vectors that are null
    or hold null or non-finite components take no part; a shorter vector
    counts as filled up with zeros. Of queries that share an id, the smallest
    vector counts. Returns ``query_id``, ``rank`` from 1,
    the vector's id and ``score``.
    """
    spark = vectors.sparkSession
    vectors = materialise(quantised(vectors, id_col, vector_col, scale))
    names = f"query_id long, rank int, {id_col} long, score long"
    size = vectors.agg(F.max(F.size("v")), F.max(F.expr("aggregate(v, 0D, (s, x) -> s + double(x) * x)"))).first()
    width, bound = size[0] or 0, int(size[1] or 0) + 1  # by Cauchy and Schwarz, no score is beyond the largest square
    kind = np.float64 if bound < 2**52 else np.int64
    chosen = materialise(vectors.where(F.col("id") % query_every == 0).groupBy("id").agg(F.min("v").alias("v")))
    parts, rest = [], chosen
    while (rows := rest.orderBy("id").limit(block).toArrow().combine_chunks()).num_rows:
        ids, column = rows.column("id").combine_chunks(), rows.column("v").combine_chunks()
        ids, queries = ids.to_numpy(), _matrix(column, width, kind)
        rest = chosen.where(F.col("id") > int(ids[-1]))
        lowest = _kth_scores(vectors, ids, queries, bound, k, bins)
        hits = _scan(vectors, ids, queries, f"query long, {id_col} long, score long", _at_least(lowest, k))
        numbered = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), id_col))
        parts.append(materialise(hits.withColumn("rank", rank).where(F.col("rank") <= k).join(numbered, "query")
                                 .select("query_id", "rank", id_col, "score")))
    out = spark.createDataFrame([], names)
    for part in parts:
        out = out.union(part)
    return out
