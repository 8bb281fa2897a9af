"""Toxicity by a classifier chain.

Categories are predicted one after another by linear models, and each model
also sees the probabilities of the categories before it. While training, these
come from models that were fitted without the row in question (out of fold),
so later models learn from predictions as uncertain as those they will get.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.llm.words import PUNCTUATION, distinct, mix, word_hashes

PREFIXES = (4, 5)  # bytes; they let inflected and compound forms share what was learned


def features(text: str | None, buckets: int) -> np.ndarray:
    """Sorted numbers of what a text has: its hashed words and word beginnings, and its share of symbols in eighths."""
    data = (text or "").encode("utf-8", "replace")
    words, starts = word_hashes(data, PUNCTUATION)
    if not len(words):
        return np.empty(0, np.int64)
    codes = np.concatenate((PUNCTUATION[np.frombuffer(data, np.uint8)], np.zeros(max(PREFIXES), np.uint8)))
    codes_in_words = np.count_nonzero(codes) + data.count(b" ") + data.count(b"\n")
    found = [words, mix(np.array([8 * (len(data) - min(codes_in_words, len(data))) // len(data)], np.uint64))]
    beginning, whole = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
    for i in range(max(PREFIXES)):
        code = codes[starts + i]
        whole &= code != 0
        beginning = (beginning << np.uint64(8)) | code
        if i + 1 in PREFIXES:
            found.append(mix(beginning[whole] + np.uint64(i)))
    return distinct((np.concatenate(found) % np.uint64(buckets)).astype(np.int64))


@dataclass(frozen=True)
class Chain:
    """For each category: the weights of the features, of the earlier categories' log odds, and the offset."""

    categories: tuple[str, ...]
    words: np.ndarray
    earlier: np.ndarray
    offsets: np.ndarray

    def log_odds(self, found: np.ndarray) -> np.ndarray:
        """Of each category in turn, for one text."""
        scores = self.words[:, found].sum(axis=1) + self.offsets
        for i in range(1, len(scores)):
            scores[i] += self.earlier[i, :i] @ np.tanh(scores[:i] / 2)
        return scores


def _fit(columns: np.ndarray, sizes: np.ndarray, dense: np.ndarray, labels: np.ndarray, buckets: int,
         least_rows: int = 8, least_z: float = 6.0, rounds: int = 150, rate: float = 0.3) -> np.ndarray:
    """Logistic regression by adaptive gradient steps; weights of features, dense columns and offset in one array.

    ``columns`` holds the features of all rows, one row after another. Only
    features of ``least_rows`` rows whose number of positive rows is
    ``least_z`` standard deviations from chance get a weight: a corpus has far
    more words than labels.
    """
    n, share = len(labels), float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    rows = np.repeat(np.arange(n), sizes)
    seen, positive = np.bincount(columns, minlength=buckets), np.bincount(columns, labels[rows], buckets)
    z = (positive - seen * share) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    chosen = np.flatnonzero((seen >= least_rows) & (np.abs(z) >= least_z))
    place = np.full(buckets, -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[columns] >= 0
    rows, columns, m = rows[keep], place[columns[keep]], len(chosen)
    weights, squares = np.zeros(m + dense.shape[1] + 1), np.full(m + dense.shape[1] + 1, 1e-8)
    balance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / n
    for _ in range(rounds):
        scores = np.bincount(rows, weights[columns], n) + dense @ weights[m:-1] + weights[-1]
        error = balance * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels)
        step = np.concatenate((np.bincount(columns, error[rows], m), error @ dense, [error.sum()]))
        squares += step**2
        weights -= rate * step / np.sqrt(squares)
    out = np.zeros(buckets + dense.shape[1] + 1)
    out[chosen], out[buckets:] = weights[:m], weights[m:]
    return out


def train_chain(labelled: DataFrame, categories: Sequence[str], text_col: str = "text", max_rows: int = 8_000,
                buckets: int = 1 << 18, folds: int = 3) -> Chain:
    """Fits a chain on at most ``max_rows`` labelled rows, chosen by a hash of their text.

    ``labelled`` has the text and a 0/1 column per category; rows with a null
    label are left out. Only the hashed features of the sample reach the
    driver, and the models are fitted there.
    """
    known = labelled.select(F.col(text_col).alias("text"), *[F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)]).dropna(
        subset=[f"label_{i}" for i in range(len(categories))])
    # A little less than the maximum, so that chance doesn't take the sample beyond it and reruns agree.
    share = min(1.0, 0.95 * max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py(), buckets).astype(np.int32) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), *batch.columns[1:]], ["found", *batch.schema.names[1:]])

    rows = sample.mapInArrow(run, "found array<int>, " + ", ".join(f"label_{i} int" for i in range(len(categories)))).toArrow().combine_chunks()
    if not rows.num_rows:
        return Chain(tuple(categories), np.zeros((len(categories), buckets)), np.zeros((len(categories),) * 2), np.full(len(categories), -10.0))
    lists = rows.column("found").combine_chunks()
    sizes, columns = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy().astype(np.int64)
    labels = np.stack([rows.column(f"label_{i}").to_numpy() for i in range(len(categories))]).astype(float)
    n = len(sizes)
    fold = np.arange(n) % folds
    of_column = np.repeat(fold, sizes)
    row_of = np.repeat(np.arange(n), sizes)
    dense, fitted = np.zeros((n, 0)), []
    for i in range(len(categories)):
        fitted.append(_fit(columns, sizes, dense, labels[i], buckets))
        if i + 1 < len(categories):
            unseen = np.zeros(n)
            for k in range(folds):
                rest, own = fold != k, fold == k
                if rest.any() and own.any():
                    w = _fit(columns[of_column != k], sizes[rest], dense[rest], labels[i][rest], buckets)
                    scores = np.bincount(row_of, w[columns], n) + dense @ w[buckets:-1] + w[-1]
                    unseen[own] = np.tanh(scores[own] / 2)  # 2 p - 1
            dense = np.column_stack((dense, unseen))
    earlier = np.zeros((len(categories),) * 2)
    for i, w in enumerate(fitted):
        earlier[i, :i] = w[buckets:-1]
    return Chain(tuple(categories), np.stack([w[:buckets] for w in fitted]), earlier, np.array([w[-1] for w in fitted]))


def toxicity_scores(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """Adds ``toxicity``, a struct with the probability of each category, to every document.

    Null, empty and wordless texts get the probabilities of a text without
    features. A ``toxicity`` column in the input is replaced.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def score(texts):
        import pandas as pd

        model = shared.value
        buckets = model.words.shape[1]
        rows = np.array([model.log_odds(features(t, buckets)) for t in texts]).reshape(-1, len(model.categories))
        return pd.DataFrame(1 / (1 + np.exp(-np.clip(rows, -30, 30))), columns=list(model.categories))

    return docs.withColumn("toxicity", score(text_col))
