"""SentencePiece encoding and decoding, with a relational lattice.

Text is cut into units, words with the spaces before them, line ends and tabs;
no piece crosses their bounds. Frequent units are encoded once: their substrings are joined with
the piece table, the edges found are grouped by unit, and a fold over them
gives the path. For unigram models this is the Viterbi recursion. Models of
the byte-pair kind aren't defined by a best sum but by the order of merges, so
there the fold applies the edges in that order. Documents then take the ids
of their units from the finished table. That table has a fixed limit; units
beyond it, each seen a few times at most, are encoded where they occur.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscreen.llm.storage import materialise

SPACE = "▁"  # stands for a space inside pieces
UNIT = f"{SPACE}*[^{SPACE}\\n\\t]+|{SPACE}+|[\\n\\t]"
SLICE = 1024  # documents encoded at once
COUNTED = 200_000  # distinct units that a task counts before it hands them on


@dataclass(frozen=True)
class Vocabulary:
    """The ordinary pieces of a model with their scores, and where its 256 byte pieces begin."""

    ids: dict[str, int]
    scores: dict[str, float]
    first_byte: int
    unigram: bool
    prefix: bool  # a space is put before the text

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        """Reads a model file. Only models that keep texts as they are and have byte pieces can be used."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        pieces = [(p.piece, p.score, p.type) for p in model.pieces]
        first_byte = next((i for i, p in enumerate(pieces) if p[0] == "<0x00>"), -1)
        normal = model.normalizer_spec
        if [p[0] for p in pieces[first_byte:first_byte + 256]] != [f"<0x{b:02X}>" for b in range(256)]:
            raise ValueError("the model has no row of 256 byte pieces")
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or model.trainer_spec.model_type not in (1, 2):
            raise ValueError("the model changes texts, or is neither of the unigram nor of the byte-pair kind")
        plain = [(p, i, s) for i, (p, s, kind) in enumerate(pieces) if kind == 1]
        if any(set(p) & set("\n\t") or SPACE in p.lstrip(SPACE) for p, _, _ in plain):
            raise ValueError("the model has pieces that reach over more than one word")
        return Vocabulary({p: i for p, i, _ in plain}, {p: s for p, _, s in plain}, first_byte,
                          model.trainer_spec.model_type == 1, normal.add_dummy_prefix)

    @functools.cached_property
    def longest(self) -> int:
        return max(map(len, self.ids))

    @functools.cached_property
    def unknown_score(self) -> float:
        return min(self.scores.values()) - 10.0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merge_path(edges: Column, length: Column) -> Column:
    """Bounds of the tokens: an edge is applied if just two tokens lie between its ends when its turn comes."""

    def merge(bounds: Column, edge: Column) -> Column:
        at = F.array_position(bounds, edge["start"]).cast("int")
        fits = (at > 0) & (F.get(bounds, at + 1) == edge["stop"])
        return F.when(fits, F.array_remove(bounds, F.get(bounds, at))).otherwise(bounds)

    return F.aggregate(edges, F.sequence(F.lit(0), length), merge)


def _viterbi_path(edges: Column, length: Column) -> Column:
    """Bounds of the path with the highest sum of scores; of equals, the one whose last token is longest."""
    unseen = F.struct(F.lit(float("-inf")).alias("score"), F.array().cast("array<int>").alias("bounds"))
    begin = F.struct(F.lit(0.0).alias("score"), F.array(F.lit(0)).alias("bounds"))
    states = F.concat(F.array(begin), F.array_repeat(unseen, length))

    def extend(best: Column, edge: Column) -> Column:
        before = F.get(best, edge["start"])
        score = before["score"] + edge["score"]
        longer = F.struct(score.alias("score"), F.array_append(before["bounds"], edge["stop"]).alias("bounds"))
        return F.transform(best, lambda old, i: F.when((i == edge["stop"]) & (score > old["score"]), longer).otherwise(old))

    return F.get(F.aggregate(edges, states, extend), length)["bounds"]


def encode_units(units: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Of distinct (unit): the piece ids of each. Units are non-empty and have no spaces but ``SPACE``."""
    spark = units.sparkSession
    pieces = spark.createDataFrame(pa.table({"piece": list(vocabulary.ids), "id": pa.array(vocabulary.ids.values(), pa.int32()),
                                             "score": [vocabulary.scores[p] for p in vocabulary.ids]}))
    parts = (units.select("unit", F.explode(F.expr("sequence(0, length(unit) - 1)")).alias("start"))
             .select("unit", "start", F.explode(F.expr(f"sequence(start + 1, least(start + {vocabulary.longest}, length(unit)))")).alias("stop"))
             .withColumn("piece", F.expr("substring(unit, start + 1, stop - start)")))
    # Broadcast: the vocabulary comes from one model file, which the driver has in memory.
    edges = parts.join(F.broadcast(pieces), "piece", "left").where(
        "id is not null or stop = start + 1")
    score = F.coalesce("score", F.lit(vocabulary.unknown_score))
    first = F.col("start").cast("double") if vocabulary.unigram else -score  # what the fold goes by
    lattice = edges.groupBy("unit").agg(F.sort_array(F.collect_list(F.struct(
        first.alias("first"), "start", "stop", score.alias("score"), "id", "piece"))).alias("edges"))
    as_bytes = lambda piece: F.transform(
        F.sequence(F.lit(1), F.octet_length(piece)),
        lambda i: (F.conv(F.substring(F.hex(F.encode(piece, "UTF-8")), 2 * i - 1, F.lit(2)), 16, 10).cast("int") + vocabulary.first_byte))

    def ids_of(edge: Column) -> Column:
        return F.when(edge["id"].isNull(), as_bytes(edge["piece"])).otherwise(F.array(edge["id"]))

    def ids_on(edges: Column, path: Column) -> Column:
        """An edge is a token if its ends are neighbours on the path."""
        tokens = F.filter(edges, lambda e: F.get(path, F.array_position(path, e["start"]).cast("int")) == e["stop"])
        return F.flatten(F.transform(F.array_sort(tokens, lambda x, y: x["start"] - y["start"]), ids_of))

    find_path = _viterbi_path if vocabulary.unigram else _merge_path
    return lattice.select("unit", _let(F.col("edges"), lambda edges: _let(
        find_path(edges, F.length("unit")), lambda path: ids_on(edges, path))).alias("ids"))


def encode_unit(unit: str, vocabulary: Vocabulary) -> tuple[int, ...]:
    """The piece ids of one unit, by the same rules as ``encode_units``."""
    scores, none = vocabulary.scores, float("-inf")
    if vocabulary.unigram:
        best = [(0.0, 0)] + [(none, 0)] * len(unit)
        for start in range(len(unit)):
            for stop in range(start + 1, min(len(unit), start + vocabulary.longest) + 1):
                score = best[start][0] + scores.get(unit[start:stop], vocabulary.unknown_score if stop == start + 1 else none)
                if score > best[stop][0]:
                    best[stop] = (score, start)
        tokens, stop = [], len(unit)
        while stop:
            tokens.append(unit[best[stop][1]:stop])
            stop = best[stop][1]
        tokens.reverse()
    else:
        tokens = list(unit)
        merged = [scores.get(a + b, none) for a, b in zip(tokens, tokens[1:], strict=False)]
        while merged and (best_score := max(merged)) > none:
            at = merged.index(best_score)
            tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]
            del merged[at]
            if at:
                merged[at - 1] = scores.get(tokens[at - 1] + tokens[at], none)
            if at < len(merged):
                merged[at] = scores.get(tokens[at] + tokens[at + 1], none)
    ids = vocabulary.ids
    return tuple(chain.from_iterable((ids[t],) if t in ids else [vocabulary.first_byte + b for b in t.encode("utf-8", "replace")] for t in tokens))


def _piece_bytes(vocabulary: Vocabulary) -> pa.Array:
    """What each id stands for, in UTF-8; nothing for ids without a text, such as control pieces."""
    texts = {vocabulary.first_byte + b: bytes([b]) for b in range(256)} | {
        i: p.replace(SPACE, " ").encode() for p, i in vocabulary.ids.items()}
    return pa.array([texts.get(i, b"") for i in range(max(texts) + 1)], pa.binary())


def decode(ids: pa.ListArray, pieces: pa.Array, prefix: bool) -> list[str]:
    """The texts of lists of piece ids."""
    parts = pieces.take(ids.flatten())
    ends = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1, parts.offset * 4)
    data, bounds = parts.buffers()[2], ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
    data = memoryview(data) if data else b""
    texts = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False)]
    return [t[1:] if prefix and t.startswith(" ") else t for t in texts]


def split_units(text: str, prefix: bool) -> list[str]:
    return re.findall(UNIT, (SPACE if prefix and text else "") + text.replace(" ", SPACE))


def frequent_units(docs: DataFrame, prefix: bool, text_col: str, most: int) -> DataFrame:
    """At most ``most`` units: all that occur more often than some number of times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for texts in (batch.column(0).slice(at, 128) for batch in batches for at in range(0, batch.num_rows, 128)):
            counts.update(chain.from_iterable(split_units(t.as_py() or "", prefix) for t in texts))
            if len(counts) > COUNTED:
                yield pa.RecordBatch.from_pydict({"unit": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_pydict({"unit": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = docs.select(text_col).mapInArrow(count, "unit string, n long").where("length(unit) <= 64")
    counts = materialise(counted.groupBy("unit").agg(F.sum("n").alias("n")))
    step = F.floor(F.log2("n") * 4)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("units")).orderBy(F.desc("step")).collect()  # up to 256 rows
    lowest, total = 1 << 10, 0
    for row in sizes:
        total += row["units"]
        if total > most:
            break
        lowest = row["step"]
    return counts.where(step >= lowest).select("unit")


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", most_units: int = 500_000) -> DataFrame:
    """Encodes every document, and decodes it again as a check.

    Returns the id, ``ids`` (equal to what the model's own library gives),
    ``n_tokens`` and ``restored``, whether decoding gives back the text. That
    fails only for texts that hold the character which stands for spaces.
    Null and empty texts have no ids.
    """
    vocabulary = Vocabulary.load(model_file)
    common = encode_units(frequent_units(docs, vocabulary.prefix, text_col, most_units), vocabulary).toArrow().combine_chunks()
    known = docs.sparkSession.sparkContext.broadcast((vocabulary, common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, common = known.value
        units, unit_ids = (pa.chunked_array(common[c]).combine_chunks() for c in ("unit", "ids"))
        pieces = _piece_bytes(vocabulary)
        rare = functools.lru_cache(20_000)(lambda unit: encode_unit(unit, vocabulary))

        def encode(texts: list[str]) -> pa.ListArray:
            split = [split_units(t, vocabulary.prefix) for t in texts]
            found = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
            at = pc.index_in(found.dictionary, value_set=units)
            others = pa.array(map(rare, found.dictionary.filter(at.is_null()).to_pylist()), pa.list_(pa.int32()))
            # The units that the table lacks come behind those it has.
            place, missing = at.is_valid().to_numpy(zero_copy_only=False), at.null_count
            order = np.where(place, place.cumsum() - 1, len(at) - missing + (~place).cumsum() - 1)
            ids = pa.concat_arrays([unit_ids.take(at.drop_null()), others]).take(pa.array(order)).take(found.indices)
            bounds = np.cumsum([0, *map(len, split)])
            return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[bounds], pa.int32()), ids.values)

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = encode(texts)
                same = [a == b for a, b in zip(decode(ids, pieces, vocabulary.prefix), texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), ids, ids.value_lengths(), pa.array(same, pa.bool_())],
                                                 ["id", "ids", "n_tokens", "restored"])

    kind = docs.select(id_col).dtypes[0][1]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, ids array<int>, n_tokens int, restored boolean").withColumnRenamed("id", id_col)
