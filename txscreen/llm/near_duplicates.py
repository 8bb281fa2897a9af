"""Near-duplicate documents: MinHash signatures joined through an inverted index of their coordinates.

Every coordinate of a signature is posted under its value. Documents that
meet under enough values are compared on their full shingle sets, and
confirmed pairs are linked. The work is kept linear in large groups:

* Documents with equal shingle sets enter as one representative.
* Each posting list first links its members to its smallest member only, so
  that a group of near copies becomes one component by a number of pairs in
  proportion to its size.
* Lists that lie within one component hold no missing link and are skipped.
  Documents on the others meet only under their rarest shingles, of which two
  sets that overlap enough must share one. So pages that share nothing but their
  frame, however many they are, never meet.
* Documents that meet so have their odd sketches compared at once. A sketch
  holds, per bucket of shingles, whether their number is odd. Two sketches
  differ in at most as many places as their sets do, so a pair whose sketches
  lie too far apart can't be a link and is not compared further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscreen.llm.graph import components
from txscreen.llm.storage import materialise
from txscreen.llm.words import shingle_hashes, word_hashes

SKETCH_WORDS = 16  # of 64 bits each


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            ids, texts = batch.slice(at, 256).columns
            yield ids, [shingle_hashes(word_hashes((t.as_py() or "").encode("utf-8", "replace"))[0], width) for t in texts]


def signatures(docs: DataFrame, width: int, coordinates: int) -> DataFrame:
    """Of (id, text): the set's size, digest and odd sketch, and 32 bits of each coordinate's minimum."""
    factors = np.random.Generator(np.random.PCG64(3)).integers(0, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(hashes: np.ndarray) -> np.ndarray:
        low = [(hashes[i:i + 2048, None] * factors).min(axis=0) for i in range(0, len(hashes), 2048)]
        return (np.min(low, axis=0) >> np.uint64(20)).astype(np.uint32).view(np.int32)

    def sketch(hashes: np.ndarray) -> np.ndarray:
        buckets = 64 * SKETCH_WORDS
        odd = np.bincount((hashes % np.uint64(buckets)).astype(np.int64), minlength=buckets) % 2
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingle_sets(batches, width):
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
                pa.array([sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["id", "n_shingles", "digest", "signature", "sketch"])

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, signature array<int>, sketch array<long>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """Of (id, text): the sorted 64-bit hashes of all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingle_sets(batches, width):
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "hashes"])

    return docs.mapInArrow(run, "id long, hashes binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("first"), batch.column("second"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("first")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("second")), "b")
            .select("a", "b", "first", "second").mapInArrow(run, "a long, b long"))


def _near_enough(x_sketch: Column, x_size: Column, sketch: Column, size: Column, percent: int) -> Column:
    """Whether two sets can overlap in ``percent`` of their union, given in how many places their sketches differ."""
    apart = sum(F.bit_count(x_sketch[i].bitwiseXOR(sketch[i])) for i in range(SKETCH_WORDS))
    return (100 + percent) * apart <= (100 - percent) * (x_size + size)


def _listed(sets: DataFrame) -> DataFrame:
    """Of (id, hashes): a row for each shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, 64) for batch in batches for at in range(0, batch.num_rows, 64)):
            found = [np.frombuffer(h.as_buffer(), np.int64) for h in part.column("hashes")]
            ids = np.repeat(part.column("id").to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(found))], ["id", "shingle"])

    return sets.select("id", "hashes").mapInArrow(run, "id long, shingle long")


def _across_components(shared: DataFrame, roots: DataFrame, signed: DataFrame, sets: DataFrame, matches: int, percent: int) -> DataFrame:
    """Pairs in different components that share one of their rarest shingles and may have sets that are alike."""
    posted = materialise(shared.select("key", "id").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("part")))
    lists = posted.groupBy("key", "part").agg(F.lit(1)).groupBy("key").agg(F.count("*").alias("parts")).where("parts > 1")
    able = materialise(posted.join(lists, "key").groupBy("id").agg(F.first("part").alias("part"), F.count("*").alias("values"))
                       .where(F.col("values") >= matches).drop("values"))

    # Sets of n and m >= n shingles overlap in 2 * percent / (100 + percent) of n and in percent of m at least. So one of them
    # is among the rarest of both, as many as are left beside such an overlap and one more.
    listed = materialise(_listed(sets.join(able, "id", "left_semi")))
    ranked = listed.join(listed.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "shingle"))
    size = F.col("size")
    rarest = (ranked.withColumn("place", place).join(able, "id").join(signed.select("id", "size", "sketch"), "id")
              .withColumn("smaller", F.col("place") <= size - F.ceil(size * 2 * percent / (100 + percent)) + 1)
              .where((F.col("place") <= size - F.ceil(size * percent / 100) + 1) & (F.col("n") > 1)))
    rarest = materialise(rarest.select("shingle", "id", "part", "size", "sketch", "smaller"))
    largest = (rarest.groupBy("shingle", "part").agg(F.count("*").alias("n")).groupBy("shingle")
               .agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.count("*").alias("parts")).where("parts > 1"))
    rarest = materialise(rarest.join(largest, "shingle").withColumn("common", F.col("part") == F.col("largest")).drop("largest", "parts"))
    # A pair has at most one member in the list's largest component, so one side can leave that component out.
    rare = rarest.where("not common").select("shingle", *[F.col(c).alias(f"x_{c}") for c in ("id", "part", "size", "sketch", "smaller")])
    return (rare.join(rarest, "shingle").where("x_part <> part and (common or x_id < id)")
            .where("(x_smaller and x_size <= size) or (smaller and size <= x_size)")
            .where(100 * F.least("size", "x_size") >= percent * F.greatest("size", "x_size"))
            .where(_near_enough(F.col("x_sketch"), F.col("x_size"), F.col("sketch"), F.col("size"), percent))
            .select(F.least("x_id", "id").alias("a"), F.greatest("x_id", "id").alias("b")).distinct())


def _agreeing(pairs: DataFrame, signed: DataFrame, matches: int) -> DataFrame:
    """The pairs whose signatures agree in at least ``matches`` coordinates."""
    return (pairs.join(signed.select(F.col("id").alias("a"), F.col("signature").alias("s")), "a")
            .join(signed.select(F.col("id").alias("b"), F.col("signature").alias("t")), "b")
            .where(F.size(F.filter(F.zip_with("s", "t", lambda x, y: x == y), lambda same: same)) >= matches).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75,
                    coordinates: int = 128, matches: int = 76) -> DataFrame:
    """Groups documents that reach each other through near-duplicate links.

    Texts are lower-cased (A-Z) and split at white space; the set of a text
    holds its runs of ``width`` words, or the whole sequence if it is shorter.
    Two documents are linked if their sets overlap in ``percent`` of their
    union. Of such pairs, signatures find all but about 3 in 100,000 at
    exactly 75 %, and fewer are missed the more alike they are.

    Returns a row for each input row: the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable, itself included) and
    ``kept`` (true for that smallest id). Null, empty and blank texts have no
    shingles and are linked with nothing. Rows without an id are kept and get
    no component. Repeated ids count as one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialise(signatures(docs, width, coordinates))
    classes = materialise(signed.where("id is not null and digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.min_by("signature", "id").alias("signature"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("size")))

    posted = classes.select("id", "size", F.posexplode("signature").alias("place", "value")).select(
        "id", "size", F.expr("shiftleft(cast(place as bigint), 32) | (value & 4294967295)").alias("key"))
    lists = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialise(posted.join(lists, "key"))
    able = materialise(shared.groupBy("id").agg(F.count("*").alias("values"), F.sum("n").alias("common")).where(F.col("values") >= matches))
    sets = materialise(full_sets(docs.join(able.select("id"), "id", "left_semi"), width))
    shared = materialise(shared.join(able, "id").select("key", "id", "size", "common"))
    # The member that has most in common with others is the likeliest to be near all of a group.
    hubs = shared.groupBy("key").agg(F.max(F.struct("common", "id")).alias("hub"))
    stars = (shared.join(hubs, "key").where("id <> hub.id").groupBy(F.col("hub.id").alias("a"), F.col("id").alias("b"))
             .agg(F.count("*").alias("n")).where(F.col("n") >= matches // 4).select("a", "b"))
    links = materialise(confirmed(stars, sets, percent))
    rest = _agreeing(_across_components(shared, components(links), classes, sets, matches, percent), classes, matches)
    roots = components(links.union(materialise(confirmed(rest, sets, percent))))

    grouped = materialise(classes.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")))
    found = F.coalesce("component", "id")
    return signed.join(grouped, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", found.alias("component_id"), F.col("id").eqNullSafe(found).alias("kept"))
