"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact verification.

Documents are sets of hashed word shingles; equal sets form one class and are compared once.
``BANDS`` bands of ``ROWS`` minimum hashes put classes into buckets.  A pair at the threshold of
0.8 misses every bucket with a chance of 6 in 100,000, closer pairs far less.

Pairs are never spelled out within a bucket.  First every class meets only the smallest class of
each of its buckets.  Where a bucket then still holds several components, the classes outside the
main one are compared with all of the bucket, in blocks of bounded size, and only verified links
leave the block.  So each component is found, and a bucket of thousands of copies costs one
comparison a copy.

Signatures are compared ``STEP`` hashes at a time.  A pair goes as soon as the posterior chance
that its similarity reaches the threshold, given the matches so far, is below ``MISS``.  What is
left is decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from distsim.llm.components import connected_components
from distsim.llm.words import mix, shingle_hashes, split_words, text_slices
from distsim.session import SavedStages

BANDS, ROWS = 32, 6
HASHES = BANDS * ROWS
STEP = 32
MISS = 1e-5
BLOCK = 512

_SEEDS = np.random.default_rng(1009).integers(0, 2**32, (2, HASHES), dtype=np.uint32)
_FACTORS, _MASKS = _SEEDS[0][:, None] | np.uint32(1), _SEEDS[1][:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """``HASHES`` minimum hashes of a non-empty set."""
    words = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(words), 4096):
        np.minimum(least, ((words[at : at + 4096] ^ _MASKS) * _FACTORS).min(1), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and row of ``signatures``."""
    rows = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = mix(keys + rows[:, :, k])
    return keys.view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return np.array([mix(shingles).sum(), mix(~shingles).sum()], np.uint64).tobytes()


@cache
def least_matches(threshold: float) -> tuple[int, ...]:
    """Matches needed after each ``STEP`` hashes for a pair to go on (uniform prior).

    Signatures keep one byte of each hash, so unequal hashes still agree once in 256 times.
    """
    likeness = (np.arange(2000) + 0.5) / 2000
    agree = likeness + (1 - likeness) / 256
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            log_chance = m * np.log(agree) + (n - m) * np.log1p(-agree) + lgamma(n + 1) - lgamma(m + 1) - lgamma(n - m + 1)
            chance = np.exp(log_chance)
            if chance[likeness >= threshold].sum() >= MISS * chance.sum():
                needed.append(m)
                break
    return tuple(needed)


def likely(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two signature tables may still reach the threshold; ``left`` may be one row."""
    alive, matches = np.arange(len(right)), np.zeros(len(right), np.int64)
    for step, needed in enumerate(least_matches(threshold)):
        part = slice(step * STEP, (step + 1) * STEP)
        ours = left[:, part] if len(left) == 1 else left[alive, part]
        matches = matches + (ours == right[alive, part]).sum(1)
        stay = matches >= needed
        alive, matches = alive[stay], matches[stay]
    return alive


def _bytes_table(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """id, n_shingles, set_key, signature and bands of each row of (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                sets = [shingle_hashes(words.hashes[a:b], width) for a, b in zip(words.first, words.first[1:])]
                found = np.array([signature(s) if len(s) else np.zeros(HASHES, np.uint32) for s in sets])
                bands = band_keys(found)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) for s in sets]), pa.array([row.tobytes() for row in found.astype(np.uint8)]),
                    pa.array(list(bands), pa.list_(pa.int64())),
                ], ["id", "n_shingles", "set_key", "signature", "bands"])

    return docs.mapInArrow(run, StructType([docs.schema["id"]]).simpleString()[7:-1].replace(":", " ", 1)
                           + ", n_shingles bigint, set_key binary, signature binary, bands array<bigint>")


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """class_no and the shingles of each wanted class, from the text of its first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                sets = [shingle_hashes(words.hashes[a:b], width) for a, b in zip(words.first, words.first[1:])]
                # Rows that repeat an id may hold another text.
                right = [set_key(s) == key for s, key in zip(sets, part.column("set_key").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("class_no"), pa.array([s.tobytes() for s in sets])], ["class_no", "shingles"]
                ).filter(pa.array(right, pa.bool_()))

    texts = docs.join(wanted, "id").select("class_no", "set_key", "text")
    return texts.mapInArrow(run, "class_no bigint, shingles binary").dropDuplicates(["class_no"])


def _paired(pairs: DataFrame, classes: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the column of both sides as left and right."""
    return (
        pairs.join(classes.select(F.col("class_no").alias("a"), F.col(column).alias("left")), "a")
        .join(classes.select(F.col("class_no").alias("b"), F.col(column).alias("right")), "b")
        .select("a", "b", "left", "right")
    )


def _prune(pairs: DataFrame, threshold: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (_bytes_table(batch.column(side), HASHES) for side in ("left", "right"))
                alive = np.arange(1) if len(left) == 1 and len(likely(left, right, threshold)) else likely(left, right, threshold)
                yield batch.select(["a", "b"]).take(pa.array(alive))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def _verify(pairs: DataFrame, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def _compare_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links between classes outside a bucket's main component and the rest of the bucket.

    ``members`` holds key, n, class_no, part (its component), main, signature and shingles.  A bucket of n
    classes is cut into blocks of about ``BLOCK``; each group holds two of them.
    """
    n_blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own, others = F.pmod(F.xxhash64("class_no"), n_blocks).cast("int"), F.explode(F.sequence(F.lit(0), n_blocks - 1))
    columns = ["key", "class_no", "part", "signature", "shingles"]
    asked = members.where("part != main").select(*columns, F.lit(True).alias("asks"), own.alias("x"), others.alias("y"))
    all_members = members.select(*columns, F.lit(False).alias("asks"), own.alias("y"), others.alias("x"))

    def run(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        number, part = group["class_no"].to_numpy(), group["part"].to_numpy()
        signatures = _bytes_table(group["signature"], HASHES)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for chunk in group["shingles"].chunks for x in chunk]
        sizes = np.array([len(x) for x in sets])
        rest = np.flatnonzero(~asks)
        left, right = [], []
        for row in np.flatnonzero(asks):
            others = rest[part[rest] != part[row]]
            near = others[likely(signatures[row : row + 1], signatures[others], percent / 100)]
            if len(near):
                held = np.isin(np.concatenate([sets[x] for x in near]), sets[row])
                both = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
                near = near[100 * both >= percent * (sizes[near] + sizes[row] - both)]
            near = near[np.unique(part[near], return_index=True)[1]]  # one link to a component is enough
            left.append(np.full(len(near), number[row]))
            right.append(number[near])
        a, b = np.concatenate([[], *left]).astype(np.int64), np.concatenate([[], *right]).astype(np.int64)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return asked.unionByName(all_members).groupBy("key", "x", "y").applyInArrow(run, "a bigint, b bigint").distinct()


def find_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Per row of ``docs``: id, n_shingles, component_id (the smallest id reachable by links) and kept.

    Two documents are linked if their shared shingles are at least ``percent`` percent of all
    their shingles.  Null, empty and blank texts have no shingles and no links.  A text of fewer
    than ``width`` words is one shingle.  Rows without an id link with nothing: component_id is
    null, and they are kept.  Rows that repeat an id share its component.  Other columns are ignored.
    """
    stages = SavedStages(docs.sparkSession, "near_dedup")
    found = _components(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), stages, width, percent)
    stages.keep_only("sets", "answers")
    return found.withColumnRenamed("id", id_col)


def _components(docs: DataFrame, stages: SavedStages, width: int, percent: int) -> DataFrame:
    """The answers of :func:`find_near_copies` for rows of (id, text), read from the stages sets and answers."""
    sets = stages.save("sets", _shingle_sets(docs, width))
    first = {name: F.first(name).alias(name) for name in ("signature", "bands")}
    grouped = sets.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(F.min("id").alias("id"), *first.values())
    classes = stages.save("classes", grouped.withColumn("class_no", F.monotonically_increasing_id()))
    links = _links(docs, classes, stages, width, percent)
    parts = classes.select("set_key", "id", "class_no").join(links.withColumnRenamed("a", "class_no"), "class_no", "left")
    parts = parts.select("set_key", "id", F.coalesce("b", "class_no").alias("part"))
    names = stages.save("names", parts.groupBy("part").agg(F.min("id").alias("component_id")))
    answers = stages.save("answers", parts.join(names, "part").select("set_key", "component_id"))
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return sets.select("id", "n_shingles", "set_key").join(answers, "set_key", "left").select(
        "id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _links(docs: DataFrame, classes: DataFrame, stages: SavedStages, width: int, percent: int) -> DataFrame:
    """Each class that isn't the smallest of its component (a), and that smallest (b)."""
    threshold = percent / 100
    places = classes.select("class_no", F.explode("bands").alias("key"))
    hubs = stages.save("hubs", places.groupBy("key").agg(F.min("class_no").alias("hub"), F.count("*").alias("n")).where("n > 1"))
    shared = stages.save("shared", places.join(hubs, "key"))
    to_hubs = shared.where("class_no != hub").select(F.col("class_no").alias("a"), F.col("hub").alias("b")).distinct()
    near = stages.save("near", _prune(_paired(to_hubs, classes, "signature"), threshold))
    wanted = (
        near.select(F.col("a").alias("class_no")).union(near.select("b")).union(shared.where("n > 2").select("class_no")).distinct()
    )
    full = stages.save("full", _full_sets(docs, wanted.join(classes.select("class_no", "id", "set_key"), "class_no"), width))
    found = connected_components(_verify(_paired(near, full, "shingles"), percent), stages, "first")

    part = F.coalesce("b", "class_no")
    members = shared.where("n > 2").join(found.withColumnRenamed("a", "class_no"), "class_no", "left")
    members = stages.save("members", members.select("key", "n", "class_no", "hub", part.alias("part")))
    open_keys = stages.save("open", members.groupBy("key").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.max(F.when(F.col("class_no") == F.col("hub"), F.col("part"))).alias("main")
    ).where("low != high").select("key", "main"))
    members = members.join(open_keys, "key").where("class_no != hub")
    members = members.join(classes.select("class_no", "signature"), "class_no").join(full, "class_no")
    more = stages.save("more", _compare_blocks(members, percent))
    return found if more.isEmpty() else connected_components(found.union(more), stages, "second")


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with the smallest id, all columns.

    Rows without an id come after all others; rows that tie are settled by their place in the saved table.
    """
    stages = SavedStages(docs.sparkSession, "near_dedup")
    numbered = stages.save("documents", docs.select(
        F.monotonically_increasing_id().alias("row_no"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")
    ))
    name = F.col("doc").getField(id_col)
    order = F.struct(name.isNull().alias("missing"), name.alias("name"), F.col("row_no").alias("place"))
    texts = numbered.select(order.alias("id"), F.col("doc").getField(text_col).alias("text"))
    found = _components(texts, stages, width, percent)
    removed = stages.save("removed", found.where("not kept").select(F.col("id.place").alias("row_no")))
    stages.keep_only("documents", "removed")
    return numbered.join(removed, "row_no", "left_anti").select("doc.*")
