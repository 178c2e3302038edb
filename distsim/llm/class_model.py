"""Score texts with a Brown class-based bigram model.

The chance of a word is that of its class after the class before it, times that of the word
within its class; both are smoothed by adding one.  With a single class this is the plain
add-one unigram model.

Exchange clustering assigns the classes.  Every word that makes up at least ``FREQUENT`` of all tokens,
and occurs ``LEAST`` times, is a unit that moves by itself; rarer words move together with all that
share their last two bytes, so that every word has a class.  In each turn Spark counts which classes
stand before and after each unit, and half of the units move to the class that explains their
neighbours best.

The frequent words go to every task.  There are never more than 1 / ``FREQUENT`` of them, as their
shares add up to one at most.  The end of a text is always among them.  Counts of all other words are joined by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from distsim.llm.words import Words, mix, split_words, text_slices
from distsim.session import SavedStages

CLASSES = 32
FREQUENT = 1 / 2_000_000
LEAST = 5
TAILS = 1024
TURNS = 6

END = np.int64(-1)  # stands for the end of a text among the word hashes

_SMALL = np.arange(256, dtype=np.uint64)
_SMALL[65:91] += np.uint64(32)


class Common(NamedTuple):
    """The frequent words, by hash: count and unit.  The first ``TAILS`` units are those of rare words."""

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray


class Model(NamedTuple):
    """Class of each unit, log10 chances of class pairs, and of a word of count 0 in each class."""

    classes: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def _tails(words: Words) -> np.ndarray:
    last = _SMALL[words.data[words.ends - 1]]
    before = _SMALL[words.data[np.maximum(words.ends - 2, words.starts)]]
    return (mix(last * np.uint64(256) + before) % np.uint64(TAILS)).astype(np.int32)


def count_words(texts: DataFrame) -> DataFrame:
    """hash, tail and n of every word in the column ``text``; the end of each text counts as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                found, place, n = np.unique(words.hashes.view(np.int64), return_index=True, return_counts=True)
                tails = _tails(words)[place]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(found, END)), pa.array(np.append(tails, 0).astype(np.int32)),
                    pa.array(np.append(n, part.num_rows)),
                ], ["hash", "tail", "n"])

    rows = texts.select("text").mapInArrow(run, "hash bigint, tail int, n bigint")
    return rows.groupBy("hash").agg(F.min("tail").alias("tail"), F.sum("n").alias("n"))


def _encode(docs: DataFrame, common: Common) -> DataFrame:
    """``docs`` with, for its text, the units, what common words add to the score, and all other words."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, units = shared.value
        end = np.searchsorted(hashes, END)
        has_end = end < len(hashes) and hashes[end] == END
        end_count, end_unit = (counts[end], units[end]) if has_end else (0, 0)
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                ours = words.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(hashes, ours), max(len(hashes) - 1, 0))
                known = hashes[at] == ours if len(hashes) else np.zeros(len(ours), bool)
                unit = _tails(words)
                unit[known] = units[at[known]]
                logs, seen = np.zeros(len(ours) + 1), np.zeros(len(ours) + 1, np.int64)
                logs[1:][known] = np.log10(counts[at[known]] + 1.0)
                seen[1:] = known
                logs, seen = np.cumsum(logs)[words.first], np.cumsum(seen)[words.first]
                with_end = np.insert(unit, words.first[1:], end_unit).astype(np.int32)
                places = (words.first + np.arange(len(words.first))).astype(np.int32)
                rare = (words.first - seen).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *part.columns[1:], pa.array(np.diff(places).astype(np.int64)), pa.array(np.diff(seen) + int(end_count > 0)),
                    pa.array(np.diff(logs) + np.log10(end_count + 1.0)),
                    pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(places * 4), pa.py_buffer(with_end)]),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(ours[~known])),
                ], [*part.schema.names[1:], "n_tokens", "n_common", "log_counts", "units", "others"])

    rest = docs.drop("text")
    new = "n_tokens bigint, n_common bigint, log_counts double, units binary, others array<bigint>"
    return docs.select("text", *rest.columns).mapInArrow(run, StructType([*rest.schema, *StructType.fromDDL(new)]))


def _pairs(column: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Units of a batch in a row, their classes, the classes before them, and where documents start.

    A text starts after the end of another: its first word follows the class of the end.
    """
    units = np.frombuffer(b"".join(column.to_pylist()), np.int32)
    now = classes[units]
    before = np.roll(now, 1)
    sizes = np.array([len(x.as_buffer()) // 4 for x in column], np.int64)
    return units, now, before, np.cumsum(sizes) - sizes


def _class_pairs(encoded: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class stands before each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            if batch.num_rows:
                _, now, before, _ = _pairs(batch.column("units"), classes)
                total += np.bincount(before * CLASSES + now, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    sums = encoded.select("units").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return pairs.reshape(CLASSES, CLASSES)


def _exchange(encoded: DataFrame, classes: np.ndarray, turn: int) -> np.ndarray:
    """Move every second unit to the class under which its neighbours are most likely."""
    pairs = _class_pairs(encoded, classes)
    logs, sizes = np.log(pairs + 0.1), np.log(pairs.sum(0) + 0.1 * CLASSES)
    weights = np.concatenate([logs - sizes, (logs - sizes[:, None]).T])  # by class before, then by class after

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units, now, before, _ = _pairs(batch.column("units"), classes)
                cells = np.concatenate([
                    units.astype(np.int64) * 2 * CLASSES + before, np.roll(units, 1).astype(np.int64) * 2 * CLASSES + CLASSES + now,
                ])
                found, n = np.unique(cells[(cells // (2 * CLASSES) + turn) % 2 == 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found // (2 * CLASSES)), pa.array(found % (2 * CLASSES)), pa.array(n),
                ], ["unit", "neighbour", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("neighbours")
            counts = np.zeros((batch.num_rows, 2 * CLASSES))
            cells = lists.flatten()
            counts[np.repeat(np.arange(batch.num_rows), lists.value_lengths()), cells.field(0)] = cells.field(1)
            yield pa.RecordBatch.from_arrays([batch.column("unit"), pa.array((counts @ weights).argmax(1))], ["unit", "class"])

    cells = encoded.select("units").mapInArrow(count, "unit bigint, neighbour bigint, n bigint")
    cells = cells.groupBy("unit", "neighbour").agg(F.sum("n").alias("n"))
    by_unit = cells.groupBy("unit").agg(F.collect_list(F.struct("neighbour", "n")).alias("neighbours"))  # at most 2 * CLASSES
    moved = by_unit.mapInArrow(choose, "unit bigint, class bigint").toArrow()
    classes = classes.copy()
    classes[moved["unit"].to_numpy()] = moved["class"].to_numpy()
    return classes


def fit_classes(encoded: DataFrame, vocabulary: DataFrame, frequent: DataFrame) -> Model:
    """Cluster the units on the encoded training texts and estimate the model.

    ``frequent`` is the pandas table of frequent words, in the order of their units.
    """
    classes = np.arange(TAILS + len(frequent)) % CLASSES
    for turn in range(TURNS):
        classes = _exchange(encoded, classes, turn)
    pairs = _class_pairs(encoded, classes)

    sizes = np.zeros((2, len(classes)))
    for row in vocabulary.groupBy("tail").agg(F.count("*"), F.sum("n")).collect():
        sizes[:, row[0]] = row[1:]
    np.subtract.at(sizes[0], frequent["tail"].to_numpy(), 1)
    np.subtract.at(sizes[1], frequent["tail"].to_numpy(), frequent["n"].to_numpy())
    sizes[0, TAILS:], sizes[1, TAILS:] = 1, frequent["n"]
    kinds, tokens = (np.bincount(classes, size, CLASSES) for size in sizes)
    chances = (pairs + 1) / (pairs.sum(1, keepdims=True) + CLASSES)
    return Model(classes, np.log10(chances), -np.log10(tokens + kinds + 1))


def _follow(encoded: DataFrame, model: Model) -> DataFrame:
    """``path``: log10 chance of each text's classes, and of its words as if none had been seen."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, transitions, emissions = shared.value
        for batch in batches:
            if batch.num_rows:
                _, now, before, starts = _pairs(batch.column("units"), classes)
                path = np.add.reduceat(transitions[before, now] + emissions[now], starts)
                yield batch.drop_columns(["units"]).append_column("path", pa.array(path))

    encoded = encoded.drop("others")
    return encoded.mapInArrow(run, encoded.drop("units").schema.add("path", "double"))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: str = "held_out") -> DataFrame:
    """Per row of ``docs``: id, held_out, n_tokens, n_known, train_tokens, base_score, score and perplexity.

    The model learns from the rows whose boolean column ``held_out`` is false (null counts as
    false).  Null and empty texts have one token, the end.  Scores are log10 probabilities;
    base_score is the add-one unigram model's.  Repeated rows are scored, and learnt from, one
    by one.  Without any training text all counts are 0.
    """
    stages = SavedStages(docs.sparkSession, "class_model")
    names = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    vocabulary = stages.save("vocabulary", count_words(names.where("not held_out")))
    n_words, n_tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    is_frequent = (F.col("n") >= LEAST) & (F.col("n") >= FREQUENT * n_tokens)
    frequent = vocabulary.where(is_frequent | (F.col("hash") == int(END))).toPandas().sort_values(["n", "hash"], ascending=[False, True])
    units = TAILS + np.arange(len(frequent), dtype=np.int32)
    order = np.argsort(frequent["hash"].to_numpy())
    common = Common(*(column[order] for column in (frequent["hash"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), units)))

    encoded = stages.save("encoded", _encode(names.withColumn("row_no", F.monotonically_increasing_id()), common))
    model = fit_classes(encoded.where("not held_out"), vocabulary, frequent)
    others = encoded.select("row_no", F.explode("others").alias("hash")).join(vocabulary.select("hash", "n"), "hash")
    others = others.groupBy("row_no").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("n_others"))
    scores = _follow(encoded, model).join(others, "row_no", "left")
    logs = F.col("log_counts") + F.coalesce("more", F.lit(0.0))
    score = logs + F.col("path")
    return scores.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(n_tokens + n_words + 1))).alias("base_score"),
        score.alias("score"), F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )
