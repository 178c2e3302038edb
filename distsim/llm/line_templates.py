"""Drop lines that follow a template found in several documents.

Lines are sorted into a tree by their number of words and their leading words; words with digits
count as one variable field.  Only lines of one leaf are compared.  Two of them share a template if
at most a quarter of their words differ, wherever those stand, so the result doesn't depend on the
order in which lines are read.

The number of words and the leading word make a leaf.  The lines of a leaf that has more than
about ``LEAF_WORDS`` words are spread over several tasks: each line is cut into one segment more than words
may vary, so lines that share a template have at least one segment in common, and only lines with a common
segment are compared.  This finds the same templates as comparing the whole leaf.

A template recurs if two different texts hold it and its repeats, all documents with it but one, hold
``REPEATED`` words or more: two documents are enough for eight words, three for four words, and nine
for a single word.  So copies of one text don't make its lines recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distsim.llm.words import mix, split_words, text_buffer, text_slices
from distsim.session import SavedStages

REPEATED = 8
FIXED = 4  # one word in so many may vary
LEAF_WORDS = 100_000  # of lines with 8 words; longer lines may have more, as there are fewer to compare

_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_VARIABLE = np.uint64(11400714819323198485)
_COMPARED = 1 << 22  # words compared at once
NEWLINE = 10


class Lines(NamedTuple):
    """Lines of several texts in order; text i has lines ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    keys: np.ndarray  # equal for lines of equal words; 0 for blank lines
    bounds: np.ndarray  # where each line's words begin and the last one's end
    words: np.ndarray  # 16 bits of each word's hash


def split_lines(texts: pa.Array) -> Lines:
    """The lines of every text, with all words that hold digits made equal."""
    words, (data, offsets) = split_words(texts), text_buffer(texts)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    named = np.where(digits[words.ends] > digits[words.starts], _VARIABLE, words.hashes)
    breaks = np.flatnonzero(data == NEWLINE) + 1
    per_text = np.searchsorted(breaks, offsets[1:], side="right") - np.searchsorted(breaks, offsets[:-1], side="right") + 1
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    bounds = np.append(np.searchsorted(words.starts, line_starts), len(named))
    up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(named), base)])) for base in (_STEP, _BACK))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(named) * up[: len(named)])])
    size = np.diff(bounds)
    keys = mix((sums[bounds[1:]] - sums[bounds[:-1]]) * down[bounds[:-1]] + mix(size.astype(np.uint64)))
    keys = np.where(size > 0, keys | np.uint64(1), np.uint64(0)).view(np.int64)
    return Lines(np.concatenate([[0], np.cumsum(per_text)]), keys, bounds, (named >> np.uint64(48)).astype("<u2"))


def _explode_lines(texts: DataFrame, with_words: bool) -> DataFrame:
    """A row for each distinct line of each text: the text's ``doc``, the line's key and, if asked, its words."""
    names = ["doc", "key", "words"][: 2 + with_words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                lines = split_lines(part.column("text"))
                text = np.repeat(np.arange(part.num_rows), np.diff(lines.first))
                order = np.lexsort((lines.keys, text))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(text[order]) != 0) | (np.diff(lines.keys[order]) != 0)
                chosen = np.sort(order[new & (lines.keys[order] != 0)])
                columns = [part.column("doc").take(pa.array(text[chosen])), pa.array(lines.keys[chosen])]
                if with_words:
                    starts = pa.py_buffer((lines.bounds * 2).astype(np.int32))
                    words = pa.Array.from_buffers(pa.binary(), len(lines.keys), [None, starts, pa.py_buffer(lines.words)])
                    columns.append(words.take(pa.array(chosen)))
                yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(run, "doc bigint, key bigint" + ", words binary" * with_words)


def _with_leaves(lines: DataFrame, stages: SavedStages) -> DataFrame:
    """``lines`` with the ``leaf`` in which each is compared.

    Lines of a large leaf have a row for each ``segment``, with a leaf of all lines that share it; elsewhere ``segment`` is null.
    """
    size = F.length("words") / 2
    leaf = F.when(size < FIXED, F.col("key")).otherwise(F.xxhash64(size, F.substring("words", 1, 2)))
    lines = lines.withColumn("leaf", leaf)
    sizes = lines.groupBy("leaf").agg(F.count("*").cast("double").alias("n"), F.max(size).alias("size"))
    compared = F.col("n") * F.col("n") * F.col("size")
    large = sizes.where((F.col("n") > 1) & (compared > LEAF_WORDS**2 / 8)).select("leaf", F.lit(True).alias("large"))
    large = stages.save("large", large)
    segments = F.when(F.col("large"), F.sequence(F.lit(0), F.floor(size / FIXED).cast("int")))
    lines = lines.join(large, "leaf", "left").select("*", F.explode_outer(segments).alias("segment"))
    start, end = (F.floor(s * size / (F.floor(size / FIXED) + 1)).cast("int") for s in (F.col("segment"), F.col("segment") + 1))
    shared = F.xxhash64("leaf", "segment", F.substring("words", 2 * start + 1, 2 * (end - start)))
    return lines.withColumn("leaf", F.when(F.col("large"), shared).otherwise(F.col("leaf"))).drop("large")


def _recurs(low: np.ndarray, high: np.ndarray, docs: np.ndarray, size: np.ndarray) -> np.ndarray:
    return (low != high) & ((docs - 1) * size >= REPEATED)


def alike_in_leaf(
    words: np.ndarray, low: np.ndarray, high: np.ndarray, docs: np.ndarray, segment: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``low``, ``high`` and ``docs`` of all lines that share a template with each line; ``words`` has a row per line.

    ``low`` and ``high`` are the least and greatest text that hold a line, ``docs`` their number.  Once a line is known to
    recur, the rest isn't looked at.  With ``segment``, two short lines count only if it is the first that they have in common,
    so that sums over all segments count them once; for other lines, one more document is enough.
    """
    n, size = words.shape
    least, most, total = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min), np.zeros(n, np.int64)
    edges = np.arange(size // FIXED + 2) * size // (size // FIXED + 1)
    for rows in np.array_split(np.arange(n), -(-n * size // _COMPARED)):
        at = 0
        while at < n and len(rows):
            others = slice(at, at + max(1, _COMPARED // (len(rows) * size)))
            same = words[rows, None] == words[None, others]
            alike = same.sum(axis=2) >= size - size // FIXED
            for i in range(segment or 0 if size < REPEATED else 0):
                alike &= ~same[:, :, edges[i] : edges[i + 1]].all(axis=2)
            least[rows] = np.minimum(least[rows], np.where(alike, low[others], np.iinfo(np.int64).max).min(axis=1))
            most[rows] = np.maximum(most[rows], np.where(alike, high[others], np.iinfo(np.int64).min).max(axis=1))
            total[rows] += alike @ docs[others]
            rows = rows[~((total[rows] > 0) & _recurs(least[rows], most[rows], total[rows], size))]
            at = others.stop
    return least, most, total


def _recurring_keys(lines: DataFrame) -> DataFrame:
    """Keys of the lines whose template recurs; every leaf is met whole, one after the other."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        leaf, key, low, high, docs = (rows.column(c).to_numpy() for c in ("leaf", "key", "low", "high", "docs"))
        segment = rows.column("segment").fill_null(-1).to_numpy()
        words = rows.column("words").combine_chunks()
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1] // 2
        data, size = np.frombuffer(data, "<u2", int(offsets[-1])), np.diff(offsets)
        low, high, docs = low.copy(), high.copy(), np.where(segment > 0, 0, docs)
        starts = np.flatnonzero(np.append(True, (np.diff(leaf) != 0) | (np.diff(size) != 0)))
        ends = np.append(starts[1:], len(leaf))
        own = rows.column("docs").to_numpy()
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            part = None if segment[a] < 0 else int(segment[a])
            low[a:b], high[a:b], docs[a:b] = alike_in_leaf(data[offsets[a] : offsets[b]].reshape(b - a, -1), low[a:b], high[a:b], own[a:b], part)
        # Short lines may need several others, which can be in leaves of other segments.
        told = (docs > 0) & (_recurs(low, high, docs, size) | ((segment >= 0) & (size < REPEATED)))
        return pa.RecordBatch.from_arrays([pa.array(x[told]) for x in (key, low, high, docs, size)], ["key", "low", "high", "docs", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            if not len(leaf):
                continue
            last = int(np.searchsorted(leaf, leaf[-1]))
            if last or (waiting and waiting[-1].column("leaf")[-1].as_py() != leaf[0]):
                yield settle(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    ordered = lines.repartition("leaf").sortWithinPartitions("leaf", F.length("words"))
    found = ordered.mapInArrow(run, "key bigint, low bigint, high bigint, docs bigint, size int").groupBy("key").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("docs").alias("docs"), F.max("size").alias("size")
    )
    return found.where((F.col("low") != F.col("high")) & ((F.col("docs") - 1) * F.col("size") >= REPEATED)).select("key")


def _without_lines(texts: DataFrame) -> DataFrame:
    """Take the lines whose keys are in ``dropped`` out of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                lines, texts = split_lines(part.column("text")), part.column("text").to_pylist()
                numbers: list[np.ndarray] = [np.zeros(0, np.int32)] * len(texts)
                for i in np.flatnonzero(part.column("dropped").is_valid().to_numpy(zero_copy_only=False)):
                    gone = np.isin(lines.keys[lines.first[i] : lines.first[i + 1]], part.column("dropped")[i].values.to_numpy())
                    numbers[i] = np.flatnonzero(gone).astype(np.int32)
                    texts[i] = "\n".join(line for line, out in zip(texts[i].split("\n"), gone, strict=True) if not out)
                n_lines = np.where(part.column("text").is_valid().to_numpy(zero_copy_only=False), np.diff(lines.first), 0)
                columns = [part.column("doc"), pa.array(texts, pa.string()), pa.array(n_lines.astype(np.int32)), pa.array(numbers, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "text", "n_lines", "dropped_lines"])

    return texts.mapInArrow(run, f"doc {texts.schema['doc'].dataType.simpleString()}, text string, n_lines int, dropped_lines array<int>")


def drop_templates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text_col``, and n_lines and dropped_lines.

    ``dropped_lines`` holds the numbers of the dropped lines, from 0.  A line counts once per
    row, so a line that one text repeats isn't recurring.  Blank lines stay.  Null text stays null,
    with no lines.  Columns of ``docs`` called n_lines or dropped_lines are replaced.
    """
    stages = SavedStages(docs.sparkSession, "line_templates")
    text = F.col(f"`{text_col}`")
    texts = docs.select(F.xxhash64(text).alias("doc"), text.alias("text")).where("text is not null")
    seen = _explode_lines(texts, with_words=True).groupBy("key", "words")
    lines = stages.save("lines", seen.agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("docs")))
    recurring = stages.save("recurring", _recurring_keys(_with_leaves(lines, stages)))
    stages.discard("lines")
    found = _explode_lines(texts, with_words=False).join(recurring, "key", "left_semi")
    dropped = stages.save("dropped", found.groupBy("doc").agg(F.collect_set("key").alias("dropped")))
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "dropped_lines")]
    # Numbered names: a struct's type is written as text, where odd column names would need quotes.
    packed = docs.select(
        F.xxhash64(text).alias("id"), text.alias("text"), F.struct(F.lit(0).alias("c"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("doc")
    )
    # The texts move at every size, so that costs grow evenly with the corpus.
    joined = packed.join(dropped.withColumnRenamed("doc", "id").hint("merge"), "id", "left").select("doc", "text", "dropped")
    result = _without_lines(joined)
    return result.select(
        *(F.col("text").alias(c) if c == text_col else F.col("doc").getField(f"c{others.index(c)}").alias(c) for c in docs.columns if c in (text_col, *others)),
        "n_lines", "dropped_lines",
    )
