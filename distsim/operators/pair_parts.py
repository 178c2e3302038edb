"""Compare the features of word pairs in tasks that each hold a share of all features.

A word that many pairs use has many features too, so both words' features of every pair are far more
rows than the weight table has.  They are therefore never shuffled:

1. :func:`deal` sends every weight row to a part, chosen by its feature, and every pair to all parts.
   The features that both words of a pair have thus meet in one task.
2. In each part, :func:`part_sums` adds up what the part's features contribute to a pair, and
   :func:`aligned_rows` streams the features of both words side by side.

Parts have a bounded number of weight rows and pairs; larger tables give more parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distsim.operators.association import WEIGHTS

PART_ROWS = 2_000_000  # weight rows of a part, on average
PART_PAIRS = 4_000_000
SMALL_PART = 10_000  # smaller parts aren't worth a task
STEP_ROWS = 1 << 18  # copied feature rows held at once
# A word's features are summed as a whole if it has at least so many in a part, and so many times those of
# the other word: then the shared ones are the lesser part, and the difference is precise.
MANY_FEATURES = 100
LARGER = 2


class Part(NamedTuple):
    """Weight rows of one part in the order of word and feature, and the pairs to compare.

    Words are numbered; the last number stands for words without rows.
    """

    first: np.ndarray  # where each word's rows begin, and the last one's end
    keys: np.ndarray  # word * number of features + feature, ascending
    features: np.ndarray
    names: pa.Array  # the feature of each number
    values: list[np.ndarray]  # by weight
    pairs: pa.Table
    words: np.ndarray  # of side 1 and side 2, by pair


def n_parts(rows: int, tasks: int) -> int:
    """Parts for so many weight rows: at least one for each of ``tasks``, unless these would be very small."""
    return max(-(-rows // PART_ROWS), min(tasks, rows // SMALL_PART), 1)


def deal(weights: DataFrame, pairs: DataFrame) -> DataFrame:
    """Weight rows and pairs in one table, each part's rows in one partition.

    ``pairs`` has ``pair, word1, word2, label``.  A weight row has no ``pair``, its lexeme in ``word1`` and its feature in ``word2``.
    """
    tasks = weights.sparkSession.sparkContext.defaultParallelism
    by_feature, by_pair = n_parts(weights.count(), tasks), -(-pairs.count() // PART_PAIRS) or 1

    def copies(first, step: int, n: int):
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (first + i * step).cast("int"))).alias("part")

    values = [F.col(w).cast("double").alias(w) for w in WEIGHTS]
    rows = weights.where("lexeme is not null").select(
        copies(F.pmod(F.xxhash64("feature"), F.lit(by_feature)), by_feature, by_pair),
        F.lit(None).cast("long").alias("pair"), F.col("lexeme").alias("word1"), F.col("feature").alias("word2"),
        F.lit(None).cast("string").alias("label"), *values,
    )
    asked = pairs.select(
        copies(F.pmod(F.xxhash64("pair"), F.lit(by_pair)) * by_feature, 1, by_feature), "pair", "word1", "word2", "label",
        *[F.lit(None).cast("double").alias(w) for w in WEIGHTS],
    )
    return rows.unionByName(asked).repartitionById(by_feature * by_pair, "part")


def _load(rows: pa.Table) -> Part:
    is_pair = pc.is_valid(rows["pair"])
    pairs = rows.filter(is_pair).select(["pair", "word1", "word2", "label"]).combine_chunks()
    rows = rows.filter(pc.invert(is_pair)).combine_chunks()
    lexemes, features = (pa.concat_arrays(rows[c].chunks or [pa.array([], pa.string())]).dictionary_encode("encode") for c in ("word1", "word2"))
    n_words, n_features = len(lexemes.dictionary), len(features.dictionary)
    keys = lexemes.indices.to_numpy().astype(np.int64) * n_features + features.indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.append(np.searchsorted(keys, np.arange(n_words + 1) * n_features), len(keys))
    words = [pc.index_in(pairs[c], lexemes.dictionary).fill_null(n_words).to_numpy().astype(np.int64) for c in ("word1", "word2")]
    values = [rows[w].to_numpy()[order] for w in WEIGHTS]
    return Part(first, keys, features.indices.to_numpy()[order], features.dictionary, values, pairs, np.array(words))


def _copy(first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of each of ``words``: the place in ``words``, and the row."""
    n = first[words + 1] - first[words]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(np.arange(len(words)), n), np.arange(total) + np.repeat(first[words] - ends + n, n)


def _find(part: Part, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``words`` has the feature of the row beside it, and whether it has."""
    wanted = words * len(part.names) + part.features[rows]
    at = np.minimum(np.searchsorted(part.keys, wanted), max(len(part.keys) - 1, 0))
    return at, part.keys[at] == wanted


def _steps(sizes: np.ndarray) -> Iterator[slice]:
    """Pairs in turn, so many at once that their ``sizes`` add up to about ``STEP_ROWS``."""
    if len(sizes):
        bounds = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // STEP_ROWS)) + 1
        yield from map(slice, [0, *bounds], [*bounds, len(sizes)])


def aligned_rows(part: Part) -> Iterator[pa.RecordBatch]:
    """Both words' weights for every feature of either word, 0.0 for an absent one."""
    for step in _steps(np.diff(part.first)[part.words].sum(axis=0)):
        one, two = part.words[:, step]
        pair, row = _copy(part.first, one)
        other, found = _find(part, two[pair], row)
        pair2, row2 = _copy(part.first, two)
        alone = ~_find(part, one[pair2], row2)[1]
        pair2, row2 = pair2[alone], row2[alone]
        none = np.zeros(len(row2))
        pairs = part.pairs.take(pa.array(np.concatenate([pair, pair2]) + step.start))
        yield pa.RecordBatch.from_arrays([
            *(pa.concat_arrays(pairs[c].chunks) if pairs.num_rows else pa.array([], pa.string()) for c in ("word1", "word2", "label")),
            part.names.take(pa.array(part.features[np.concatenate([row, row2])])),
            *(pa.array(np.concatenate([v[row], none])) for v in part.values),
            *(pa.array(np.concatenate([np.where(found, v[other], 0.0), v[row2]])) for v in part.values),
        ], ["word1", "word2", "label", "feature", *(f"{side}_{w}" for side in "ab" for w in WEIGHTS)])


def _divergence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    middle = (a + b) / 2
    return sum(np.where((x == 0) | (middle == 0), 0.0, x * np.log(x / middle)) for x in (a, b))


# What a feature of both words adds to each sum.
_SHARED: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "man": lambda a, b: np.abs(a - b),
    "sq": lambda a, b: (a - b) ** 2,
    "dot": lambda a, b: a * b,
    "min": np.fmin,
    "max": np.maximum,
    "dnum": lambda a, b: np.where((a != 0) & (b != 0), np.fmin(a, b), 0.0),
    "js": _divergence,
}
# What features of one word alone add, by the sums of their positive and negative values and of their squares.
# An infinite value times the other word's 0 is NaN.
_ALONE: dict[str, Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]] = {
    "man": lambda pos, neg, squares: pos - neg,
    "sq": lambda pos, neg, squares: squares,
    "dot": lambda pos, neg, squares: (pos + neg) * 0.0,
    "min": lambda pos, neg, squares: neg,
    "max": lambda pos, neg, squares: pos,
    "js": lambda pos, neg, squares: (pos + neg) * np.log(2) + (pos + neg) * 0.0,
}


def _signs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.maximum(x, 0.0), np.fmin(x, 0.0), x * x


def part_sums(part: Part, need: Sequence[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """What this part's features add to each sum of ``need``, (kind, weight), for pairs that have any of them.

    Only the word with fewer features is looked up feature by feature.  If the other one has far more, its
    remaining features add the sums of all its features without those of the shared ones.
    """
    absent = len(part.first) - 2
    owners = np.repeat(np.arange(absent + 1), np.diff(part.first))
    finite = np.logical_and.reduce([np.isfinite(v) for v in part.values])
    # Infinite values can't be taken off a sum again, so these rows are always copied.
    odd = np.flatnonzero(~finite)
    first_odd = np.searchsorted(odd, part.first)

    def by_word(x: np.ndarray) -> np.ndarray:
        return np.bincount(owners, x, absent + 1)

    used = [w for w in WEIGHTS if any(w == x for _, x in need)]
    values = {w: part.values[WEIGHTS.index(w)] for w in used}
    totals = {w: (by_word(v), by_word(v * v), [by_word(np.where(finite, x, 0.0)) for x in _signs(v)]) for w, v in values.items()}
    sizes = np.diff(part.first)
    n = np.sort(sizes[part.words], axis=0)
    whole = (n[1] >= MANY_FEATURES) & (n[1] > LARGER * n[0])
    for step in _steps(n[0] + np.where(whole, 0, n[1])):
        (one, two), rest = part.words[:, step], whole[step]
        swap = sizes[one] > sizes[two]
        small, large = np.where(swap, two, one), np.where(swap, one, two)
        pair, row = _copy(part.first, small)
        other, found = _find(part, large[pair], row)
        alone_pair, alone_row = pair[~found], row[~found]
        pair, row, other = pair[found], row[found], other[found]
        all_of, odd_of = _copy(part.first, np.where(rest, absent, large)), _copy(first_odd, np.where(rest, large, absent))
        larger_pair, larger_row = np.append(all_of[0], odd_of[0]), np.append(all_of[1], odd[odd_of[1]])
        alone = ~_find(part, small[larger_pair], larger_row)[1]
        alone_pair, alone_row = np.append(alone_pair, larger_pair[alone]), np.append(alone_row, larger_row[alone])
        taken = rest[pair] & finite[other]
        sums = {}
        for w in used:
            v, (added, squares, of_finite) = values[w], totals[w]
            sums["na", w], sums["nb", w], sums["dden", w] = squares[one], squares[two], added[one] + added[two]
            alone = [
                np.bincount(alone_pair, x, len(one)) + np.where(rest, total[large] - np.bincount(pair[taken], y, len(one)), 0.0)
                for x, y, total in zip(_signs(v[alone_row]), _signs(v[other[taken]]), of_finite, strict=True)
            ]
            a, b = v[row], v[other]
            for kind, shared in _SHARED.items():
                if (kind, w) in need:
                    sums[kind, w] = np.bincount(pair, shared(a, b), len(one)) + (_ALONE[kind](*alone) if kind in _ALONE else 0.0)
        filled = np.flatnonzero(sizes[one] + sizes[two])
        ids = part.pairs["pair"].to_numpy()[step][filled]
        yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(sums[x][filled]) for x in need)], ["pair", *("_".join(x) for x in need)])


def in_parts(dealt: DataFrame, compare: Callable[[Part], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that ``compare`` makes of each part of ``dealt``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [b for b in batches if b.num_rows]
        if read:
            rows = pa.Table.from_batches(read)
            read.clear()
            for part in pc.unique(rows["part"]):
                with np.errstate(all="ignore"):
                    yield from compare(_load(rows.filter(pc.equal(rows["part"], part))))

    return dealt.mapInArrow(run, schema)
