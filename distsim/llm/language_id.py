"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of ``WINDOW`` bytes; their highest answers in a
window feed a softmax over the languages.  A document's answer is the mean over all of its
windows, by length, so the whole text counts.

The network is trained in numpy on at most ``SAMPLE`` windows per language, drawn by hash from
all labelled texts.  It reads bytes folded to ``SYMBOLS`` symbols: letters without case, one
symbol for digits, one for other ASCII characters, and the bytes of other characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from distsim.llm.words import text_buffer, text_slices
from distsim.session import SavedStages

UNDETERMINED = "und"
WINDOW = 256
SAMPLE = 1500
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
SYMBOLS = 128
EPOCHS = 6


def _fold() -> np.ndarray:
    fold = np.full(256, 28, np.uint8)
    fold[ord("0") : ord("9") + 1] = 27
    fold[ord("a") : ord("z") + 1] = fold[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    fold[0x80:0xC0] = 32 + np.arange(64)
    fold[0xC0:] = 96 + np.arange(64) % 32
    fold[[0, *range(9, 14), 32]] = 0
    return fold


_FOLD = _fold()


class Network(NamedTuple):
    """Trained weights; ``filters[w]`` has shape (w, EMBEDDING, FILTERS)."""

    labels: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of folded bytes over all of every text, each window's text number, and its length."""
    data, offsets = text_buffer(texts)
    lengths = np.diff(offsets)
    per_text = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), per_text)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = offsets[owner] + place * WINDOW
    size = np.minimum(WINDOW, offsets[owner + 1] - start)
    folded = np.concatenate([_FOLD[data], np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(folded, WINDOW)[start]
    windows[np.arange(WINDOW) >= size[:, None]] = 0
    return windows, owner, size


def train(windows: np.ndarray, labels: list[str], seed: int = 7) -> Network:
    """Fit the network with Adam on labelled windows."""
    names = sorted(set(labels))
    wanted = np.searchsorted(names, labels)
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(np.prod(shape[:-1])), shape).astype(np.float32)
    weights = [rng.normal(0, 0.5, (SYMBOLS, EMBEDDING)).astype(np.float32), *(draw(w, EMBEDDING, FILTERS) for w in WIDTHS)]
    weights += [np.zeros(len(WIDTHS) * FILTERS, np.float32), draw(len(WIDTHS) * FILTERS, len(names)), np.zeros(len(names), np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            step += 1
            rows = order[at : at + 64]
            for w, (mean, square), slope in zip(weights, moments, _slopes(weights, windows[rows], wanted[rows]), strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Network(names, weights[0], weights[1:-3], *weights[-3:])


def _slopes(weights: list[np.ndarray], windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy with respect to every weight."""
    embedding, filters, (bias, dense, offset) = weights[0], weights[1:-3], weights[-3:]
    n, every = len(windows), np.arange(len(windows))
    vectors = embedding[windows]
    best, peaks = [], []
    for f in filters:
        width = len(f)
        answers = sum(vectors[:, k : WINDOW - width + 1 + k] @ f[k] for k in range(width))
        best.append(answers.argmax(1))
        peaks.append(np.take_along_axis(answers, best[-1][:, None], 1)[:, 0])
    pooled = np.maximum(np.concatenate(peaks, 1) + bias, 0)
    error = _softmax(pooled @ dense + offset)
    error[every, wanted] -= 1
    error /= n
    back = (error @ dense.T) * (pooled > 0)
    embedding_slope, filter_slopes = np.zeros_like(embedding), []
    for i, f in enumerate(filters):
        part, slope = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(f)
        for k in range(len(f)):
            symbols = windows[every[:, None], best[i] + k]
            slope[k] = np.einsum("nfe,nf->ef", embedding[symbols], part)
            np.add.at(embedding_slope, symbols, part[:, :, None] * f[k].T)
        filter_slopes.append(slope)
    return [embedding_slope, *filter_slopes, back.sum(0), pooled.T @ error, error.sum(0)]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


class Reader:
    """A trained network with its filters' answers tabulated for every pair of symbols."""

    def __init__(self, network: Network) -> None:
        self._network = network
        self._tables = []
        for f in network.filters:
            single = np.einsum("se,kef->ksf", network.embedding, f)
            pairs = [(single[k][:, None] + single[k + 1]).reshape(-1, FILTERS) for k in range(0, len(f) - 1, 2)]
            self._tables.append((len(f), pairs, single[-1] if len(f) % 2 else None))

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Softmax inputs of each window."""
        pairs = windows[:, :-1].astype(np.int32) * SYMBOLS + windows[:, 1:]
        peaks = []
        for width, pair_tables, last in self._tables:
            n = WINDOW - width + 1
            answers = pair_tables[0].take(pairs[:, :n], 0)
            for k, table in enumerate(pair_tables[1:], 1):
                answers += table.take(pairs[:, 2 * k : 2 * k + n], 0)
            if last is not None:
                answers += last.take(windows[:, width - 1 : width - 1 + n], 0)
            while n > 1:  # halves overlap by one if n is odd
                half = (n + 1) // 2
                answers, n = np.maximum(answers[:, :half], answers[:, n - half :]), half
            peaks.append(answers[:, 0])
        pooled = np.maximum(np.concatenate(peaks, 1) + self._network.bias, 0)
        return pooled @ self._network.dense + self._network.offset

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of the labels for each whole text."""
        windows, owner, size = cut_windows(texts)
        total = np.zeros((len(texts), len(self._network.labels)))
        for at in range(0, len(windows), 128):
            part = slice(at, at + 128)
            np.add.at(total, owner[part], self.scores(windows[part]) * size[part, None])
        return _softmax(total / np.maximum(np.bincount(owner, size, len(texts)), 1)[:, None])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """Train on a hashed sample of windows; None if no row has a label and a letter.

    Each text offers one stretch at a hashed place; per language about four times ``SAMPLE`` are drawn
    by hash and the lowest hashes are used, so that no task meets all of a frequent language.
    """
    text = F.col(text_col)
    place = F.pmod(F.xxhash64(text, F.lit("place")), F.greatest(F.length(text) - WINDOW, F.lit(1))) + 1
    stretches = labelled.where(text.rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.substr(text, place.cast("int"), F.lit(WINDOW)).alias("text")
    )
    # Saved first, so that Spark knows how small it is and draws the sample where the texts are.
    stages = SavedStages(labelled.sparkSession, "language_sizes")
    sizes = stages.save("sizes", labelled.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("size")))
    drawn = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1 << 53)) / float(1 << 53) * F.col("size") < 4 * SAMPLE
    stretches = stretches.join(sizes, "lang").where(drawn).select("lang", "text").distinct()
    chance = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = stretches.withColumn("n", F.row_number().over(chance)).where(F.col("n") <= SAMPLE).orderBy("lang", "n").toArrow()
    stages.discard("sizes")
    if not sample.num_rows:
        return None
    windows, owner, size = cut_windows(sample["text"].combine_chunks())
    full = size >= np.minimum(WINDOW, 40)
    full |= np.bincount(owner)[owner] == 1
    return train(windows[full], np.array(sample["lang"].to_pylist())[owner[full]].tolist())


def identify_languages(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (the probability of that language).

    Null texts, texts without a letter, and all texts if there is no network, get ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value) if shared.value else None
        for batch in batches:
            for part in text_slices(batch, text_col):
                columns = part.columns[:-1]
                known = part.column(part.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool) & (reader is not None)
                names, scores = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
                if known.any():
                    chances = reader.predict(part.column(text_col))
                    names[known] = np.array(shared.value.labels, object)[chances.argmax(1)][known]
                    scores[known] = chances.max(1)[known]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names[:-1], "lang_pred", "score"]
                )

    fields = [*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.select("*", has_letter.alias("has_letter")).mapInArrow(run, StructType(fields))
