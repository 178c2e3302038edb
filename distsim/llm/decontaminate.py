"""Find benchmark passages in documents with one Aho-Corasick automaton.

The automaton holds every window of ``WINDOW`` consecutive words of every benchmark item, in
normalised form: small ASCII letters; letters, digits and non-ASCII characters make words.  Each
text is normalised the same way and scanned once; matches are mapped back to character offsets of
the original text.

The item texts go to every task, so their total size is checked first: a benchmark beyond
``MOST_BENCHMARK_BYTES`` is refused, never cut.  The automaton takes about 330 times that in each
Python worker.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

WINDOW = 13
MOST_BENCHMARK_BYTES = 1 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_TO_SPACES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("n_items", pa.int64()),
    ("item_ids", pa.list_(pa.string())),
    ("items_sha256", pa.string()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("contaminated", pa.bool_()),
])


def normalised(text: str | None) -> str:
    """The words of ``text``, each between single spaces, with one character per UTF-8 byte."""
    return b" ".join([b"", *(text or "").encode().translate(_TO_SPACES).split(), b""]).decode("latin-1")


class BenchmarkWindows:
    """The automaton over all windows of (item id, text) pairs."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW) -> None:
        windows: dict[str, set[str]] = {}
        for item_id, text in items:
            words = normalised(text).split(" ")[1:-1]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                windows.setdefault(f" {' '.join(words[at : at + window])} ", set()).add(item_id)
        self._found = ahocorasick.Automaton()
        for words, ids in windows.items():
            self._found.add_word(words, (words.count(" ") - 1, frozenset(ids)))
        self._found.make_automaton()
        self._any = bool(windows)

    def scan(self, text: str | None, percent: int) -> dict:
        """All windows in one text, as a row of ``RESULT``."""
        plain = normalised(text)
        n_words = plain.count(" ") - 1
        matches = list(self._found.iter(plain)) if self._any and n_words else []
        change = np.zeros(n_words + 1, np.int64)
        if matches:
            gaps = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
            after = np.searchsorted(gaps, [end for end, _ in matches])
            np.add.at(change, after - [length for _, (length, _) in matches], 1)
            np.add.at(change, after, -1)
        hit = np.cumsum(change[:-1]) > 0
        ids = sorted(set().union(*(found for _, (_, found) in matches)))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2)
        places = [m.span() for m in WORD.finditer(text)] if matches else []
        n_hit = int(hit.sum())
        return {
            "n_words": n_words, "n_hit": n_hit, "n_items": len(ids), "item_ids": ids,
            "items_sha256": hashlib.sha256(",".join(ids).encode()).hexdigest(),
            "spans": [{"start": places[first][0], "end": places[end - 1][1]} for first, end in edges],
            "contaminated": n_hit > 0 and 100 * n_hit >= percent * n_words,
        }


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW, percent: int = 5
) -> DataFrame:
    """``docs`` with the columns of ``RESULT`` in one struct column ``benchmark``.

    A document is contaminated if at least ``percent`` percent of its words lie in benchmark
    windows.  Null and empty texts have no words and are clean.  Benchmark rows without an id or
    text are skipped; items that share an id count as one.  An empty benchmark matches nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if n_bytes > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {n_bytes} bytes of text; at most {MOST_BENCHMARK_BYTES} fit in a task")
    shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = BenchmarkWindows(shared.value, window)
        for batch in batches:
            found = pa.array([windows.scan(text.as_py(), percent) for text in batch.column(text_col)], RESULT)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "benchmark"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("benchmark", from_arrow_type(RESULT))]))
