"""Find secrets: credential patterns, and random strings that a tokenizer can't compress.

A tokenizer's vocabulary is made of frequent strings, so words and identifiers take few tokens
for their length and random strings take many.  A string of letters, or letters and digits, whose
characters per token stay below a limit is reported as ``random``; strings of fewer than ``LONG``
characters have a lower limit, since a rare short word may take many tokens.  Digests in the usual
lengths and UUIDs are no secrets and are left out of this test; the patterns report theirs in any
case.  In identifiers made of words and numbers, each long word is tested by itself.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

MOST_CHARS_PER_TOKEN = 1.9
MOST_CHARS_PER_TOKEN_SHORT = 1.7
LONG = 20
LEAST_LENGTH = 12
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_LENGTH)
UUID = re.compile(r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}")
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{128})", re.IGNORECASE)
IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[-_/=+](?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)|[A-Z][a-z]{2,})*[0-9]*")
WORD = re.compile(r"[A-Za-z]{%d,}" % LEAST_LENGTH)

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a candidate string takes too many tokens for its length and is no known form."""
    if not any(c.isalpha() for c in string) or DIGEST.fullmatch(string) or UUID.fullmatch(string):
        return False
    parts = WORD.findall(string) if IDENTIFIER.fullmatch(string.strip("-_/=+")) else [string]
    return any(
        len(part) < (MOST_CHARS_PER_TOKEN if len(part) >= LONG else MOST_CHARS_PER_TOKEN_SHORT) * len(encoding.encode_ordinary(part))
        for part in parts
    )


def find_spans(text: str | None, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """(start, index of the kind, end) of every finding, in order; offsets in characters.

    A random string that overlaps a pattern's finding is that finding and isn't listed again.
    """
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(found)
    starts = [start for start, _, _ in known]
    furthest = [0, *accumulate((end for _, _, end in known), max)]  # end of all findings before each
    for m in CANDIDATE.finditer(text):
        if furthest[bisect_left(starts, m.end())] <= m.start() and is_random(m[0], encoding):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def join_spans(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


RESULT = pa.struct([
    *((f"n_{kind}", pa.int64()) for kind in KINDS),
    ("base_sha256", pa.string()), ("spans", pa.string()), ("found", pa.list_(SPAN)),
])


def scan_secrets(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``secrets``: counts by kind, all spans, and a digest of the patterns' spans.

    ``vocabulary`` is a tiktoken rank file that the driver can read; Spark ships it to the
    executors.  Every text is scanned whole; null and empty texts have no findings.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(name))
        for batch in batches:
            rows = []
            for text in batch.column(text_col):
                spans = find_spans(text.as_py(), encoding)
                base = join_spans([span for span in spans if span[1] < 3])
                kinds = [kind for _, kind, _ in spans]
                rows.append({
                    **{f"n_{kind}": kinds.count(k) for k, kind in enumerate(KINDS)},
                    "base_sha256": hashlib.sha256(base.encode()).hexdigest(),
                    "spans": join_spans(spans),
                    "found": [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans],
                })
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, RESULT)], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("secrets", from_arrow_type(RESULT))]))
