"""Count the words of whole batches of texts, coded by a dictionary of the batch."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from distsim.llm.words import split_words


class TermCounts(NamedTuple):
    """Sparse rows: text i has ``words[codes[k]]`` ``counts[k]`` times, k from ``first[i]`` to ``first[i + 1]``."""

    words: pa.Array
    first: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Distinct words of every text; words are parted by ASCII white space and compared exactly."""
    found = split_words(texts)
    bounds = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
    steps = np.zeros(len(found.data) + 1, np.int8)
    steps[found.starts] += 1
    steps[found.ends] -= 1
    letters = found.data[np.cumsum(steps[:-1], dtype=np.int8) > 0]
    words = pa.LargeStringArray.from_buffers(len(found.starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))
    coded = words.dictionary_encode()
    kinds = max(len(coded.dictionary), 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
    cells, counts = np.unique(owner * kinds + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
    first = np.searchsorted(cells, np.arange(len(texts) + 1) * kinds)
    return TermCounts(coded.dictionary, first, cells % kinds, counts)
