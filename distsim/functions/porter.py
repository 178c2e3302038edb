"""Porter's suffix-stripping stemmer as Spark column expressions.

The algorithm is Porter (1980) in the Snowball "porter" variant:

* no minimum word length, so ``is`` stems to ``i`` and ``s`` to the empty string;
* step 1b undoubles only ``bb dd ff gg mm nn pp rr tt``;
* an initial ``y``, or a ``y`` after a vowel, is a consonant (marked ``Y`` while stemming);
* every character other than ``a e i o u y`` is a consonant;
* within a step the longest matching suffix decides, even when its condition then fails.

Porter's measure conditions are expressed with the Snowball regions: ``R1`` starts after the
first consonant that follows a vowel, ``R2`` applies the same rule again inside ``R1``.  A suffix
is "in R1" when the stem before it is at least ``p1`` characters long.

Words repeat far more often than they differ, so each task stems the distinct words of a batch and keeps
the stems of words that it has met.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Step 2 rules of Porter (1980), suffix -> replacement, in the order the paper lists them.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]

# Step 3 rules of Porter (1980), suffix -> replacement, in the paper's order.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]

# Step 4 suffixes of Porter (1980), removed inside R2, in the paper's order.  "ion" is removed
# only after "s" or "t" and is handled separately.
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]

# Step 1b: double consonants that lose their last letter (Snowball "porter" variant).
UNDOUBLE = ["bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt"]

_VOWEL = re.compile("[aeiouy]")
_FIRST_VC = re.compile("[^aeiouy]*[aeiouy]+[^aeiouy]")
# Snowball's short syllable: consonant, vowel, then a consonant other than w, x or marked Y.
_SHORT_SYLLABLE = re.compile(r"[^aeiouy][aeiouy][^aeiouywxY]\Z")

KEPT_STEMS = 1 << 18


def _by_longest(rules):
    return sorted(rules, key=lambda rule: -len(rule[0]))


_STEP2, _STEP3 = _by_longest(STEP2_RULES), _by_longest(STEP3_RULES)
_STEP4 = _by_longest([(suffix, "") for suffix in STEP4_SUFFIXES])


def _first_vc_end(w: str, start: int) -> int:
    """End of the first vowel-consonant sequence of ``w`` after ``start`` (``len(w)`` if none)."""
    match = _FIRST_VC.match(w, start)
    return match.end() if match else len(w)


def _step1a(w: str) -> str:
    if w.endswith(("sses", "ies")):
        return w[:-2]
    return w[:-1] if w.endswith("s") and not w.endswith("ss") else w


def _step1b(w: str, p1: int) -> str:
    if w.endswith("eed"):
        return w[:-1] if p1 <= len(w) - 3 else w
    cut = 2 if w.endswith("ed") else 3 if w.endswith("ing") else 0
    if not cut or not _VOWEL.search(w[:-cut]):
        return w
    w = w[:-cut]
    if w.endswith(("at", "bl", "iz")):
        return w + "e"
    if w.endswith(tuple(UNDOUBLE)):
        return w[:-1]
    return w + "e" if len(w) == p1 and _SHORT_SYLLABLE.search(w) else w


def _replace_in_region(w: str, start: int, rules) -> str:
    for suffix, replacement in rules:
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            fits = start <= len(stem) and (suffix != "ion" or stem.endswith(("s", "t")))
            return stem + replacement if fits else w
    return w


def _step5(w: str, p1: int, p2: int) -> str:
    n = len(w) - 1
    if w.endswith("e") and (p2 <= n or (p1 <= n and not _SHORT_SYLLABLE.search(w[:-1]))):
        w = w[:-1]
    return w[:-1] if w.endswith("ll") and p2 <= len(w) - 1 else w


@lru_cache(KEPT_STEMS)
def stem_word(word: str) -> str:
    """The Porter stem of a lower-case word."""
    w = re.sub("([aeiouy])y", r"\1Y", "Y" + word[1:] if word.startswith("y") else word)
    p1 = _first_vc_end(w, 0)
    p2 = _first_vc_end(w, p1)
    w = _step1b(_step1a(w), p1)
    if w.endswith(("y", "Y")) and _VOWEL.search(w[:-1]):
        w = w[:-1] + "i"
    w = _replace_in_region(_replace_in_region(w, p1, _STEP2), p1, _STEP3)
    return _step5(_replace_in_region(w, p2, _STEP4), p1, p2).replace("Y", "y")


def _stems(words: pa.Array) -> pa.Array:
    coded = words.dictionary_encode()
    return pa.array([stem_word(w) for w in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def porter_stem(word: Column) -> Column:
    """The Porter stem of the lower-case string column ``word`` (NULL stays NULL)."""
    return F.arrow_udf(_stems, "string")(word)


def with_porter_stem(df: DataFrame, word_col: str, stem_col: str) -> DataFrame:
    """Add ``stem_col``, the Porter stem of the lower-case string column ``word_col``."""
    return df.withColumn(stem_col, porter_stem(F.col(word_col)))
