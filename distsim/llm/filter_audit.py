"""Audit how text filters interact: what each removes in every order, and what only it would catch.

Five filters judge whole texts, each named by a letter:

* A: fewer than 200 words;
* B: fewer than half of the words are distinct;
* C: more than 2% of the characters are capitals A to Z;
* D: the text holds one of ``# $ % & * |``;
* E: a row with a smaller id has the same text.

The words come from a sparse document-term matrix in shards of compressed sparse rows.  A global
dictionary gives every distinct word one number, its 64-bit hash, so all shards agree on it without an exchange.
A document's number of words is its row sum, its number of distinct words the number of its entries.

Documents are counted by the set of filters that they fail, at most 32 sets per source.  The
figures of all 120 orders follow from these counts, so no document is judged more than once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distsim.llm.term_counts import count_terms
from distsim.llm.words import text_buffer, text_slices
from distsim.session import SavedStages

FILTERS = "ABCDE"
FEW_WORDS, FEW_DISTINCT, CAPITALS, SYMBOLS, COPY = (1 << k for k in range(len(FILTERS)))
ORDERS = 120
# Text in one shard; a longer text has a shard of its own.
SHARD_BYTES = 1 << 22
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True


def _list(values: np.ndarray | pa.Array) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _failed_by_characters(texts: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(texts)

    def per_text(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(chosen)])[offsets])

    capitals = per_text((data >= ord("A")) & (data <= ord("Z")))
    characters = per_text((data & 0xC0) != 0x80)
    too_many = 100 * capitals > MOST_CAPITALS_PERCENT * characters
    return too_many * CAPITALS + (per_text(_SYMBOL[data]) > 0) * SYMBOLS


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, size=SHARD_BYTES):
            texts = part.column(part.num_columns - 1)
            terms = count_terms(texts)
            kept = [*part.columns[:-1], pa.array(_failed_by_characters(texts).astype(np.int32))]
            docs = pa.StructArray.from_arrays(kept, [*part.schema.names[:-1], "failed"])
            arrays = [docs, terms.first.astype(np.int32), terms.codes.astype(np.int32), terms.counts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [*map(_list, arrays), _list(terms.words.cast(pa.string()))], ["docs", "first", "code", "count", "words"]
            )


def term_matrix(docs: DataFrame, stages: SavedStages) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``docs`` in shards, and its dictionary (word, term), both saved.

    The last column of ``docs`` is ``text``.  A shard has ``docs``, an array of the other columns and of
    the filters failed by characters, and one sparse row for each: the entries ``first[i]`` to ``first[i + 1] - 1``
    belong to document i, and entry k says that term ``term[code[k]]`` occurs ``count[k]`` times.

    Entries stay apart by the word itself, so a shared hash, which the dictionary would show, can't merge two words.
    """
    schema = docs.drop("text").schema.simpleString()[len("struct<"):-1]
    counted = docs.mapInArrow(
        _count_batches,
        f"docs array<struct<{schema},failed:int>>, first array<int>, code array<int>, count array<int>, words array<string>",
    )
    shards = stages.save("matrix", counted.withColumn("term", F.transform("words", lambda word: F.xxhash64(word))))
    dictionary = stages.save("dictionary", shards.select(F.explode("words").alias("word")).distinct().withColumn("term", F.xxhash64("word")))
    return shards.drop("words"), dictionary


def _add_word_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            docs, first, count = (batch.column(c)[row].values for c in ("docs", "first", "count"))
            first = first.to_numpy()
            words = np.diff(np.concatenate([[0], np.cumsum(count.to_numpy(), dtype=np.int64)])[first])
            distinct = np.diff(first)
            failed = docs.field("failed").to_numpy() | (words < LEAST_WORDS) * FEW_WORDS | (100 * distinct < LEAST_DISTINCT_PERCENT * words) * FEW_DISTINCT
            columns = [docs.field(k) for k in range(docs.type.num_fields - 1)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(words), pa.array(distinct.astype(np.int64)), pa.array(failed.astype(np.int32))],
                [*(docs.type.field(k).name for k in range(len(columns))), "n_words", "n_distinct", "failed"],
            )


def judge_documents(docs: DataFrame, stages: SavedStages, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Per row of ``docs``: id, part, digest of the text, n_words, n_distinct, and the filters A to D that it fails.

    ``failed`` is a sum of ``FEW_WORDS``, ``FEW_DISTINCT``, ``CAPITALS`` and ``SYMBOLS``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    chosen = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"),
    )
    id_type = chosen.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, part string, digest binary, n_words bigint, n_distinct bigint, failed int"
    shards, _ = term_matrix(chosen, stages)
    return shards.select("docs", "first", "count").mapInArrow(_add_word_filters, schema)


def count_failures(judged: DataFrame, labels: DataFrame, stages: SavedStages) -> DataFrame:
    """Documents per part and set of failed filters: n, n_good, n_toxic.

    Equal texts fail A to D alike, so a text with very many copies is first reduced to a row per part and label.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.expr("coalesce(quality = 1, false)")).alias("good"), F.max(F.expr("coalesce(toxic = 1, false)")).alias("toxic")
    )
    alike = ["digest", "part", "failed", "good", "toxic"]
    rows = judged.join(known, "id", "left").na.fill(False, ["good", "toxic"]).groupBy("id", *alike).agg(F.count("*").alias("n"))
    texts = stages.save("texts", rows.groupBy(*alike).agg(
        F.sum("n").alias("n"), F.min("id").alias("low"), F.min_by("n", "id").alias("n_low"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
    ))
    lowest = texts.groupBy("digest").agg(F.min("low").alias("lowest"))
    first = F.when(F.col("low") == F.col("lowest"), F.col("n_low")).otherwise(0) + F.col("n_null")
    sets = F.array(
        F.struct(F.col("failed"), first.alias("n")), F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - first).alias("n"))
    )
    split = texts.join(lowest, "digest").select("part", "good", "toxic", F.inline(sets)).where("n > 0")
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(f"n_{c}") for c in ("good", "toxic"))
    )


def _steps() -> Column:
    """Every step of every order: its filter's bit, and the bits of all filters so far."""
    steps = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(letter) for letter in order]
        for k, own in enumerate(bits):
            steps.append({"filter_order": "".join(order), "step": k + 1, "own": own, "so_far": sum(bits[: k + 1])})
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,so_far:int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What every filter does at each step of each order, per part.

    One row per part, filter_order and step (from 1).  Counts of documents: kept after the step, removed by
    it, redundant (they fail the filter but went earlier), unique_fails (they fail no other filter),
    good_lost and toxic_lost (removed, with quality or toxic 1 in ``labels``), and shapley, the removals of
    the step's filter summed over all orders.

    Null text counts as empty text, a null part as ''.  Rows that share an id and a text are all first or
    all copies; rows without an id are never copies.  An empty table gives an empty result.  Other columns are
    ignored.  The filters' thresholds are this module's constants.
    """
    stages = SavedStages(docs.sparkSession, "filter_audit")
    judged = judge_documents(docs, stages, id_col, text_col, part_col)
    failures = stages.save("failures", count_failures(judged, labels, stages))
    stages.keep_only("failures", "dictionary", "matrix")
    steps = failures.select("*", F.inline(_steps()))
    removed = "failed & so_far = own"
    counts = {
        "kept": "if(failed & so_far = 0, n, 0)",
        "removed": f"if({removed}, n, 0)",
        "redundant": f"if(failed & own != 0 and not ({removed}), n, 0)",
        "unique_fails": "if(failed = own, n, 0)",
        "good_lost": f"if({removed}, n_good, 0)",
        "toxic_lost": f"if({removed}, n_toxic, 0)",
        # Each of a document's failed filters comes first in an equal share of all orders.
        "shapley": f"if(failed & own != 0, n * ({ORDERS} div bit_count(failed)), 0)",
    }
    sums = [F.sum(F.expr(count)).cast("long").alias(name) for name, count in counts.items()]
    return steps.groupBy("part", "filter_order", "step").agg(*sums)
