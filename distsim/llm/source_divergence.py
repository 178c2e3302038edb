"""Which sources of a language differ from one another, and by which words.

White-space chunks ("word," or "(word") are counted per document first.  Every distinct chunk of the
whole corpus is cut into terms once, and its terms are joined back to its counts.  So a frequent
chunk costs one cut however often it occurs, and texts are never shuffled.

A language keeps the terms that occur in three of its documents or more.  A source's share of a term
is ``1 + floor(10**9 * (count + 1) / (N + V))``, with N the source's occurrences of kept terms and V
the number of kept terms; its distance to other shares q is the sum of ``floor((p - q)**2 / q)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from distsim.llm.term_counts import count_terms
from distsim.llm.words import text_slices
from distsim.session import SavedStages

# Two document numbers describe a chunk in fewer documents than this completely.
LEAST_DOCS = 3
TOP_TERMS = 200
SLICE_BYTES = 1 << 22
# Cells (terms x sources) that one task compares at once.
BLOCK_CELLS = 1 << 20
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks per document, summed over the documents of a lang and source in each slice of a batch."""
    for batch in batches:
        for part in text_slices(batch, size=SLICE_BYTES):
            found = count_terms(part.column("text"))
            owner = np.repeat(np.arange(part.num_rows), np.diff(found.first))
            lang, source = (part.column(c).dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source"))
            cells = ((lang * part.num_rows + source)[owner] * max(len(found.words), 1)) + found.codes
            order = np.argsort(cells, kind="stable")
            starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
            if not len(starts):
                continue
            docs = part.column("doc").to_numpy()[owner[order]]
            rows = pa.array(owner[order][starts])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("lang").take(rows), part.column("source").take(rows),
                    found.words.cast(pa.string()).take(pa.array(found.codes[order][starts])),
                    pa.array(np.add.reduceat(found.counts[order], starts)), pa.array(np.diff(starts, append=len(order))),
                    pa.array(np.minimum.reduceat(docs, starts)), pa.array(np.maximum.reduceat(docs, starts)),
                ],
                ["lang", "source", "chunk", "n", "n_docs", "low", "high"],
            )


def term_uses(docs: DataFrame, stages: SavedStages) -> DataFrame:
    """Occurrences ``n`` of every term per lang, source and place in a chunk, with the chunk's documents.

    ``docs`` has lang, source, text and a distinct number ``doc`` per row.  ``n_docs`` documents hold the
    chunk; ``low`` and ``high`` are the smallest and the largest of their numbers.
    """
    counted = docs.select("lang", "source", "doc", "text").mapInArrow(
        _count_chunks, "lang string, source string, chunk string, n bigint, n_docs bigint, low bigint, high bigint"
    )
    chunks = stages.save("chunks", counted.groupBy("lang", "source", "chunk").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.min("low").alias("low"), F.max("high").alias("high")
    ))
    lowered = F.translate("chunk", CAPITALS, CAPITALS.lower())
    distinct = chunks.select("chunk").distinct()
    terms = distinct.select("chunk", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    uses = chunks.join(terms, "chunk").drop("chunk")
    saved = stages.save("uses", uses)
    stages.discard("chunks")
    return saved


def kept_terms(uses: DataFrame) -> DataFrame:
    """``lang, term`` of the terms in ``LEAST_DOCS`` documents or more, counted exactly.

    A chunk in so many documents settles its terms; the mark -1 stands for its documents.  Of all other chunks both
    documents are known, so distinct ones can be counted across chunks.
    """
    docs = F.when(F.col("n_docs") >= LEAST_DOCS, F.array(F.lit(-1).cast("long"))).otherwise(F.array_distinct(F.array("low", "high")))
    found = uses.select("lang", "term", F.explode(docs).alias("doc")).distinct()
    n_docs = F.sum(F.when(F.col("doc") < 0, LEAST_DOCS).otherwise(1))
    return found.groupBy("lang", "term").agg(n_docs.alias("n_docs")).where(F.col("n_docs") >= LEAST_DOCS).select("lang", "term")


def shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / size)`` in whole numbers, for sizes up to 9 * 10**15."""
    rest, share = counts + 1, np.zeros(np.broadcast_shapes(np.shape(counts), np.shape(size)), np.int64)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // size
        rest = rest % size
    return share + 1


def compare_block(rows: pa.Table) -> pa.Table:
    """Distances between all sources of a language over one block of its terms.

    Rows without a term hold a source's total ``n`` and the language's number of terms.
    """
    total = rows.filter(pc.is_null(rows["term"])).sort_by("source")
    cells = rows.filter(pc.is_valid(rows["term"]))
    names = total["source"].combine_chunks()
    source = pc.index_in(cells["source"], names).to_numpy()
    coded = cells["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(coded.dictionary), len(names)), np.int64)
    counts[coded.indices.to_numpy(zero_copy_only=False), source] = cells["n"].to_numpy()
    sizes, n_terms = total["n"].to_numpy(), total["n_terms"][0].as_py()

    own = shares(counts, sizes + max(n_terms, 1))
    whole = shares(counts.sum(1), sizes.sum() + max(n_terms, 1))[:, None]
    parts = []
    for k in range(len(names)):
        apart = ((own[:, k : k + 1] - own) ** 2 // own).sum(0)
        others = np.delete(np.arange(len(names)), k)
        parts.append((np.full(len(others), k), "pair", names.take(pa.array(others)), apart[others]))
    term, at = np.nonzero((counts > 0) & (own > whole))
    parts.append((at, "term", coded.dictionary.take(pa.array(term)), ((own - whole) ** 2 // whole)[term, at]))
    lang = rows["lang"][0].as_py()
    tables = [
        pa.table({
            "lang": pa.array([lang] * len(value), pa.string()), "source": names.take(pa.array(at)), "part": pa.array([part] * len(value), pa.string()),
            "item": item, "value": pa.array(value, pa.int64()),
        })
        for at, part, item, value in parts
    ]
    return pa.concat_tables(tables)


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How far each source of a language is from the others, and the terms that it uses most above average.

    Columns lang, source, part, item, value and rank.  Part ``pair`` has a row per other source of the
    language (item), ranked by distance; part ``term`` the ``TOP_TERMS`` terms whose share exceeds the
    language's most.  Ties go to the smaller item in UTF-8.

    Null lang, source or text count as ''.  Repeated rows are documents of their own.  A source without any term is
    compared like all others, with distance 0 if the language keeps no term.  An empty table gives an empty result.
    Other columns are ignored.  ``docs`` should be a stored table, since its rows are numbered by place.
    """
    stages = SavedStages(docs.sparkSession, "source_divergence")
    clean = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    uses = term_uses(clean.withColumn("doc", F.monotonically_increasing_id()), stages)
    kept = uses.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(kept_terms(uses), ["lang", "term"])
    counts = stages.save("counts", kept.select("lang", "source", "term", "n"))
    stages.discard("uses")

    groups = clean.select("lang", "source", F.lit(0).cast("long").alias("n")).distinct()
    totals = groups.unionByName(counts.select("lang", "source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    n_terms = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = stages.save("totals", totals.join(n_terms, "lang", "left").na.fill(0, ["n_terms"]))
    cells = F.max("n_terms") * F.count("*")
    langs = stages.save("langs", totals.groupBy("lang").agg(F.ceil(F.greatest(cells, F.lit(1)) / BLOCK_CELLS).cast("int").alias("blocks")))

    # Each language's terms are dealt to blocks of bounded size, and each block gets all sources' totals.
    columns = ["lang", "block", "source", "term", "n", "n_terms"]
    dealt = counts.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int"))
    headers = totals.join(langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = dealt.withColumn("n_terms", F.lit(0).cast("long")).select(columns).unionByName(
        headers.withColumn("term", F.lit(None).cast("string")).select(columns)
    )
    found = stages.save("found", rows.groupBy("lang", "block").applyInArrow(
        compare_block, "lang string, source string, part string, item string, value bigint"
    ))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    result = stages.save("result", pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms))
    stages.keep_only("result")
    return result
