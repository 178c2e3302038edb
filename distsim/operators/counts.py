"""Corpus counts: joint and marginal weighted counts of (lexeme, feature) and the two totals.

Definitions, with ``c`` the count of the n-gram an arc or token belongs to::

    count_lf(l, f) = sum of c over arcs with head stem l and feature f
    count_f(f)     = sum of c over arcs with feature f
    count_l(l)     = sum of c over head tokens with stem l that have at least one dependent
    total_f        = sum of c over all arcs
    total_l        = sum of c over all valid tokens (leaves and arc-less lines included)

The per-operator functions follow these definitions on the arc table.  :func:`corpus_counts`
computes the same table for a whole corpus with fewer, smaller shuffles: arcs are first summed on
surface words (map-side partial aggregation collapses repeated n-grams before anything moves),
stems are computed for these sums instead of for every arc, and tokens without an
arc ride along the same aggregation as one extra group, so the corpus is scanned once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from distsim.functions.porter import with_porter_stem
from distsim.operators.tokens import (
    BAD_HEAD, BAD_TOKEN, feature_label, parts_head, piece_parts, split_pieces, valid_tokens_with_heads, with_token_fields,
)
from distsim.sources.corpus import BAD_COUNT, KEPT, TOO_FEW_FIELDS, classify_corpus_lines
from distsim.session import reliable_checkpoint

COUNT_COLUMNS = ["lexeme", "feature", "count_lf", "count_l", "count_f", "total_l", "total_f"]


def count_lexeme_feature(arcs: DataFrame) -> DataFrame:
    """``lexeme, feature, count_lf``: weighted co-occurrence count of each observed cell."""
    return arcs.groupBy("lexeme", "feature").agg(F.sum("count").alias("count_lf"))


def count_lexeme(arcs: DataFrame) -> DataFrame:
    """``lexeme, count_l``: each head token with one or more dependents adds its count once."""
    return (
        arcs.filter(F.col("first_arc"))
        .groupBy("lexeme")
        .agg(F.sum("count").alias("count_l"))
    )


def count_feature(arcs: DataFrame) -> DataFrame:
    """``feature, count_f``: weighted count of each feature over all heads."""
    return arcs.groupBy("feature").agg(F.sum("count").alias("count_f"))


def corpus_totals(tokens: DataFrame, arcs: DataFrame) -> DataFrame:
    """One row ``total_l, total_f``: weighted counts of all valid tokens and of all arcs.

    Both are 0 for an empty corpus.  The two global sums are single-row aggregates, each
    combined from per-partition partial sums.
    """
    tl = tokens.agg(F.coalesce(F.sum("count"), F.lit(0.0)).alias("total_l"))
    tf = arcs.agg(F.coalesce(F.sum("count"), F.lit(0.0)).alias("total_f"))
    return _one_row(tl, tf)


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two single-row aggregates into one row without a join."""
    return left.select(F.lit(0).alias("k"), "*").unionByName(
        right.select(F.lit(0).alias("k"), "*"), allowMissingColumns=True
    ).groupBy("k").agg(*[F.max(c).alias(c) for c in left.columns + right.columns]).drop("k")


def fetch_totals(totals: DataFrame) -> Row:
    """The single row of a totals table, brought to the driver (two numbers)."""
    return totals.first()


def contingency_counts(lf: DataFrame, l: DataFrame, f: DataFrame, total_l: float, total_f: float) -> DataFrame:
    """Put both marginals and both corpus totals on every observed cell.

    ``lf``, ``l`` and ``f`` are the outputs of :func:`count_lexeme_feature`,
    :func:`count_lexeme` and :func:`count_feature`.  The marginal tables hold one row per key;
    adaptive execution broadcasts them when their measured size allows and otherwise splits
    skewed lexeme partitions of the cell table.
    """
    return (
        lf.join(l, "lexeme", "left")
        .join(f, "feature", "left")
        .select(
            "lexeme", "feature", "count_lf",
            F.coalesce("count_l", F.lit(0.0)).alias("count_l"),
            F.coalesce("count_f", F.lit(0.0)).alias("count_f"),
            F.lit(float(total_l)).alias("total_l"),
            F.lit(float(total_f)).alias("total_f"),
        )
    )


def surface_cells(corpus: DataFrame, feature_tag: str = "pos", compat: bool = False) -> DataFrame:
    """Arc counts summed on surface words, plus one row for all tokens without an arc.

    Columns ``head_word, dep_word, label, c_lf, c_first``: ``c_lf`` sums arc counts and
    ``c_first`` sums the counts of first arcs (which make up ``count_l``).  The row whose words
    are NULL sums the valid tokens that depend on no valid token, so ``c_lf`` adds up to ``total_l``.
    Each valid token is one row, and the corpus is parsed in a single pass.
    """
    return _sum_cells(valid_tokens_with_heads(corpus, compat), F.col("h_valid"), feature_tag)


def _sum_cells(tokens: DataFrame, is_arc: Column, feature_tag: str, *keys: str) -> DataFrame:
    label = "d_tag" if feature_label(feature_tag) == "dep_tag" else "d_dep"
    return tokens.select(
        F.when(is_arc, F.col("h_word")).alias("head_word"), F.when(is_arc, F.col("d_word")).alias("dep_word"),
        F.when(is_arc, F.col(label)).alias("label"), *keys,
        "count", F.when(is_arc & F.col("first_arc"), F.col("count")).otherwise(F.lit(0.0)).alias("first"),
    ).groupBy("head_word", "dep_word", "label", *keys).agg(F.sum("count").alias("c_lf"), F.sum("first").alias("c_first"))


REJECT_COLUMNS = ["line_id", "pos", "reason", "raw"]


def ingest_cells(lines: DataFrame, feature_tag: str = "pos", compat: bool = False) -> DataFrame:
    """Surface cells and rejects of raw corpus lines from one scan and one aggregation.

    ``lines`` has ``line_id, line``.  The result has the columns of :func:`surface_cells`
    (``head_word, dep_word, label, c_lf, c_first``) plus ``line_id, pos, reason, raw``, which are
    set only on reject rows (as in :func:`distsim.operators.tokens.corpus_rejects`).  Each reject
    is its own group of the aggregation (its line id and piece number are unique), so it passes
    through unchanged while arcs and tokens are summed; the corpus is read and parsed once for
    both the counts and the quarantine.  Tokens are numbered before malformed pieces are dropped;
    with ``compat`` they are numbered among the well-formed pieces only (head indexes as written),
    while rejects keep their piece numbers.
    """
    classified = classify_corpus_lines(lines.select("line_id", "line"))
    kept = F.col("status") == KEPT
    # Kept lines explode into their pieces, a rejected line into itself, a blank line into nothing.
    pieces = (
        F.when(kept, split_pieces(F.col("ngram")))
        .when(F.col("status").isin(TOO_FEW_FIELDS, BAD_COUNT), F.array(F.col("line")))
        .otherwise(F.array().cast("array<string>"))
    )
    per_line = classified.select("line_id", "status", "count", pieces.alias("pieces"))
    per_line = per_line.withColumn("parts", F.transform("pieces", piece_parts))  # each piece is split once
    per_line = per_line.withColumn("heads", F.when(kept, F.transform("parts", parts_head)))
    t_parts, t_heads = "parts", "heads"
    if compat:
        # Token numbers count well-formed pieces only; heads index that shorter list.
        t_parts, t_heads = "t_parts", "t_heads"
        per_line = per_line.withColumn(t_parts, F.filter("parts", lambda p: parts_head(p).isNotNull())).withColumn(
            t_heads, F.filter("heads", lambda h: h.isNotNull())
        )
    # A plain explode makes the optimizer filter on the size of the array, which parses every line once more.
    rows = per_line.select(
        *(c for c in per_line.columns if c != "pieces"), F.posexplode_outer("pieces").alias("idx", "piece")
    ).filter(F.col("idx").isNotNull()).withColumn("d_head", F.get("heads", F.col("idx")))
    t_pos = F.size(F.filter(F.slice("heads", 1, F.col("idx") + 1), lambda h: h.isNotNull())) if compat else F.col("idx") + 1
    tokens = with_token_fields(rows.withColumn("t_pos", t_pos), t_parts, t_heads, "t_pos")
    rejected = F.col("d_head").isNull()
    reason = F.when(~kept, F.col("status")).when(F.size(F.get("parts", F.col("idx"))) < 4, F.lit(BAD_TOKEN)).otherwise(F.lit(BAD_HEAD))
    records = tokens.select(
        "h_word", "d_word", "d_tag", "d_dep", "h_valid", "first_arc",
        F.when(~rejected, F.col("count")).alias("count"),
        F.when(rejected, F.col("line_id")).alias("line_id"),
        F.when(rejected, F.when(kept, F.col("idx") + 1).otherwise(0)).alias("pos"),
        F.when(rejected, reason).alias("reason"),
        F.when(rejected, F.col("piece")).alias("raw"),
    )
    return _sum_cells(records, F.col("h_valid") & F.col("reason").isNull(), feature_tag, *REJECT_COLUMNS)


def ingest_rejects(ingest: DataFrame) -> DataFrame:
    """``line_id, pos, reason, raw``: the reject rows of :func:`ingest_cells`."""
    return ingest.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def ingest_surface(ingest: DataFrame) -> DataFrame:
    """The :func:`surface_cells` rows of :func:`ingest_cells`."""
    return ingest.filter(F.col("reason").isNull()).select("head_word", "dep_word", "label", "c_lf", "c_first")


def stemmed_cells(surface: DataFrame, save: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """``lexeme, feature, count_lf, first`` from :func:`surface_cells` (the row without words dropped).

    Both words of a cell are stemmed in place, so cells are only shuffled to be summed.  The result is
    stored with ``save``, since both marginals and the final table are made from it.
    """
    cells = surface.filter(F.col("head_word").isNotNull())
    stemmed = with_porter_stem(with_porter_stem(cells, "head_word", "lexeme"), "dep_word", "dep_stem")
    return save(
        stemmed.select(
            "lexeme",
            F.concat(F.col("dep_stem"), F.lit("-"), F.col("label")).alias("feature"),
            "c_lf", "c_first",
        )
        .groupBy("lexeme", "feature")
        .agg(F.sum("c_lf").alias("count_lf"), F.sum("c_first").alias("first"))
    )


def totals_from_surface(surface: DataFrame) -> tuple[float, float]:
    """``(total_l, total_f)`` read off a (saved) :func:`surface_cells` table."""
    row = surface.agg(
        F.sum("c_lf").alias("total_l"),
        F.sum(F.when(F.col("head_word").isNotNull(), F.col("c_lf"))).alias("total_f"),
    ).first()
    return float(row["total_l"] or 0.0), float(row["total_f"] or 0.0)


def counts_from_surface(surface: DataFrame, save: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """The contingency table of a corpus from its (saved) :func:`surface_cells` table; ``save`` stores the stemmed cells."""
    total_l, total_f = totals_from_surface(surface)
    cells = stemmed_cells(surface, save)
    count_l = cells.groupBy("lexeme").agg(F.sum("first").alias("count_l"))
    count_f = cells.groupBy("feature").agg(F.sum("count_lf").alias("count_f"))
    return contingency_counts(cells.drop("first"), count_l, count_f, total_l, total_f)


def corpus_counts(corpus: DataFrame, feature_tag: str = "pos", compat: bool = False, checkpoint: bool = True) -> DataFrame:
    """Contingency counts of every observed (lexeme, feature) cell of ``corpus``.

    ``corpus`` is the output of :func:`distsim.sources.corpus.read_ngram_corpus`.  The summed
    surface cells are checkpointed (to ``spark.checkpoint.dir``) so the corpus is scanned once
    and the later stages restart from stored data if an executor is lost.
    """
    surface = surface_cells(corpus, feature_tag, compat)
    if checkpoint:
        surface = reliable_checkpoint(surface)
    return counts_from_surface(surface).select(*COUNT_COLUMNS)


def restrict_to_pair_vocabulary(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Counts rows whose lexeme is a (stemmed) ``word1`` or ``word2`` of ``pairs``.

    Applied after counting, so marginals and totals still describe the whole corpus.  The
    vocabulary is a semi-join side of at most two rows per pair.
    """
    vocab = pairs.select(F.col("word1").alias("lexeme")).union(pairs.select(F.col("word2").alias("lexeme"))).distinct()
    return counts.join(vocab, "lexeme", "left_semi").select(*counts.columns)
