"""Reports for inspecting the input and the intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distsim.operators.association import frequency_weight, pmi_weight
from distsim.operators.similarity import PAIR, shared_features
from distsim.operators.tokens import corpus_rejects, head_index, parts_head, piece_parts, split_pieces
from distsim.sources.corpus import BAD_COUNT, BLANK, KEPT, TOO_FEW_FIELDS, classify_corpus_lines


def corpus_reject_summary(lines: DataFrame) -> DataFrame:
    """``shard, reason, n, lines``: rejects per shard and reason, and how many lines they hit.

    ``lines`` must carry ``line_id, shard, line``.  Only (shard, reason) pairs that occur appear.
    """
    rejects = corpus_rejects(lines.select("line_id", "shard", "line"))
    return rejects.groupBy("shard", "reason").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("line_id").alias("lines")
    )


def shard_ingest_report(lines: DataFrame) -> DataFrame:
    """Per-shard ingest audit from one scan of ``lines`` (``line_id, shard, arrived_at, line``).

    Columns: ``shard, lines, blank, kept, rejected_lines, bad_tokens, tokens, arcs, total_l,
    total_f, first_arrival, last_arrival``; ``total_l`` and ``total_f`` are the shard's shares of
    the corpus totals.  Per-line figures come from the line's own piece array (NULL for lines
    that are not kept); one grouped aggregation with partial sums rolls them up per shard.
    """
    classified = classify_corpus_lines(lines.select("line_id", "shard", "arrived_at", "line"))
    with_pieces = classified.select(
        "shard", "arrived_at", "status", "count", split_pieces(F.col("ngram")).alias("pieces")
    ).withColumn("heads", F.transform(F.transform("pieces", piece_parts), parts_head))
    heads = F.col("heads")
    kept = F.col("status") == KEPT
    n_tokens = F.when(kept, F.size(F.filter(heads, lambda h: h.isNotNull())))
    n_arcs = F.when(kept, F.size(F.filter(heads, lambda h: h.isNotNull() & F.get(heads, head_index(h)).isNotNull())))
    per_line = with_pieces.select(
        "shard", "arrived_at", "status",
        (F.when(kept, F.size("pieces")) - n_tokens).alias("bad_tokens"),
        n_tokens.alias("tokens"),
        n_arcs.alias("arcs"),
        (F.col("count") * n_tokens).alias("share_l"),
        (F.col("count") * n_arcs).alias("share_f"),
    )
    status = F.col("status")
    return (
        per_line.groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(status == BLANK).alias("blank"),
            F.count_if(status == KEPT).alias("kept"),
            F.count_if(status.isin(TOO_FEW_FIELDS, BAD_COUNT)).alias("rejected_lines"),
            F.coalesce(F.sum("bad_tokens"), F.lit(0)).cast("long").alias("bad_tokens"),
            F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("tokens"),
            F.coalesce(F.sum("arcs"), F.lit(0)).cast("long").alias("arcs"),
            F.coalesce(F.sum("share_l"), F.lit(0.0)).alias("total_l"),
            F.coalesce(F.sum("share_f"), F.lit(0.0)).alias("total_f"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def pair_coverage_report(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """How much corpus evidence each pair's words have.

    ``counts`` are contingency counts (restricting them to the pair vocabulary first is enough).
    Columns: ``word1, word2, label, n_features1, n_features2, shared, count_l1, count_l2,
    same_stem``; a word that is no lexeme has 0 features and ``count_l`` 0.0.
    """
    per_lexeme = counts.groupBy("lexeme").agg(
        F.count(F.lit(1)).alias("n_features"), F.max("count_l").alias("count_l")
    )
    both = shared_features(counts, pairs).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("shared"))
    w1 = per_lexeme.select(F.col("lexeme").alias("word1"), F.col("n_features").alias("n_features1"), F.col("count_l").alias("count_l1"))
    w2 = per_lexeme.select(F.col("lexeme").alias("word2"), F.col("n_features").alias("n_features2"), F.col("count_l").alias("count_l2"))
    return (
        pairs.select(*PAIR)
        .join(w1, "word1", "left")
        .join(w2, "word2", "left")
        .join(both, PAIR, "left")
        .select(
            *PAIR,
            F.coalesce("n_features1", F.lit(0)).cast("long").alias("n_features1"),
            F.coalesce("n_features2", F.lit(0)).cast("long").alias("n_features2"),
            F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
            F.coalesce("count_l1", F.lit(0.0)).alias("count_l1"),
            F.coalesce("count_l2", F.lit(0.0)).alias("count_l2"),
            (F.col("word1") == F.col("word2")).alias("same_stem"),
        )
    )


def pair_label_conflicts(stemmed_lines: DataFrame) -> DataFrame:
    """Unordered stemmed word pairs labeled more than one way.

    ``stemmed_lines`` is :func:`distsim.operators.stems.stemmed_pair_lines`.  Columns:
    ``word_a, word_b`` (binary order), ``labels`` (sorted distinct labels), ``n_lines``.
    """
    a = F.least("word1", "word2").alias("word_a")
    b = F.greatest("word1", "word2").alias("word_b")
    return (
        stemmed_lines.select(a, b, "label")
        .groupBy("word_a", "word_b")
        .agg(F.sort_array(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("n_lines"))
        .filter(F.size("labels") > 1)
    )


def stem_collisions(vocabulary: DataFrame) -> DataFrame:
    """Stems shared by two or more distinct words: ``stem, n_words, words`` (sorted)."""
    return (
        vocabulary.groupBy("stem")
        .agg(F.count(F.lit(1)).alias("n_words"), F.sort_array(F.collect_list("word")).alias("words"))
        .filter(F.col("n_words") > 1)
    )


def pmi_order_key() -> Column:
    """A value that orders one lexeme's counted cells exactly as their PMI does.

    Within a lexeme ``count_l`` and ``total_l`` are fixed, so PMI grows with
    ``count_lf / count_f``; a cell whose ``e`` is 0 has PMI 0, which sits at the ratio
    ``count_l / total_l``.  Each key is one division of two counts, so cells whose PMI is
    mathematically equal get equal keys even when their logarithms differ in the last bit, and
    the tie-breaks then decide.
    """
    return (
        F.when(F.col("count_l") == 0, F.lit(0.0))
        .when(F.col("count_f") == 0, F.col("count_l") / F.col("total_l"))
        .otherwise(F.col("count_lf") / F.col("count_f"))
    )


def top_contexts_by_pmi(counts: DataFrame, k: int = 10) -> DataFrame:
    """Each lexeme's ``k`` features of highest PMI: ``lexeme, rank, feature, pmi, freq``.

    ``counts`` are contingency counts (those of the pair vocabulary, for the pair words).  Ties
    in PMI go to higher ``freq``, then to the smaller feature; PMI is compared through
    :func:`pmi_order_key`.  The rank filter lets Spark keep only the top rows per lexeme inside
    each task before the shuffle, so a lexeme with very many features does not move them all to
    one task.
    """
    scored = counts.select("lexeme", "feature", pmi_order_key().alias("strength"), pmi_weight(), frequency_weight())
    order = Window.partitionBy("lexeme").orderBy(F.desc("strength"), F.desc("freq"), F.asc("feature"))
    return (
        scored.select("lexeme", "feature", "pmi", "freq", F.row_number().over(order).alias("rank"))
        .filter(F.col("rank") <= k)
        .select("lexeme", "rank", "feature", "pmi", "freq")
    )
