"""Dependency tokens, rejected input and head-to-dependent arcs.

A kept corpus line is split once into its white-space pieces.  ``posexplode`` then gives one row
per piece, parsed with ordinary (code-generated) column expressions.  A dependent's ``head`` is
the 1-based position of its head token inside the same line, so the head piece is fetched from
the line's own piece array by position: forming arcs needs neither a join nor a shuffle, and
every step here is a narrow, per-line transformation.

Token numbering: by default a token's ``pos`` is its piece number before malformed pieces are
dropped.  With ``compat=True`` only the kept tokens are numbered, while ``head`` values stay as
written, so heads may point at another word or at the token itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distsim.functions.numbers import parse_int
from distsim.functions.porter import with_porter_stem
from distsim.sources.corpus import BLANK, KEPT, classify_corpus_lines

BAD_TOKEN, BAD_HEAD = "bad_token", "bad_head"

# Which token field labels a feature: the part-of-speech tag (lower-cased) or the dependency relation.
FEATURE_TAGS = ("pos", "dep")


def piece_parts(piece: Column) -> Column:
    """The parts between slashes; empty parts at the end don't count."""
    return F.when(piece.endswith("/"), F.split(F.rtrim(piece, F.lit("/")), "/")).otherwise(F.split(piece, "/"))


def parts_head(parts: Column) -> Column:
    """The head index of a split ``word/TAG/dep/head`` piece, or NULL if the piece is malformed."""
    return F.when(F.size(parts) >= 4, parse_int(F.get(parts, 3)))


def with_piece_fields(df: DataFrame, parts: Column, prefix: str = "") -> DataFrame:
    """Add the fields of a ``word/TAG/dep/head`` piece, given by its :func:`piece_parts`, to ``df``.

    Adds ``word`` and ``tag`` (lower-cased), ``dep`` (as written), ``head`` (NULL when the piece
    is malformed), ``valid`` and ``reason`` (``bad_token``: under 4 parts; ``bad_head``: part 3
    not an integer), each name prefixed by ``prefix``.  ``parts`` are read once, and the head
    parsed once, in projections of their own, so the fields that read them do not repeat the
    parsing.  The fields are produced together by one ``inline`` of a one-element array, so later
    filters read them instead of parsing the piece anew for every condition.
    """
    kept = df.columns
    parts_col, head_col = f"__{prefix}parts", f"__{prefix}head"
    df = df.withColumn(parts_col, parts)
    parts = F.col(parts_col)
    df = df.withColumn(head_col, parts_head(parts))
    head = F.col(head_col)
    return df.select(*kept, F.inline(F.array(F.struct(
        F.lower(F.get(parts, 0)).alias(prefix + "word"),
        F.lower(F.get(parts, 1)).alias(prefix + "tag"),
        F.get(parts, 2).alias(prefix + "dep"),
        head.alias(prefix + "head"),
        head.isNotNull().alias(prefix + "valid"),
        F.when(F.size(parts) < 4, F.lit(BAD_TOKEN)).when(head.isNull(), F.lit(BAD_HEAD)).alias(prefix + "reason"),
    ))))


def split_pieces(ngram: Column) -> Column:
    """White-space pieces of ``ngram``, empty pieces removed."""
    # Other white space than blanks is rare, and a single character is split at much faster than a pattern.
    pieces = F.when(ngram.rlike(r"[\t\n\x0B\f\r]"), F.split(ngram, r"\s+")).otherwise(F.split(ngram, " "))
    return F.array_remove(pieces, "")


def line_pieces(corpus: DataFrame, compat: bool = False) -> DataFrame:
    """Per kept line: ``line_id, count, pieces, parts, heads``.

    ``pieces[k - 1]`` is the piece numbered ``k``: every piece by default, only well-formed ones
    with ``compat``.  ``parts`` holds the :func:`piece_parts` of each, and ``heads`` each valid piece's
    head index (NULL for malformed pieces).
    """
    # Never null, so that filters on what is looked up in the arrays don't have to parse the line to test that.
    pieces = F.coalesce(split_pieces(F.col("ngram")), F.array().cast("array<string>"))
    if compat:
        pieces = F.filter(pieces, lambda p: parts_head(piece_parts(p)).isNotNull())
    lines = corpus.select("line_id", "count", pieces.alias("pieces")).withColumn("parts", F.transform("pieces", piece_parts))
    return lines.withColumn("heads", F.transform("parts", parts_head))


def _exploded(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.select(*keep, F.posexplode("pieces").alias("idx", "piece")).withColumn("pos", F.col("idx") + 1)


def parse_dependency_tokens(corpus: DataFrame, compat: bool = False) -> DataFrame:
    """One row per kept token: ``line_id, pos, word, tag, dep, head, count``.

    ``corpus`` is the output of :func:`distsim.sources.corpus.read_ngram_corpus`.  A piece is
    kept when it has at least four ``/``-separated parts and part 3 is an integer.
    """
    rows = _exploded(line_pieces(corpus, compat), "line_id", "count")
    return (
        with_piece_fields(rows.select("line_id", "pos", "count", "piece"), piece_parts(F.col("piece")))
        .filter(F.col("valid"))
        .select("line_id", "pos", "word", "tag", "dep", "head", "count")
    )


def corpus_rejects(lines: DataFrame) -> DataFrame:
    """Every corpus line or token that ingestion drops: ``line_id, pos, reason, raw``.

    Whole lines (``too_few_fields``, ``bad_count``) have ``pos`` 0 and the full line as ``raw``;
    tokens of kept lines (``bad_token``, ``bad_head``) have their piece number and the piece.
    Blank lines are not rejects.  Extra input columns (such as ``shard``) pass through.
    """
    classified = classify_corpus_lines(lines)
    extra = [c for c in lines.columns if c not in ("line_id", "line")]
    kept = F.col("status") == KEPT
    # A kept line gives its pieces, a rejected one itself and a blank one nothing, so each line is parsed once.
    pieces = F.when(kept, split_pieces(F.col("ngram"))).when(F.col("status") != BLANK, F.array("line"))
    rows = classified.select("line_id", *extra, "status", F.posexplode(pieces).alias("idx", "piece"))
    return (
        with_piece_fields(rows, piece_parts(F.col("piece")), "token_")
        .select(
            "line_id", *extra,
            F.when(kept, F.col("idx") + 1).otherwise(0).alias("pos"),
            F.when(kept, F.col("token_reason")).otherwise(F.col("status")).alias("reason"),
            F.col("piece").alias("raw"),
        )
        .filter(F.col("reason").isNotNull())
    )


def head_index(head: Column) -> Column:
    """Array index of a token's head; null for heads of 0 or less, however small."""
    return F.when(head > 0, head - 1)


def with_token_fields(rows: DataFrame, parts: str = "parts", heads: str = "heads", pos: str = "pos") -> DataFrame:
    """Add the fields of each row's token (``d_*``), those of its head token (``h_*``) and ``first_arc``.

    ``rows`` has the token's number in its line (``pos``), its head index (``d_head``), and the line's split
    tokens and their head indexes in ``parts`` and ``heads``, as :func:`line_pieces` makes them.  Every field
    is looked up in these arrays, so no token is parsed again.
    """
    at = head_index(F.col("d_head"))
    own, head = F.get(parts, F.col(pos) - 1), F.get(parts, at)
    return rows.select(
        "*",
        F.lower(F.get(own, 0)).alias("d_word"), F.lower(F.get(own, 1)).alias("d_tag"), F.get(own, 2).alias("d_dep"),
        F.lower(F.get(head, 0)).alias("h_word"), F.get(heads, at).isNotNull().alias("h_valid"),
        (F.array_position(heads, F.col("d_head")) == F.col(pos)).alias("first_arc"),
    )


def valid_tokens_with_heads(corpus: DataFrame, compat: bool = False) -> DataFrame:
    """One row per valid token, with its own fields (``d_*``) and its head token's (``h_*``).

    ``h_valid`` is true when the token's head points at a valid token of the same line; such a
    row is an arc.  Also carries ``line_id, count, pos`` and ``first_arc``.
    """
    # A plain explode makes the optimizer filter on the size of the array, which parses every line once more.
    rows = line_pieces(corpus, compat).select("line_id", "count", "parts", "heads", F.posexplode_outer("heads").alias("idx", "d_head"))
    return with_token_fields(rows.filter(F.col("d_head").isNotNull()).withColumn("pos", F.col("idx") + 1)).drop("idx", "parts", "heads")


def surface_arcs(corpus: DataFrame, compat: bool = False) -> DataFrame:
    """One row per arc on surface (lower-cased, unstemmed) words.

    Columns: ``line_id, head_pos, dep_pos, head_word, dep_word, dep_tag, dep_rel, count,
    first_arc``.  An arc joins head token ``h`` and dependent ``d`` when ``d.head == h.pos`` and
    both are valid tokens; ``first_arc`` marks, per head token, the arc whose dependent comes first.
    """
    return valid_tokens_with_heads(corpus, compat).filter(F.col("h_valid")).select(
        "line_id",
        F.col("d_head").alias("head_pos"),
        F.col("pos").alias("dep_pos"),
        F.col("h_word").alias("head_word"),
        F.col("d_word").alias("dep_word"),
        F.col("d_tag").alias("dep_tag"),
        F.col("d_dep").alias("dep_rel"),
        "count",
        "first_arc",
    )


def feature_label(feature_tag: str) -> str:
    """The surface-arc column that labels features for ``feature_tag`` ('pos' or 'dep')."""
    if feature_tag not in FEATURE_TAGS:
        raise ValueError(f"feature_tag must be one of {FEATURE_TAGS}, got {feature_tag!r}")
    return "dep_tag" if feature_tag == "pos" else "dep_rel"


def dependency_arcs(corpus: DataFrame, feature_tag: str = "pos", compat: bool = False) -> DataFrame:
    """One row per arc: ``line_id, head_pos, dep_pos, lexeme, feature, count, first_arc``.

    ``lexeme`` is the Porter stem of the head word; ``feature`` is the dependent's stem, a dash
    and its part-of-speech tag (``feature_tag="pos"``) or dependency relation (``"dep"``).
    """
    label = feature_label(feature_tag)
    arcs = surface_arcs(corpus, compat)
    arcs = with_porter_stem(arcs, "head_word", "lexeme")
    arcs = with_porter_stem(arcs, "dep_word", "dep_stem")
    return arcs.select(
        "line_id", "head_pos", "dep_pos", "lexeme",
        F.concat(F.col("dep_stem"), F.lit("-"), F.col(label)).alias("feature"),
        "count", "first_arc",
    )
