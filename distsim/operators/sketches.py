"""Approximate and neighbourhood operators for exploring the weight matrix at scale.

* :func:`feature_sketches` and :func:`approx_distinct_features_per_lexeme`: HyperLogLog sketches per
  shard and lexeme, made once and merged at each reading, without counting any cell exactly.
* :func:`approx_weight_quantiles`: Greenwald-Khanna quantile sketches per weight.
* :func:`similar_lexeme_buckets`: MinHash signatures with banding (locality-sensitive hashing) to find
  lexemes with overlapping feature sets without comparing all pairs.
* :func:`frequent_word_neighbors`: exact PMI-cosine neighbours among the most frequent lexemes,
  from the features that they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distsim.operators.association import WEIGHTS
from distsim.session import reliable_checkpoint

SKETCH_BITS = 12  # 2^12 registers per sketch
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def feature_sketches(arcs: DataFrame) -> DataFrame:
    """``shard, lexeme, features``: a sketch of each lexeme's distinct features in each shard.

    ``arcs`` has ``shard, lexeme, feature`` rows, one or more per feature.  A sketch takes at most
    some 4 KB, however many arcs a lexeme has, and tasks merge theirs before the shuffle.
    """
    return arcs.groupBy("shard", "lexeme").agg(F.hll_sketch_agg("feature", F.lit(SKETCH_BITS)).alias("features"))


def approx_distinct_features_per_lexeme(saved: DataFrame) -> DataFrame:
    """``lexeme, n_features_est``: estimated number of distinct features over all shards.

    ``saved`` has the rows of :func:`feature_sketches`, of any number of shards; those that repeat
    change nothing.  The standard error is 1.6%.
    """
    merged = saved.groupBy("lexeme").agg(F.hll_union_agg("features").alias("features"))
    return merged.select("lexeme", F.hll_sketch_estimate("features").cast("double").alias("n_features_est"))


def approx_weight_quantiles(weights: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """``weight, q, value``: approximate quantiles of each weight over all cells.

    The rank error is at most ``1 / accuracy`` of the number of cells.
    """
    long = weights.unpivot(["lexeme", "feature"], WEIGHTS, "weight", "value")
    sketch = long.groupBy("weight").agg(F.percentile_approx("value", list(quantiles), accuracy).alias("values"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return sketch.select("weight", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))))


def minhash_signatures(cells: DataFrame, num_hashes: int = 32, seed: int = 7) -> DataFrame:
    """``lexeme, sig``: ``num_hashes`` minimum hash values of each lexeme's feature set.

    The minimum of each seeded 64-bit hash over a lexeme's features is a partial aggregate, so
    the signature of a lexeme with very many features is combined from per-task minima.
    """
    mins = [F.min(F.xxhash64(F.lit(seed + i), F.col("feature"))).alias(f"h{i}") for i in range(num_hashes)]
    agg = cells.groupBy("lexeme").agg(*mins)
    return agg.select("lexeme", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def similar_lexeme_buckets(cells: DataFrame, num_hashes: int = 32, band_rows: int = 4, seed: int = 7) -> DataFrame:
    """Buckets of lexemes with highly overlapping feature sets: ``lexeme, bucket, size``.

    Signatures are cut into bands of ``band_rows`` hashes; lexemes whose band is identical share a
    bucket.  All other members of a lexeme's buckets are its candidates.  There is one row per
    lexeme and bucket, so the output stays linear in the lexemes and still holds every candidate;
    a lexeme without candidates has no row.
    """
    sigs = minhash_signatures(cells, num_hashes, seed)
    entries = lambda band: [F.col("sig")[band * band_rows + row] for row in range(band_rows)]
    keys = F.array(*[F.xxhash64(F.lit(band), *entries(band)) for band in range(num_hashes // band_rows)])
    members = reliable_checkpoint(sigs.select("lexeme", F.explode(keys).alias("bucket")))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    return members.join(sizes, "bucket").select("lexeme", "bucket", "size")


def _non_finite(x: Column) -> Column:
    return x.isNotNull() & (F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def frequent_lexemes(counts: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` lexemes with the largest ``count_l`` (ties by lexeme): ``lexeme, count_l``."""
    per_lexeme = counts.groupBy("lexeme").agg(F.max("count_l").alias("count_l"))
    return per_lexeme.orderBy(F.desc("count_l"), F.asc("lexeme")).limit(n)


def frequent_word_neighbors(weights: DataFrame, counts: DataFrame, n: int = 200, k: int = 10) -> DataFrame:
    """For each of the ``n`` most frequent lexemes, its ``k`` most PMI-cosine-similar others.

    Columns ``lexeme, rank, neighbor, cosine``; ties by neighbour in binary order, and a pair
    sharing no feature has cosine 0.  The frequent lexemes are numbered ``0 .. n-1`` (a table of
    at most ``n`` rows, so broadcasting it is bounded by the parameter).  Each weight row of a frequent
    lexeme meets the other frequent lexemes that have its feature, at most ``n``; each task sums
    these products by pair of lexemes before the shuffle, so at most ``n * n`` sums leave it.
    """
    ranked = frequent_lexemes(counts, n).select(
        "lexeme", (F.row_number().over(Window.orderBy("lexeme")) - 1).cast("int").alias("idx")
    )
    size = ranked.count()
    if size == 0:
        return weights.sparkSession.createDataFrame([], "lexeme string, rank int, neighbor string, cosine double")
    vec = weights.join(F.broadcast(ranked), "lexeme").select("idx", "feature", F.col("pmi").alias("a"))
    sides = vec.groupBy("feature").agg(F.collect_list(F.struct(F.col("idx").alias("y"), F.col("a").alias("b"))).alias("others"))
    shared = vec.join(sides.filter(F.size("others") > 1), "feature").select(F.col("idx").alias("x"), "a", F.inline("others"))
    sums = shared.filter(F.col("x") != F.col("y")).groupBy("x", "y").agg(
        F.sum(F.col("a") * F.col("b")).alias("dot"),
        F.count_if(_non_finite(F.col("a"))).alias("x_shared_bad"), F.count_if(_non_finite(F.col("b"))).alias("y_shared_bad"),
    )
    pairs = ranked.select(F.col("idx").alias("x"), F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("y"))
    per_pair = pairs.filter(F.col("x") != F.col("y")).join(sums, ["x", "y"], "left").select(
        "x", "y", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("dot", "x_shared_bad", "y_shared_bad"))
    )
    norms = vec.groupBy("idx").agg(
        F.sqrt(F.sum(F.col("a") * F.col("a"))).alias("norm"), F.count_if(_non_finite(F.col("a"))).alias("bad")
    )
    nx = norms.select(F.col("idx").alias("x"), F.col("norm").alias("nx"), F.col("bad").alias("x_bad"))
    ny = norms.select(F.col("idx").alias("y"), F.col("norm").alias("ny"), F.col("bad").alias("y_bad"))
    den = F.col("nx") * F.col("ny")
    names_x = ranked.select(F.col("idx").alias("x"), F.col("lexeme"))
    names_y = ranked.select(F.col("idx").alias("y"), F.col("lexeme").alias("neighbor"))
    # Over the union of both feature sets an absent side is 0, and infinity times 0 is NaN: so is the
    # cosine if either lexeme has an infinite weight on a feature that the other lacks.
    cosine = (
        F.when(den == 0, F.lit(0.0))
        .when((F.col("x_bad") > F.col("x_shared_bad")) | (F.col("y_bad") > F.col("y_shared_bad")), F.lit(float("nan")))
        .otherwise(F.col("dot") / den)
    )
    scored = (
        per_pair.join(nx, "x").join(ny, "y")
        .join(F.broadcast(names_x), "x").join(F.broadcast(names_y), "y")
        # Adding 0.0 turns a negative zero (a sum of zero products) into 0.0.
        .select("lexeme", "neighbor", (cosine + F.lit(0.0)).alias("cosine"))
    )
    order = Window.partitionBy("lexeme").orderBy(F.desc("cosine"), F.asc("neighbor"))
    return (
        scored.select("lexeme", "neighbor", "cosine", F.row_number().over(order).alias("rank"))
        .filter(F.col("rank") <= k)
        .select("lexeme", "rank", "neighbor", "cosine")
    )
