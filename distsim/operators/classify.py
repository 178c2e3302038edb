"""Gaussian naive Bayes relatedness classifier and its evaluation, as DataFrame aggregations.

The model is a small table: one row per (class, attribute) with the count, mean and standard
deviation of the class's finite values, plus each class's log prior.  Scoring embeds it in one
expression, so rows are scored where they are, without a join or a shuffle.  For cross-validation the
moments of each fold are taken once and merged for every model, so no row is copied.

Model, for class ``k`` and numeric column ``j`` (NULL, NaN and infinite cells skipped)::

    prior(k)    = (n_k + 1) / (n + number of classes)
    step(j)     = (max_j - min_j) / (distinct_j - 1) over finite training values; 0.01 if one value
    sd(k, j)    = max(stddev_pop(k, j), step(j) / 6)
    score(x, k) = ln prior(k) + sum over finite x_j of (-ln sd(k, j) - (x_j - mean(k, j))^2 / (2 sd(k, j)^2))

A column is dropped for every class if some class has no finite value in it.  The predicted
class has the highest score; ties go to the smallest label.  With ``use_words=True`` the two
words are nominal attributes with add-one smoothing:
``ln((n(k, v) + 1) / (n_k + distinct training values))``.

Splits and folds are exact and reproducible for a seed, whatever the partitioning: rows are
ordered by a seeded 64-bit hash of their key, and ranks come from per-bucket row numbers plus
bucket offsets, so no step needs a single-task global window.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distsim.functions.numbers import INF
from distsim.session import reliable_checkpoint
from distsim.sources.features import FEATURE_COLUMNS

RANK_BUCKETS = 1024
WORD_ATTRS = ["word1", "word2"]


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def _hash_order(key_cols, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def hash_rank(df: DataFrame, key_cols, seed: int, partition_cols=()) -> DataFrame:
    """Add ``rank``: 1, 2, ... in seeded-hash order of ``key_cols``, within ``partition_cols``.

    Rows are spread over ``RANK_BUCKETS`` hash buckets; each bucket is ranked on its own and
    shifted by the sizes of the buckets before it, which come from a table of at most
    ``RANK_BUCKETS`` rows per partition value.
    """
    part = list(partition_cols)
    h = _hash_order(key_cols, seed)
    ordered = df.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(RANK_BUCKETS)))
    sizes = ordered.groupBy(*part, "__b").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*part).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, "__b", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(*part, "__b").orderBy("__h", *key_cols)
    ranked = ordered.join(offsets, [*part, "__b"]).withColumn(
        "rank", F.col("__offset") + F.row_number().over(within)
    )
    return ranked.drop("__h", "__b", "__offset")


def holdout_split(df: DataFrame, key_cols, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """``df`` plus ``is_train``: true for exactly ``round(fraction * n)`` rows (halves up).

    Not stratified.  Membership depends only on the seed and the keys.
    """
    ranked = hash_rank(df, key_cols, seed)
    n = df.count()
    n_train = int(fraction * n + 0.5)
    return ranked.withColumn("is_train", F.col("rank") <= F.lit(n_train)).drop("rank")


def assign_folds(train: DataFrame, key_cols, k: int = 10, seed: int = 42) -> DataFrame:
    """``train`` plus ``fold`` in 0..k-1, stratified: per class, fold sizes differ by at most 1."""
    ranked = hash_rank(train, key_cols, seed + 1, partition_cols=["label"])
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k).cast("int")).drop("rank")


def long_form(vectors: DataFrame, id_cols) -> DataFrame:
    """Finite numeric cells of ``vectors`` as rows ``id_cols..., attr, x``."""
    present = [c for c in FEATURE_COLUMNS if c in vectors.columns]
    cells = vectors.unpivot(list(id_cols), present, "attr", "x")
    return cells.filter(_finite(F.col("x")))


def _priors(classes: DataFrame, g) -> DataFrame:
    """Log priors from the class sizes ``g..., label, n_k``."""
    per_model = Window.partitionBy(*g)
    return classes.select(
        *g, "label", "n_k",
        F.count(F.lit(1)).over(per_model).alias("n_classes"),
        F.sum("n_k").over(per_model).alias("n"),
    ).select(
        *g, "label", "n_k", "n_classes",
        F.log((F.col("n_k") + 1) / (F.col("n") + F.col("n_classes"))).alias("log_prior"),
    )


def _numeric(stats: DataFrame, spread: DataFrame, priors: DataFrame, g) -> DataFrame:
    """The Gaussians of all attributes that every class has values of."""
    step = F.when(F.col("distinct") > 1, (F.col("hi") - F.col("lo")) / (F.col("distinct") - 1)).otherwise(F.lit(0.01))
    covered = stats.groupBy(*g, "attr").agg(F.count(F.lit(1)).alias("classes_with_values"))
    return (
        stats.join(spread.select(*g, "attr", step.alias("step")), [*g, "attr"])
        .join(covered, [*g, "attr"])
        .join(priors, [*g, "label"])
        .filter(F.col("classes_with_values") == F.col("n_classes"))
        .select(
            *g, "label", "attr", "n", "mean",
            F.greatest(F.col("sdev"), F.col("step") / 6).alias("sd"),
            "log_prior",
        )
    )


def naive_bayes_fit(train: DataFrame, group_cols=(), use_words: bool = False):
    """Fit one model per value of ``group_cols`` (one model if empty) on rows with ``label``.

    Returns ``(numeric, priors, nominal)``: ``numeric`` has ``group..., label, attr, n, mean,
    sd, log_prior``; ``priors`` has ``group..., label, n_k, log_prior``; ``nominal`` (only with
    ``use_words``, else None) has ``group..., label, attr, value, n, log_prob``.
    """
    g = list(group_cols)
    priors = _priors(train.groupBy(*g, "label").agg(F.count(F.lit(1)).alias("n_k")), g)
    cells = long_form(train, [*g, "label"])
    stats = cells.groupBy(*g, "label", "attr").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("sdev")
    )
    spread = cells.groupBy(*g, "attr").agg(
        F.max("x").alias("hi"), F.min("x").alias("lo"), F.count_distinct("x").alias("distinct")
    )
    numeric = _numeric(stats, spread, priors, g)
    nominal = None
    if use_words:
        nominal = reliable_checkpoint(_fit_nominal(train, g, priors))
    # A fitted model is small and read several times when scoring: store it once.
    return reliable_checkpoint(numeric), reliable_checkpoint(priors.select(*g, "label", "n_k", "log_prior")), nominal


def _with_class_list(df: DataFrame, priors: DataFrame, g) -> DataFrame:
    """Attach each model's ``(label, n_k)`` list to ``df``.

    The list has one entry per class.  For a single model it is read to the driver and added as
    a literal; for grouped models it is joined on the (few) model keys.
    """
    entry = F.struct(F.col("label"), F.col("n_k"))
    if g:
        lists = priors.groupBy(*g).agg(F.collect_list(entry).alias("classes"))
        return df.join(lists, g)
    rows = priors.select("label", "n_k").collect()
    lit = F.array(*[F.struct(F.lit(r["label"]).alias("label"), F.lit(r["n_k"]).alias("n_k")) for r in rows])
    return df.withColumn("classes", lit)


def _fit_nominal(train: DataFrame, g, priors: DataFrame) -> DataFrame:
    values = train.unpivot([*g, "label"], WORD_ATTRS, "attr", "value").filter(F.col("value").isNotNull())
    seen = values.groupBy(*g, "label", "attr", "value").agg(F.count(F.lit(1)).alias("n"))
    distinct = values.groupBy(*g, "attr").agg(F.count_distinct("value").alias("n_values"))
    grid = _with_class_list(values.select(*g, "attr", "value").distinct(), priors, g).select(
        *g, "attr", "value", F.inline("classes")
    )
    return (
        grid.join(seen, [*g, "label", "attr", "value"], "left")
        .join(distinct, [*g, "attr"])
        .select(
            *g, "label", "attr", "value",
            F.coalesce("n", F.lit(0)).alias("n"),
            F.log((F.coalesce("n", F.lit(0)) + 1) / (F.col("n_k") + F.col("n_values"))).alias("log_prob"),
            "n_k", "n_values",
        )
    )


def _embedded(model) -> Column:
    """All classes of all models as one literal array; it holds a few numbers per class and attribute."""
    numeric, priors, _ = model
    classes = {}
    for row in priors.collect():
        of_model = row.asDict().get("model")
        classes[of_model, row["label"]] = {"model": of_model, "label": row["label"], "log_prior": row["log_prior"], "terms": []}
    for row in numeric.collect():
        term = {"at": FEATURE_COLUMNS.index(row["attr"]), "mean": row["mean"], "sd": row["sd"]}
        classes[row.asDict().get("model"), row["label"]]["terms"].append(term)
    term_type = "array<struct<at:int,mean:double,sd:double>>"
    return F.from_json(
        F.lit(json.dumps(list(classes.values()))), f"array<struct<model:int,label:string,log_prior:double,terms:{term_type}>>"
    )


def _word_terms(nominal: DataFrame, vectors: DataFrame, keys, g) -> DataFrame:
    """``keys..., word_terms``: the log-likelihood of each row's words, by class."""
    words = vectors.unpivot([*keys, *g], WORD_ATTRS, "attr", "value").withColumnsRenamed({name: "model" for name in g})
    g = ["model"] if g else []
    known = nominal.select(*g, "label", "attr", "value", "log_prob")
    unseen = nominal.select(*g, "label", "attr", F.log(1 / (F.col("n_k") + F.col("n_values"))).alias("unseen")).distinct()
    terms = words.join(unseen, [*g, "attr"]).join(known, [*g, "label", "attr", "value"], "left")
    sums = terms.groupBy(*keys, "label").agg(F.sum(F.coalesce("log_prob", "unseen")).alias("t"))
    return sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("label", "t"))).alias("word_terms"))


def naive_bayes_predict(model, vectors: DataFrame, key_cols, group_col: str | None = None, keep=()) -> DataFrame:
    """``key_cols..., group_col, keep..., predicted, score`` for every row of ``vectors``.

    ``model`` is the triple returned by :func:`naive_bayes_fit`, or by :func:`fit_folds` with ``group_col``, which then
    holds each row's model number.  A row with no usable value falls back to the priors.
    Only the words' part of a model is joined; key columns must then not be named ``label``, ``attr`` or ``value``.
    """
    g = [group_col] if group_col else []
    keys = list(key_cols)
    columns = list(dict.fromkeys([*keys, *g, *keep]))
    cells = F.array(*(F.col(c) if c in vectors.columns else F.lit(None).cast("double") for c in FEATURE_COLUMNS))
    if model[2] is None:
        rows = vectors.select(*columns, cells.alias("__x"), F.lit(None).cast("map<string,double>").alias("word_terms"))
    else:
        by_word = _word_terms(model[2], vectors, keys, g)
        rows = vectors.select(*columns, cells.alias("__x")).join(by_word, keys, "left")

    def likelihood(total: Column, term: Column) -> Column:
        x = F.get(F.col("__x"), term["at"])
        apart = x - term["mean"]
        return total + F.when(_finite(x), -F.log(term["sd"]) - apart * apart / (2 * term["sd"] * term["sd"])).otherwise(F.lit(0.0))

    def scored(entry: Column) -> Column:
        words = F.coalesce(F.col("word_terms")[entry["label"]], F.lit(0.0))
        score = F.aggregate(entry["terms"], entry["log_prior"], likelihood) + words
        return F.struct((-score).alias("cost"), entry["label"].alias("label"))

    classes = _embedded(model)
    if group_col:
        classes = F.filter(classes, lambda entry: entry["model"] == F.col(group_col))
    best = rows.select(*columns, F.array_min(F.transform(classes, scored)).alias("best"))
    return best.select(*columns, F.col("best.label").alias("predicted"), (-F.col("best.cost")).alias("score"))


def fit_folds(folded: DataFrame, k: int, use_words: bool = False):
    """One model per fold, each fitted on all other folds; the triple of :func:`naive_bayes_fit` by ``model``.

    Every fold's class sizes and moments are taken once.  Only these, a few rows per fold, are copied to the models they
    belong to.  A value counts as distinct for a model unless all its rows are in the model's own fold.
    """
    others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(k - 1)), F.col("fold"))).alias("model")
    sizes = reliable_checkpoint(folded.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n_k")))
    priors = _priors(sizes.select("label", "n_k", others).groupBy("model", "label").agg(F.sum("n_k").alias("n_k")), ["model"])

    cells = long_form(folded, ["fold", "label"])
    moments = reliable_checkpoint(cells.groupBy("fold", "label", "attr").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("variance"), F.max("x").alias("hi"), F.min("x").alias("lo")
    ))
    of_model = Window.partitionBy("model", "label", "attr")
    merged = moments.select("*", others).withColumn(
        "centre", F.sum(F.col("n") * F.col("mean")).over(of_model) / F.sum("n").over(of_model)
    )
    square = F.col("n") * (F.col("variance") + (F.col("mean") - F.col("centre")) * (F.col("mean") - F.col("centre")))
    stats = merged.groupBy("model", "label", "attr").agg(
        F.max("centre").alias("mean"), F.sqrt(F.sum(square) / F.sum("n")).alias("sdev"), F.sum("n").alias("n")
    )
    ends = merged.groupBy("model", "attr").agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))
    spread = ends.join(_distinct_elsewhere(cells, "x", k), ["model", "attr"])
    nominal = _fold_words(folded, priors, k) if use_words else None
    numeric = _numeric(stats, spread, priors, ["model"])
    return reliable_checkpoint(numeric), reliable_checkpoint(priors.select("model", "label", "n_k", "log_prior")), nominal


def _distinct_elsewhere(values: DataFrame, value: str, k: int) -> DataFrame:
    """``model, attr, distinct``: how many distinct values each attribute has outside the model's own fold."""
    only = F.when(F.min("fold") == F.max("fold"), F.min("fold")).alias("only")
    places = values.groupBy("attr", value).agg(only).groupBy("attr", "only").agg(F.count(F.lit(1)).alias("n"))
    models = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("model")
    outside = F.when(F.col("only") == F.col("model"), 0).otherwise(F.col("n"))
    return places.select("*", models).groupBy("model", "attr").agg(F.sum(outside).alias("distinct"))


def _fold_words(folded: DataFrame, priors: DataFrame, k: int) -> DataFrame:
    """Word probabilities of every fold's model, for the words in that fold: all their uses less those in the fold."""
    values = folded.unpivot(["fold", "label"], WORD_ATTRS, "attr", "value").filter(F.col("value").isNotNull())
    own = reliable_checkpoint(values.groupBy("fold", "label", "attr", "value").agg(F.count(F.lit(1)).alias("own")))
    total = own.groupBy("label", "attr", "value").agg(F.sum("own").alias("total"))
    distinct = _distinct_elsewhere(own, "value", k).withColumnRenamed("distinct", "n_values")
    own = own.withColumnRenamed("fold", "model")
    grid = _with_class_list(own.select("model", "attr", "value").distinct(), priors, ["model"]).select(
        "model", "attr", "value", F.inline("classes")
    )
    n = F.coalesce("total", F.lit(0)) - F.coalesce("own", F.lit(0))
    return reliable_checkpoint(
        grid.join(own, ["model", "label", "attr", "value"], "left")
        .join(total, ["label", "attr", "value"], "left")
        .join(distinct, ["model", "attr"])
        .select("model", "label", "attr", "value", n.alias("n"), F.log((n + 1) / (F.col("n_k") + F.col("n_values"))).alias("log_prob"), "n_k", "n_values")
    )


def cross_validate(train: DataFrame, key_cols, k: int = 10, seed: int = 42, use_words: bool = False) -> DataFrame:
    """Stratified k-fold CV on ``train``: ``key_cols..., fold, label, predicted``, one row each.

    Each row is scored by the model of its own fold, which :func:`fit_folds` fitted on the others.
    """
    folded = reliable_checkpoint(assign_folds(train, key_cols, k, seed))
    return naive_bayes_predict(fit_folds(folded, k, use_words), folded, key_cols, "fold", ["label"]).drop("score")


def confusion_matrix(predictions: DataFrame, labels: DataFrame, phases=("cv", "holdout")) -> DataFrame:
    """``phase, actual, predicted, n`` over every pair of labels, empty cells with ``n = 0``.

    ``predictions`` has ``phase, label, predicted``; ``labels`` lists the class labels (one
    column ``label``).  The grid comes from exploding one sorted array of the distinct labels,
    so its size is the number of classes squared per phase.
    """
    grid = (
        labels.agg(F.sort_array(F.collect_set("label")).alias("labels"))
        .select(F.explode(F.array(*[F.lit(p) for p in phases])).alias("phase"), "labels")
        .select("phase", F.explode("labels").alias("actual"), "labels")
        .select("phase", "actual", F.explode("labels").alias("predicted"))
    )
    counts = predictions.groupBy("phase", F.col("label").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["phase", "actual", "predicted"], "left").select(
        "phase", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def _null_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def classification_report(confusion: DataFrame, positive_label: str = "true") -> DataFrame:
    """``phase, tp, fp, fn, tn, precision, recall, f1`` for the class ``positive_label``.

    Each ratio is NULL when its denominator is 0.
    """
    pos = F.lit(positive_label)
    a, p, n = F.col("actual"), F.col("predicted"), F.col("n")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    counts = confusion.groupBy("phase").agg(
        total((a == pos) & (p == pos)).alias("tp"),
        total((a != pos) & (p == pos)).alias("fp"),
        total((a == pos) & (p != pos)).alias("fn"),
        total((a != pos) & (p != pos)).alias("tn"),
    )
    precision = _null_div(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = _null_div(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = counts.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = _null_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select("phase", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def evaluate(vectors: DataFrame, key_cols, positive_label: str = "true", fraction: float = 0.8, seed: int = 42,
             k: int = 10, use_words: bool = False):
    """Holdout split, CV on the training part, refit on it and test on the holdout.

    Returns ``(predictions, confusion, report)`` where ``predictions`` has ``phase, row_key, label,
    predicted`` (``row_key`` is a struct of ``key_cols``).  ``vectors`` needs ``key_cols``,
    ``label`` and the feature columns; the key may include ``label`` itself.
    """
    keyed = vectors.withColumn("row_key", F.struct(*[F.col(c) for c in key_cols]))
    key = ["row_key"]
    split = reliable_checkpoint(holdout_split(keyed, key, fraction, seed))
    train = split.filter(F.col("is_train")).drop("is_train")
    test = split.filter(~F.col("is_train")).drop("is_train")
    cv = cross_validate(train, key, k, seed, use_words).select(F.lit("cv").alias("phase"), "row_key", "label", "predicted")
    model = naive_bayes_fit(train, (), use_words)
    held = naive_bayes_predict(model, test, key, keep=["label"])
    held = held.select(F.lit("holdout").alias("phase"), "row_key", "label", "predicted")
    predictions = cv.unionByName(held)
    confusion = confusion_matrix(predictions, vectors.select("label"), ("cv", "holdout"))
    return predictions, confusion, classification_report(confusion, positive_label)
