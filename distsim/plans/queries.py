"""Ready-made queries over a folder of input tables.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables ``ngram_lines``,
``pair_lines`` and ``feature_lines`` from that folder and returns a DataFrame.  Queries that
save stages write below a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distsim.operators import association as assoc
from distsim.operators import audit, classify, counts, explain, shift, sketches, similarity, stems, tokens
from distsim.plans import incremental, jobs
from distsim.session import SavedStages, fresh_output_dir, reliable_checkpoint
from distsim.sources import features as feature_file
from distsim.sources import sinks
from distsim.sources.corpus import load_table
from distsim.sources.corpus import read_ngram_corpus as _read_corpus
from distsim.sources.pairs import read_labeled_pairs as _read_pairs
from distsim.streaming import corpus_stream

VECTOR_KEY = ["row_no"]
PAIR_KEY = ["word1", "word2", "label"]


def _lines(spark, d):
    return load_table(spark, d, "ngram_lines")


def _corpus(spark, d):
    return _read_corpus(_lines(spark, d))


def _raw_pairs(spark, d):
    return _read_pairs(load_table(spark, d, "pair_lines"))


def _pairs(spark, d):
    return stems.normalize_pairs(_raw_pairs(spark, d))


def _counts(spark, d, feature_tag="pos", compat=False):
    return counts.corpus_counts(_corpus(spark, d), feature_tag, compat)


def _vocab_counts(spark, d, feature_tag="pos", compat=False):
    return counts.restrict_to_pair_vocabulary(_counts(spark, d, feature_tag, compat), _pairs(spark, d))


def _weights(spark, d, feature_tag="pos", compat=False):
    return assoc.association_weights(_vocab_counts(spark, d, feature_tag, compat))


def _vectors(spark, d):
    return feature_file.read_vectors_csv(load_table(spark, d, "feature_lines"))


def _surface(spark, d):
    return reliable_checkpoint(counts.surface_cells(_corpus(spark, d)))


def _saved_weights(spark, d, compat=False):
    """The weights, saved, for operators that read them several times.  What they are made from is deleted."""
    stages = SavedStages(spark, "pair_weights")
    surface = stages.save("surface", counts.surface_cells(_corpus(spark, d), compat=compat))
    found = counts.counts_from_surface(surface, lambda cells: stages.save("cells", cells))
    weights = assoc.association_weights(counts.restrict_to_pair_vocabulary(found, _pairs(spark, d)))
    saved = stages.save("weights", weights)
    stages.keep_only("weights")
    return saved


# Sources and parsing ------------------------------------------------------------------------

def read_ngram_corpus(spark: SparkSession, d: str) -> DataFrame:
    return _corpus(spark, d)


def read_labeled_pairs(spark: SparkSession, d: str) -> DataFrame:
    return _raw_pairs(spark, d)


def parse_dependency_tokens(spark: SparkSession, d: str) -> DataFrame:
    return tokens.parse_dependency_tokens(_corpus(spark, d))


def parse_dependency_tokens_compat(spark: SparkSession, d: str) -> DataFrame:
    return tokens.parse_dependency_tokens(_corpus(spark, d), compat=True)


def corpus_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Rejected lines and tokens, written to a quarantine table and read back."""
    rejects = tokens.corpus_rejects(_lines(spark, d).select("line_id", "line"))
    return sinks.persist_stage(rejects, fresh_output_dir(spark, "corpus_rejects"))


def corpus_reject_summary(spark: SparkSession, d: str) -> DataFrame:
    return audit.corpus_reject_summary(_lines(spark, d))


def stem_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    return stems.stem_vocabulary(tokens.parse_dependency_tokens(_corpus(spark, d)), _raw_pairs(spark, d))


def normalize_pairs(spark: SparkSession, d: str) -> DataFrame:
    return _pairs(spark, d)


def read_vectors_csv(spark: SparkSession, d: str) -> DataFrame:
    return _vectors(spark, d)


def feature_file_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Malformed feature-file lines, written to a reject table and read back."""
    rejects = feature_file.feature_file_rejects(load_table(spark, d, "feature_lines"))
    return sinks.persist_stage(rejects, fresh_output_dir(spark, "feature_file_rejects"))


# Arcs and counts ----------------------------------------------------------------------------

def dependency_arcs(spark: SparkSession, d: str) -> DataFrame:
    return tokens.dependency_arcs(_corpus(spark, d))


def dependency_arcs_dep_tag(spark: SparkSession, d: str) -> DataFrame:
    return tokens.dependency_arcs(_corpus(spark, d), feature_tag="dep")


def count_lexeme_feature(spark: SparkSession, d: str) -> DataFrame:
    return counts.stemmed_cells(_surface(spark, d)).select("lexeme", "feature", "count_lf")


def count_lexeme(spark: SparkSession, d: str) -> DataFrame:
    cells = counts.stemmed_cells(_surface(spark, d))
    return cells.groupBy("lexeme").agg(F.sum("first").alias("count_l")).filter(F.col("count_l").isNotNull())


def count_feature(spark: SparkSession, d: str) -> DataFrame:
    cells = counts.stemmed_cells(_surface(spark, d))
    return cells.groupBy("feature").agg(F.sum("count_lf").alias("count_f"))


def corpus_totals(spark: SparkSession, d: str) -> DataFrame:
    """Both totals, summed line by line; no cell is shuffled."""
    sums = (F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c) for c in ("total_l", "total_f"))
    return audit.shard_ingest_report(_lines(spark, d)).agg(*sums)


def contingency_counts(spark: SparkSession, d: str) -> DataFrame:
    return _counts(spark, d)


def restrict_to_pair_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    return _vocab_counts(spark, d)


def persist_stage(spark: SparkSession, d: str) -> DataFrame:
    """The counts, stored in the order of their lexemes and read back."""
    return sinks.persist_stage(_counts(spark, d), fresh_output_dir(spark, "persist_stage"), sort_by=["lexeme", "feature"])


def incremental_counts_upsert(spark: SparkSession, d: str) -> DataFrame:
    return incremental.merge_shards_in_batches(spark, _lines(spark, d), fresh_output_dir(spark, "incremental_counts"))


# Association weights ------------------------------------------------------------------------

def assoc_frequency(spark: SparkSession, d: str) -> DataFrame:
    return assoc.assoc_frequency(_vocab_counts(spark, d))


def assoc_probability(spark: SparkSession, d: str) -> DataFrame:
    return assoc.assoc_probability(_vocab_counts(spark, d))


def assoc_pmi(spark: SparkSession, d: str) -> DataFrame:
    return assoc.assoc_pmi(_vocab_counts(spark, d))


def assoc_ttest(spark: SparkSession, d: str) -> DataFrame:
    return assoc.assoc_ttest(_vocab_counts(spark, d))


def association_weights_full(spark: SparkSession, d: str) -> DataFrame:
    return assoc.association_weights(_counts(spark, d))


def association_weights_dep_tag(spark: SparkSession, d: str) -> DataFrame:
    return _weights(spark, d, feature_tag="dep")


# Pair similarity ----------------------------------------------------------------------------

def pair_features(spark: SparkSession, d: str) -> DataFrame:
    return similarity.pair_features(_weights(spark, d), _pairs(spark, d))


def align_pair_features(spark: SparkSession, d: str) -> DataFrame:
    return similarity.align_pair_features(_saved_weights(spark, d), reliable_checkpoint(_pairs(spark, d)))


def _measure(spark, d, measure):
    return similarity.pair_measure(_saved_weights(spark, d), _pairs(spark, d), measure)


def pair_manhattan(spark: SparkSession, d: str) -> DataFrame:
    return _measure(spark, d, "manhattan")


def pair_euclidean(spark: SparkSession, d: str) -> DataFrame:
    return _measure(spark, d, "euclidean")


def pair_cosine(spark: SparkSession, d: str) -> DataFrame:
    return _measure(spark, d, "cosine")


def pair_jaccard(spark: SparkSession, d: str) -> DataFrame:
    return _measure(spark, d, "jaccard")


def pair_dice(spark: SparkSession, d: str) -> DataFrame:
    return _measure(spark, d, "dice")


def pair_jensen_shannon(spark: SparkSession, d: str) -> DataFrame:
    return _measure(spark, d, "jensen_shannon")


def pair_jaccard_compat(spark: SparkSession, d: str) -> DataFrame:
    return similarity.pair_jaccard_compat(_saved_weights(spark, d), _pairs(spark, d))


def similarity_vectors(spark: SparkSession, d: str) -> DataFrame:
    return similarity.similarity_vectors(_saved_weights(spark, d), _pairs(spark, d))


def similarity_vectors_compat(spark: SparkSession, d: str) -> DataFrame:
    return similarity.similarity_vectors(_saved_weights(spark, d, compat=True), _pairs(spark, d), compat=True)


def write_vectors_csv(spark: SparkSession, d: str) -> DataFrame:
    """The vectors written as CSV with header, read back."""
    path = fresh_output_dir(spark, "vectors_csv")
    sinks.write_vectors_csv(similarity_vectors(spark, d), path)
    return sinks.read_vectors_csv_file(spark, path)


def write_vectors_text(spark: SparkSession, d: str) -> DataFrame:
    """The vectors written as text lines, read back and split."""
    path = fresh_output_dir(spark, "vectors_text")
    sinks.write_vectors_text(similarity_vectors(spark, d), path)
    return sinks.read_vectors_text(spark, path)


# Whole jobs ---------------------------------------------------------------------------------

def corpus_counts_job(spark: SparkSession, d: str) -> DataFrame:
    return jobs.corpus_counts_job(_lines(spark, d), fresh_output_dir(spark, "corpus_counts_job"))


def association_weights_job(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_output_dir(spark, "association_weights_job")
    saved = jobs.corpus_counts_job(_lines(spark, d), out)
    return jobs.association_weights_job(saved, load_table(spark, d, "pair_lines"), out)


def _pair_vectors(spark, d, name, feature_tag="pos", compat=False):
    out = fresh_output_dir(spark, name)
    saved = jobs.corpus_counts_job(_lines(spark, d), out, feature_tag, compat)
    weights = jobs.association_weights_job(saved, load_table(spark, d, "pair_lines"), out)
    return jobs.pair_vectors_job(weights, load_table(spark, d, "pair_lines"), out, compat)


def pair_vectors_job(spark: SparkSession, d: str) -> DataFrame:
    return _pair_vectors(spark, d, "pair_vectors_job")


def pair_vectors_compat_job(spark: SparkSession, d: str) -> DataFrame:
    return _pair_vectors(spark, d, "pair_vectors_compat_job", compat=True)


def pair_vectors_dep_tag_job(spark: SparkSession, d: str) -> DataFrame:
    return _pair_vectors(spark, d, "pair_vectors_dep_tag_job", feature_tag="dep")


def restart_from_saved_counts(spark: SparkSession, d: str) -> DataFrame:
    """Run the pipeline once to its counts, then resume from them to the vectors."""
    out = fresh_output_dir(spark, "restart_from_saved_counts")
    jobs.corpus_counts_job(_lines(spark, d), out)
    return jobs.resumable_pipeline(spark, _lines(spark, d), load_table(spark, d, "pair_lines"), out)


def classifier_evaluation_job(spark: SparkSession, d: str) -> DataFrame:
    return jobs.classifier_evaluation_job(_vectors(spark, d), VECTOR_KEY, fresh_output_dir(spark, "classifier_evaluation"))


def classifier_evaluation_with_words(spark: SparkSession, d: str) -> DataFrame:
    return jobs.classifier_evaluation_job(
        _vectors(spark, d), VECTOR_KEY, fresh_output_dir(spark, "classifier_evaluation_words"), use_words=True
    )


def word_similarity_end_to_end(spark: SparkSession, d: str) -> DataFrame:
    return jobs.end_to_end(_lines(spark, d), load_table(spark, d, "pair_lines"), fresh_output_dir(spark, "end_to_end"))


def classify_new_pairs_job(spark: SparkSession, d: str) -> DataFrame:
    """Whether the words of each listed pair are related, by a model of the saved feature file."""
    return jobs.classify_new_pairs_job(
        _lines(spark, d), load_table(spark, d, "pair_lines"), _vectors(spark, d), fresh_output_dir(spark, "classify_new_pairs")
    )


def semantic_shift_job(spark: SparkSession, d: str) -> DataFrame:
    """How alike each lexeme's contexts are before 1950 and since, saved and read back."""
    return sinks.persist_stage(shift.semantic_shift(_lines(spark, d)), fresh_output_dir(spark, "semantic_shift"))


def lexeme_embeddings_job(spark: SparkSession, d: str) -> DataFrame:
    """Every lexeme's contexts condensed into 50 numbers, saved and read back."""
    return jobs.lexeme_embeddings_job(_lines(spark, d), fresh_output_dir(spark, "lexeme_embeddings"))


# Classifier pieces --------------------------------------------------------------------------

def holdout_split(spark: SparkSession, d: str) -> DataFrame:
    return classify.holdout_split(_vectors(spark, d), VECTOR_KEY).select("row_no", "is_train")


def naive_bayes_fit(spark: SparkSession, d: str) -> DataFrame:
    numeric, _, _ = classify.naive_bayes_fit(_vectors(spark, d))
    return numeric


def naive_bayes_fit_with_words(spark: SparkSession, d: str) -> DataFrame:
    _, _, nominal = classify.naive_bayes_fit(_vectors(spark, d), use_words=True)
    return nominal.select("label", "attr", "value", "n", "log_prob")


def naive_bayes_predict(spark: SparkSession, d: str) -> DataFrame:
    vectors = _vectors(spark, d)
    return classify.naive_bayes_predict(classify.naive_bayes_fit(vectors), vectors, VECTOR_KEY).select("row_no", "predicted")


def cross_validate(spark: SparkSession, d: str) -> DataFrame:
    split = classify.holdout_split(_vectors(spark, d), VECTOR_KEY)
    train = split.filter(F.col("is_train")).drop("is_train")
    return classify.cross_validate(train, VECTOR_KEY).select("row_no", "fold", "predicted")


def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    _, confusion, _ = classify.evaluate(_vectors(spark, d), VECTOR_KEY)
    return confusion


def classification_report(spark: SparkSession, d: str) -> DataFrame:
    """The report for the positive class, saved as Parquet and read back."""
    _, _, report = classify.evaluate(_vectors(spark, d), VECTOR_KEY)
    saved = sinks.persist_stage(report, fresh_output_dir(spark, "classification_report"))
    return saved


# Reports and sketches -----------------------------------------------------------------------

def top_contexts_by_pmi(spark: SparkSession, d: str) -> DataFrame:
    return audit.top_contexts_by_pmi(_vocab_counts(spark, d))


def pair_coverage_report(spark: SparkSession, d: str) -> DataFrame:
    return audit.pair_coverage_report(_pairs(spark, d), reliable_checkpoint(_vocab_counts(spark, d)))


def pair_label_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return audit.pair_label_conflicts(stems.stemmed_pair_lines(_raw_pairs(spark, d)))


def stem_collisions(spark: SparkSession, d: str) -> DataFrame:
    return audit.stem_collisions(stem_vocabulary(spark, d))


def shard_ingest_report(spark: SparkSession, d: str) -> DataFrame:
    return audit.shard_ingest_report(_lines(spark, d))


def lexeme_feature_profile(spark: SparkSession, d: str) -> DataFrame:
    """The weighted features of the most frequent lexeme, looked up in the stored counts."""
    return explain.lexeme_feature_profile(persist_stage(spark, d))


def explain_pair_similarity(spark: SparkSession, d: str) -> DataFrame:
    """The contexts that make the words of each labeled pair alike."""
    return explain.explain_pair_similarity(_saved_weights(spark, d), _pairs(spark, d))


def compare_similarity_measures(spark: SparkSession, d: str) -> DataFrame:
    """How well each similarity number alone separates related from unrelated pairs."""
    return explain.compare_similarity_measures(_vectors(spark, d))


def approx_distinct_features_per_lexeme(spark: SparkSession, d: str) -> DataFrame:
    """Estimates from one stored set of sketches per shard."""
    # Arcs keep the id of their line; here the shard takes its place.
    lines = _lines(spark, d).select(F.col("shard").alias("line_id"), "line")
    arcs = tokens.dependency_arcs(_read_corpus(lines)).withColumnRenamed("line_id", "shard")
    saved = sinks.persist_stage(sketches.feature_sketches(arcs), fresh_output_dir(spark, "feature_sketches"))
    return sketches.approx_distinct_features_per_lexeme(saved)


def approx_weight_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_weight_quantiles(association_weights_full(spark, d))


def approx_similar_lexemes(spark: SparkSession, d: str) -> DataFrame:
    return sketches.similar_lexeme_buckets(counts.stemmed_cells(_surface(spark, d)))


def frequent_word_neighbors(spark: SparkSession, d: str) -> DataFrame:
    full = _counts(spark, d)
    return sketches.frequent_word_neighbors(assoc.association_weights(full), full)


# Streaming ----------------------------------------------------------------------------------

def streaming_corpus_counts(spark: SparkSession, d: str) -> DataFrame:
    """Counts kept current by a stream over the corpus lines, after the stream has caught up."""
    out = fresh_output_dir(spark, "streaming_corpus_counts")
    return corpus_stream.run_counts_stream(spark, corpus_stream.stream_table_in_arrival_order(spark, _lines(spark, d), out), out)


def streaming_rejects_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Rejected lines and tokens quarantined by a stream over the corpus lines."""
    out = fresh_output_dir(spark, "streaming_rejects_quarantine")
    return corpus_stream.run_quarantine_stream(spark, corpus_stream.stream_table_in_arrival_order(spark, _lines(spark, d), out), out)
