"""The word-similarity pipeline as four jobs that hand stored stages to each other.

1. :func:`corpus_counts_job`: corpus lines -> contingency counts (rejects quarantined).
2. :func:`association_weights_job`: saved counts + labeled pairs -> association weights.
3. :func:`pair_vectors_job`: weights + pairs -> 24-number vectors, as CSV and as text.
4. :func:`classifier_evaluation_job`: vectors -> precision, recall and F1 for CV and holdout.

Each job writes its output under a folder it is given and returns the stored copy, so the next
job starts from storage.  :func:`resumable_pipeline` reuses every stage whose output was written
completely and recomputes only the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distsim.operators.association import association_weights
from distsim.operators.classify import evaluate, naive_bayes_fit, naive_bayes_predict
from distsim.operators.counts import (
    COUNT_COLUMNS,
    counts_from_surface,
    ingest_cells,
    ingest_rejects,
    ingest_surface,
    restrict_to_pair_vocabulary,
)
from distsim.operators.embeddings import lexeme_embeddings
from distsim.operators.similarity import similarity_vectors
from distsim.operators.stems import normalize_pairs
from distsim.sources.corpus import read_corpus_text
from distsim.sources.pairs import read_labeled_pairs, read_pairs_text
from distsim.session import SavedStages, reliable_checkpoint
from distsim.sources.sinks import persist_stage, save_table, stage_complete, write_vectors_csv, write_vectors_text


@dataclass(frozen=True)
class StagePaths:
    """Where one run keeps its stages, below a root folder."""

    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def saved_pairs(pair_lines: DataFrame) -> DataFrame:
    """The normalized labeled pairs, stemmed once and saved to reliable storage.

    Jobs read the pair table several times (vocabulary filter, pair sides, the final left join);
    saving it keeps the stemming from being repeated and cuts the lineage back to the pair file.
    """
    return reliable_checkpoint(normalize_pairs(read_labeled_pairs(pair_lines)))


def corpus_counts_job(lines: DataFrame, out_dir: str, feature_tag: str = "pos", compat: bool = False) -> DataFrame:
    """Counts of every observed (lexeme, feature) cell with both totals, saved and read back.

    Rejected lines and tokens are written to ``out_dir/rejects``; the counts, whose rows all
    carry the same run's two totals, to ``out_dir/counts``.  The corpus is scanned once for both.
    """
    # One scan and one aggregation yield both; what they are made from is deleted once they are saved.
    paths, stages = StagePaths(out_dir), SavedStages(lines.sparkSession, "corpus_cells")
    ingest = stages.save("ingest", ingest_cells(lines, feature_tag, compat))
    save_table(ingest_rejects(ingest), paths.rejects)
    counts = counts_from_surface(ingest_surface(ingest), lambda cells: stages.save("cells", cells))
    saved = persist_stage(counts.select(*COUNT_COLUMNS), paths.counts)
    stages.keep_only()
    return saved


def association_weights_job(counts: DataFrame, pair_lines: DataFrame, out_dir: str) -> DataFrame:
    """Weights of the cells whose lexeme is a stemmed pair word, saved to ``out_dir/weights``.

    ``counts`` is the saved output of :func:`corpus_counts_job`, not the corpus.
    """
    pairs = saved_pairs(pair_lines)
    weights = association_weights(restrict_to_pair_vocabulary(counts, pairs))
    return persist_stage(weights, StagePaths(out_dir).weights)


def pair_vectors_job(weights: DataFrame, pair_lines: DataFrame, out_dir: str, compat: bool = False) -> DataFrame:
    """24-number vectors of every normalized pair, written as CSV and as text lines.

    The vectors are saved once (``out_dir/vectors``) and both file formats are written from
    that stored copy.
    """
    paths = StagePaths(out_dir)
    pairs = saved_pairs(pair_lines)
    vectors = persist_stage(similarity_vectors(weights, pairs, compat), paths.vectors)
    write_vectors_csv(vectors, paths.vectors_csv)
    write_vectors_text(vectors, paths.vectors_text)
    return vectors


def classifier_evaluation_job(vectors: DataFrame, key_cols, out_dir: str, positive_label: str = "true",
                              mode: str = "overwrite", use_words: bool = False) -> DataFrame:
    """``phase, precision, recall, f1`` for CV and holdout, with the report saved.

    The report (with its counts) goes to ``out_dir/report`` as CSV and both confusion matrices to
    ``out_dir/confusion``; ``mode`` ``ignore`` keeps existing outputs, and returns
    them; ``overwrite`` replaces all.
    """
    paths = StagePaths(out_dir)
    _, confusion, report = evaluate(vectors, key_cols, positive_label, use_words=use_words)
    confusion = persist_stage(confusion, paths.confusion, mode)
    report = persist_stage(report, paths.report_table, mode)
    save_table(report, paths.report, mode=mode, fmt="csv")
    return report.select("phase", "precision", "recall", "f1")


def pair_vectors_from_files_job(spark: SparkSession, corpus_path: str, pairs_path: str, out_dir: str) -> DataFrame:
    """The vectors of :func:`pair_vectors_job` from a folder of corpus text files and a pair text file."""
    counts = corpus_counts_job(read_corpus_text(spark, corpus_path), out_dir)
    pair_lines = read_pairs_text(spark, pairs_path)
    return pair_vectors_job(association_weights_job(counts, pair_lines, out_dir), pair_lines, out_dir)


def classify_new_pairs_job(lines: DataFrame, pair_lines: DataFrame, known: DataFrame, out_dir: str) -> DataFrame:
    """Decide for each word pair whether its words are related: ``word1, word2, predicted, score``.

    The model learns from ``known``, labeled vectors of other pairs; labels in ``pair_lines`` are
    ignored.  The model is saved to ``out_dir/model`` and ``out_dir/priors``, the result to
    ``out_dir/predictions``.  Without known vectors, ``predicted`` and ``score`` are null.
    """
    paths = StagePaths(out_dir)
    numeric, priors, _ = naive_bayes_fit(known)
    model = persist_stage(numeric, paths.model), persist_stage(priors, paths.priors), None
    pairs = saved_pairs(pair_lines).select("word1", "word2").distinct().withColumn("label", F.lit(""))
    weights = reliable_checkpoint(association_weights(restrict_to_pair_vocabulary(corpus_counts_job(lines, out_dir), pairs)))
    vectors = persist_stage(similarity_vectors(weights, pairs).drop("label"), paths.vectors)
    return persist_stage(naive_bayes_predict(model, vectors, ["word1", "word2"]), paths.predictions)


def lexeme_embeddings_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Every lexeme's contexts condensed into 50 numbers, saved to ``out_dir/embeddings``."""
    counts = corpus_counts_job(lines, out_dir)
    return persist_stage(lexeme_embeddings(association_weights(counts)), StagePaths(out_dir).embeddings)


def end_to_end(lines: DataFrame, pair_lines: DataFrame, out_dir: str, positive_label: str = "true") -> DataFrame:
    """All three jobs and the classifier: raw corpus and pairs to the evaluation report."""
    counts = corpus_counts_job(lines, f"{out_dir}/job1")
    weights = association_weights_job(counts, pair_lines, f"{out_dir}/job2")
    vectors = pair_vectors_job(weights, pair_lines, f"{out_dir}/job3")
    return classifier_evaluation_job(vectors, ["word1", "word2", "label"], f"{out_dir}/classifier", positive_label)


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    if stage_complete(spark, path):
        return spark.read.parquet(path)
    return persist_stage(build(), path)


def resumable_pipeline(spark: SparkSession, lines: DataFrame, pair_lines: DataFrame, out_dir: str,
                       compat: bool = False) -> DataFrame:
    """The vectors of :func:`pair_vectors_job`, reusing every completely saved stage.

    A stage is complete when its writer's success marker exists; a partly written stage has no
    marker and is rewritten from its input.  When counts exist the corpus is not scanned, and
    totals always come from the counts of this run's folder.
    """
    paths = StagePaths(out_dir)

    counted = stage_complete(spark, paths.counts)
    saved_counts = spark.read.parquet(paths.counts) if counted else corpus_counts_job(lines, out_dir, compat=compat)
    pairs = saved_pairs(pair_lines)
    weights = _stage(spark, paths.weights, lambda: association_weights(restrict_to_pair_vocabulary(saved_counts, pairs)))
    return _stage(spark, paths.vectors, lambda: similarity_vectors(weights, pairs, compat))
