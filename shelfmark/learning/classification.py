"""Predict a document's source type or journal by weighted voting over its features.

The model is a table of "feature -> label" rules, trained and applied with joins. A dense feature-by-label matrix
would not scale, because both dimensions grow with the collection: every journal is a label. The result is exact
without a cross join of documents and labels: strong votes prune the candidate labels, and weak votes are looked up
only for those that remain. Features are shuffled once into document blocks, and the rules are joined to those blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    monotonically_increasing_id,
    struct,
    when,
)

from shelfmark.functions.missing import is_present, null_if_placeholder
from shelfmark.learning.features import (
    extract_metadata_features,
    extract_phrase_features,
    training_labels,
    assign_train_test_split,
)
from shelfmark.operators.blocks import BLOCK_COLUMN, KeyedBlocks
from shelfmark.operators.joins import prepare_lookup_table
from shelfmark.scratch import cache_on_disk, self_contained, stash
from shelfmark.session import run_concurrently

# Pseudo-counts added to each feature's total to down-weight rare features. Publishers give each journal or series
# its own DOI stem, so a single occurrence of a stem is nearly conclusive.
_SMOOTHING = 3.0
_DOI_STEM_SMOOTHING = 0.2

# A rule's vote is its confidence raised to this power, so that one high-confidence rule outweighs many weak ones.
_VOTE_EXPONENT = 4

# Use decimals so that vote sums don't depend on Spark's aggregation order.
_VOTE_TYPE = "decimal(18, 18)"

# A document's weak votes for any one label sum to less than this fraction of its strongest vote. The value only
# affects how work is split between pruning and rescoring, never the prediction.
_WEAK_VOTE_SHARE = 0.25


def _vote_weight(count_col: str) -> Column:
    return F.pow(col(count_col) / col("total"), _VOTE_EXPONENT).cast(_VOTE_TYPE)


def _count_feature_labels(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return counts per (feature, candidate), and each feature's smoothed ``total`` and maximum count (``most``)."""
    counts = stash(
        examples.groupBy("feature", "doubt", "candidate")
        .count()
        .sortWithinPartitions("feature")
    )
    totals = counts.groupBy("feature").agg(
        (F.sum("count") + F.max("doubt")).alias("total"), F.max("count").alias("most")
    )
    return counts.drop("doubt"), totals


def _top_candidate(score_col: str) -> Column:
    return F.min(struct(-col(score_col), "candidate"))["candidate"].alias("predicted")


def _predict_by_vote(
    blocks: KeyedBlocks, features: DataFrame, rules: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return (dkey, predicted) with each document's highest-scoring candidate. Ties go to the smallest label id."""
    doc_features = cache_on_disk(
        blocks.look_up(features.drop("doubt"), totals, "feature").sortWithinPartitions(
            BLOCK_COLUMN, "dkey"
        )
    )
    pruning_margin = F.max(_vote_weight("most")).cast("double") * _WEAK_VOTE_SHARE
    thresholds = stash(
        doc_features.groupBy("dkey").agg(
            pruning_margin.alias("slack"), (pruning_margin / count("*")).alias("faint")
        )
    )
    strong_features = blocks.join(doc_features, thresholds).filter(
        _vote_weight("most") >= col("faint")
    )
    block_thresholds = strong_features.groupBy(BLOCK_COLUMN, "feature", "total").agg(
        F.min("faint").alias("faint")
    )
    is_strong = _vote_weight("count") >= col("faint")
    block_rules = (
        block_thresholds.join(rules.hint("merge"), "feature")
        .filter(is_strong)
        .drop("total", "faint")
    )
    strong_votes = blocks.meet(strong_features, block_rules, "feature").filter(
        is_strong
    )
    partial_scores = strong_votes.groupBy("dkey", "candidate", "slack").agg(
        F.sum(_vote_weight("count")).alias("votes")
    )

    # Each window partition has at most one row per label.
    doc_window = Window.partitionBy("dkey")
    within_margin = partial_scores.withColumn(
        "lead", F.max("votes").over(doc_window)
    ).filter("votes + slack >= lead")
    candidates = stash(
        within_margin.select(
            "dkey", "candidate", (count("*").over(doc_window) == 1).alias("alone")
        )
    )
    features_to_rescore = blocks.join(doc_features, candidates.filter("NOT alone"))
    candidate_votes = blocks.look_up(features_to_rescore, rules, "feature", "candidate")
    full_scores = candidate_votes.groupBy("dkey", "candidate").agg(
        F.sum(_vote_weight("count")).alias("votes")
    )
    return (
        full_scores.groupBy("dkey")
        .agg(_top_candidate("votes"))
        .union(candidates.filter("alone").select("dkey", "candidate"))
    )


@self_contained
def classify(documents: DataFrame, features: DataFrame) -> DataFrame:
    """Add a ``predicted`` label to each document, using rules learned only from the training split.

    Documents that match no rule fall back to the most frequent training label.
    """
    smoothing = when(col("trait") == "doi_stem", _DOI_STEM_SMOOTHING).otherwise(
        _SMOOTHING
    )
    features = features.select("dkey", "feature", smoothing.alias("doubt"))
    documents, blocks = run_concurrently(
        documents.sparkSession,
        lambda: stash(documents),
        lambda: KeyedBlocks.measure(features, "dkey"),
    )
    training = training_labels(documents)
    # Encode labels as numeric ids that preserve their sort order.
    label_counts = training.groupBy("label").count().orderBy("label")
    label_ids, features = run_concurrently(
        documents.sparkSession,
        lambda: prepare_lookup_table(
            label_counts.withColumn("candidate", monotonically_increasing_id())
        ),
        lambda: cache_on_disk(
            blocks.deal(features, "feature")
            .distinct()
            .sortWithinPartitions(BLOCK_COLUMN, "dkey")
        ),
    )
    examples = blocks.join(
        features, training.join(label_ids, "label").select("dkey", "candidate")
    )
    predicted_ids = _predict_by_vote(
        blocks, features, *_count_feature_labels(examples)
    ).toDF("dkey", "candidate")
    predictions = predicted_ids.join(label_ids, "candidate").select(
        "dkey", col("label").alias("predicted")
    )
    majority_label = (
        training.groupBy(col("label").alias("candidate"))
        .count()
        .agg(_top_candidate("count"))
        .scalar()
    )
    return documents.join(predictions, "dkey", "left").withColumn(
        "predicted", coalesce("predicted", majority_label)
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Report test accuracy for the model and for a baseline that always predicts the most frequent training label."""
    majority_label = (
        training_labels(predictions)
        .groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(1)
    )
    test_predictions = predictions.filter(col("role") == "test").withColumn(
        "guess", majority_label.select("label").scalar()
    )
    is_correct = {
        name: col("label").eqNullSafe(col(name)).cast("double")
        for name in ("predicted", "guess")
    }
    return test_predictions.agg(
        count("*").alias("test_documents"),
        avg(is_correct["predicted"]).alias("accuracy"),
        avg(is_correct["guess"]).alias("baseline_accuracy"),
    )


def predict_source_types(metadata: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify each document as an article, a chapter or a conference paper, training on manual ``labels``."""
    keys = metadata.filter(is_present("dkey")).select("dkey").distinct()
    documents = assign_train_test_split(
        keys.join(labels.withColumnRenamed("source_type", "label"), "dkey", "left")
    )
    feature_types = (
        "title_word",
        "doi_word",
        "journal",
        "has_journal",
        "has_isbn",
        "file_size",
    )
    return classify(documents, extract_metadata_features(metadata, *feature_types))


def predict_journals(metadata: DataFrame, keywords: DataFrame) -> DataFrame:
    """Predict each document's journal from its DOIs, title, authors and phrases, training on known journals."""
    documents = (
        metadata.filter(is_present("dkey"))
        .groupBy("dkey")
        .agg(F.min(null_if_placeholder("journal")).alias("label"))
    )
    features = extract_metadata_features(
        metadata, "doi_stem", "title_word", "author"
    ).union(extract_phrase_features(keywords))
    return classify(assign_train_test_split(documents), features)
