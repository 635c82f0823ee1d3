"""Estimate the publication year of undated documents.

Many phrases, and some journals and authors, are concentrated in a few years. Each feature predicts the median year
of its training documents. The smaller their spread relative to the overall spread, the higher the feature's weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    percentile,
    rint,
    struct,
)

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.learning.features import (
    extract_metadata_features,
    extract_phrase_features,
    training_labels,
    assign_train_test_split,
)
from shelfmark.operators.documents import document_years
from shelfmark.operators.joins import prepare_lookup_table
from shelfmark.scratch import self_contained, stash
from shelfmark.session import run_concurrently

# A feature's weight is its precision raised to this power, so that one precise feature outweighs many weak ones.
_WEIGHT_EXPONENT = 6

# Minimum spread in years. Dates only have year resolution, even when all of a feature's documents agree.
_YEAR_RESOLUTION = 0.5

# Use decimals so that weight sums don't depend on Spark's aggregation order.
_WEIGHT_TYPE = "decimal(28, 9)"


def _compute_year_stats(labels: DataFrame, *keys: str) -> DataFrame:
    """Return each group's count of ``documents``, ``median`` year and total absolute ``deviation`` from the median.

    The statistics are computed from a histogram with at most one entry per valid year.
    """
    histograms = labels.groupBy(*keys, "label").count().groupBy(*keys)
    summary = histograms.agg(
        F.sum("count").alias("documents"),
        percentile("label", 0.5, col("count")).cast("int").alias("median"),
        collect_list(struct("label", "count")).alias("years"),
    )
    deviation = expr(
        "aggregate(years, 0L, (total, year) -> total + year.count * abs(year.label - median))"
    )
    return summary.select(*keys, "documents", "median", deviation.alias("deviation"))


@self_contained
def estimate_years(
    metadata: DataFrame, keywords: DataFrame, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return each document's known year as ``label`` and a ``predicted`` year. No date column is used as a feature."""
    features = extract_metadata_features(
        metadata, "journal", "doi_stem", "author", "team_size"
    )
    features = features.union(extract_phrase_features(keywords))
    documents, features = run_concurrently(
        metadata.sparkSession,
        lambda: stash(
            assign_train_test_split(
                document_years(metadata, last_year).withColumnRenamed("year", "label")
            )
        ),
        lambda: stash(features.select("dkey", "feature").distinct()),
    )
    training = training_labels(documents)
    global_stats = _compute_year_stats(training).first()
    if not global_stats.deviation:
        return documents.withColumn("predicted", lit(global_stats.median or last_year))

    # Smooth with one pseudo-observation at the global mean deviation, so rare features don't look precise by chance.
    global_spread = global_stats.deviation / global_stats.documents
    spread = (col("deviation") + global_spread) / col("documents")
    weight = F.pow(
        (global_spread + _YEAR_RESOLUTION) / (spread + _YEAR_RESOLUTION),
        _WEIGHT_EXPONENT,
    ).alias("weight")
    feature_stats = _compute_year_stats(features.join(training, "dkey"), "feature")
    feature_estimates = prepare_lookup_table(
        feature_stats.select("feature", "median", weight)
    )

    # The global median acts as a prior with weight 1, the weight of an uninformative feature.
    weighted_offset = col("weight") * (col("median") - global_stats.median)
    mean_offset = F.sum(weighted_offset.cast(_WEIGHT_TYPE)).cast("double") / (
        F.sum(col("weight").cast(_WEIGHT_TYPE)).cast("double") + 1
    )
    offsets = (
        features.join(feature_estimates, "feature")
        .groupBy("dkey")
        .agg(rint(mean_offset).cast("int").alias("shift"))
    )
    predicted = global_stats.median + coalesce("shift", lit(0))
    return documents.join(offsets, "dkey", "left").select(
        *documents.columns, predicted.alias("predicted")
    )


def error_report(predictions: DataFrame) -> DataFrame:
    """Report test mean absolute error for the model and for a baseline that predicts the median training year."""

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col("label")))

    median = training_labels(predictions).agg(F.median("label")).scalar()
    test_predictions = predictions.filter(col("role") == "test").withColumn(
        "guess", median
    )
    return test_predictions.agg(
        count("*").alias("test_documents"),
        mean_absolute_error("predicted").alias("mean_error"),
        mean_absolute_error("guess").alias("baseline_mean_error"),
    )
