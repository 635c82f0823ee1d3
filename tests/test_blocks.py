"""Tests that block partitioning avoids reshuffling large tables and keeps the models' shuffle volume low."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelfmark import settings
from shelfmark.learning import classification, people, topics
from shelfmark.operators.blocks import BLOCK_COLUMN, KeyedBlocks
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.measuring import count_shuffled_rows


@pytest.fixture
def no_broadcasts(configure):
    configure(
        {settings.BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_blocks_split_hot_key_and_preserve_join_results(
    spark, large_scale, configure, how
):
    configure({settings.BLOCK_ROWS.key: 100})
    skewed_df = spark.range(600).selectExpr(
        "if(id % 2 = 0, 'hot', string(nullif(id, 1))) AS k", "id AS v"
    )
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("absent", 5)],
        "k string, w int",
    )
    blocks = KeyedBlocks.measure(skewed_df, "k")
    partitioned_df = blocks.deal(skewed_df, "v")
    assert (
        partitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )
    for joined_df in (
        blocks.join(partitioned_df, lookup_df, how),
        blocks.look_up(partitioned_df, lookup_df, "k", how=how),
    ):
        assert_rows_equal(
            joined_df.drop(BLOCK_COLUMN), skewed_df.join(lookup_df, "k", how)
        )


def test_disambiguation_does_not_shuffle_every_mention_phrase_pair(
    spark, no_broadcasts, tmp_path
):
    """Ten synthetic five-author teams with 100 documents each and 100 phrases per document give 500,000 mention-phrase pairs."""
    author_expr = "array_join(transform(sequence(1, 5), n -> concat('Ann Lee', id % 10, n)), ';') AS author"
    metadata_df = spark.range(1000).selectExpr(
        "string(id) AS dkey", author_expr, "'' AS journal"
    )
    phrase_expr = "concat(id DIV 100 % 10, ' ', id % 100) AS keywords_lc"
    keywords_df = spark.range(100_000).selectExpr(
        "string(id DIV 100) AS dkey", phrase_expr
    )

    def run_job():
        rows = people.disambiguate_authors(metadata_df, keywords_df).collect()
        assert len(rows) == 5000 and len({row.person_id for row in rows}) == 50

    assert 0 < count_shuffled_rows(spark, tmp_path, run_job) < 500_000


def test_features_are_shuffled_once(spark, no_broadcasts, tmp_path):
    docs_df = spark.range(1000).selectExpr(
        "string(id) AS dkey", "'train' AS role", "string(id % 10) AS label"
    )
    feature_expr = "id DIV 100 % 10 * 100 + id % 100 AS feature"
    features_df = spark.range(100_000).selectExpr(
        "string(id DIV 100) AS dkey", "'phrase' AS trait", feature_expr
    )

    def run_job():
        assert (
            classification.classify(docs_df, features_df)
            .filter("predicted = label")
            .count()
            == 1000
        )

    assert 0 < count_shuffled_rows(spark, tmp_path, run_job) < 200_000


def test_phrases_are_shuffled_once_across_iterations(spark, no_broadcasts, tmp_path):
    phrase_expr = "concat(id DIV 100 % 3, ' ', id % 100) AS keywords_lc"
    keywords_df = spark.range(100_000).selectExpr(
        "string(id DIV 100) AS dkey", phrase_expr
    )

    def run_job():
        assert (
            topics.keyword_topics(keywords_df, topics=4).filter("phrases = 100").count()
            == 1000
        )

    assert 0 < count_shuffled_rows(spark, tmp_path, run_job) < 200_000
