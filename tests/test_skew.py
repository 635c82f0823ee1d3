"""Tests for the operators that mitigate data skew from hot keys and wide documents."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from shelfmark import settings
from shelfmark.learning.people import disambiguate_authors
from shelfmark.operators import authors, phrases
from shelfmark.operators.joins import (
    SALT_COLUMN,
    Salting,
    semi_join,
    anti_join,
    prefilter_by_hash,
    block_join,
)
from shelfmark.operators.matching import filter_contains_any, join_contained_entries
from shelfmark.operators.pairs import frequent_pairs
from shelfmark.queries.catalog import QUERIES
from shelfmark.scratch import stash
from shelfmark.sources.collection import create_entries
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.measuring import count_shuffled_rows, collect_task_metrics


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE concat('k', id) END AS k"
    )
    return spark.range(0, 600, 1, 8).selectExpr(key_expr, "1 AS v")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, large_scale, how):
    right_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("k2", 3), (None, 4), ("absent", 5)],
        "k string, w int",
    )
    assert_rows_equal(
        Salting.measure(skewed, "k").join(skewed, right_df, how),
        skewed.join(right_df, "k", how),
    )


def test_salting_distributes_duplicate_hot_key_rows(skewed, large_scale):
    salting = Salting.measure(skewed, "k")
    assert set(salting.hot) == {"hot", None}
    assert (
        salting.spread(skewed)
        .groupBy("k", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 25
    )


def test_salted_distinct_deduplicates_and_joins_without_skew(
    spark, skewed, large_scale, tmp_path
):
    varied_df = spark.range(300).selectExpr(
        "if(id < 290, 'hot', 'k2') AS k", "nullif(id DIV 2, 149) AS v"
    )
    df = skewed.union(varied_df)
    right_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("k2", 3), (None, 4)], "k string, w int"
    )
    measured_salting = Salting.measure(df, "k")
    for salting in (measured_salting, Salting("k", ("hot",), 3), Salting("k")):
        assert_rows_equal(salting.distinct(df).drop(SALT_COLUMN), df.distinct())
        assert_rows_equal(
            salting.join(salting.distinct(df), right_df),
            df.distinct().join(right_df, "k"),
        )
    tasks = collect_task_metrics(
        spark, tmp_path, measured_salting.distinct(skewed).collect
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 50
    )


def test_hot_key_in_single_small_file_uses_all_salt_buckets(spark):
    df = stash(
        spark.range(0, 1_500_000, 1, 1).selectExpr(
            "if(id < 500000, 'hot', string(id % 50)) AS k", "id % 999"
        )
    )
    salting = Salting.measure(df, "k")
    salt_counts = [
        row["count"]
        for row in salting.spread(df)
        .filter("k = 'hot'")
        .groupBy(SALT_COLUMN)
        .count()
        .collect()
    ]
    assert (
        salting.hot == ("hot",)
        and len(salt_counts) == salting.slots
        and max(salt_counts) < 100_000
    )


def test_block_join_distributes_hot_key_across_tasks(spark, large_scale):
    left_df = spark.range(600).selectExpr(
        "if(id = 0, NULL, if(id = 1, 'cold', 'hot')) AS k", "id AS v"
    )
    right_df = spark.range(20).selectExpr(
        "if(id = 0, NULL, if(id = 1, 'cold', 'hot')) AS k", "id AS w"
    )
    joined_df = block_join(left_df, right_df, "k")
    assert_rows_equal(joined_df, left_df.join(right_df, "k"))
    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 4


@pytest.mark.parametrize("limit, broadcast", [(0, False), (1000, True)])
def test_join_keys_are_broadcast_only_within_threshold(
    spark, skewed, large_scale, configure, limit, broadcast
):
    configure({settings.BROADCAST_BYTES.key: limit})
    keys_df = make_df(spark, [("k2",), ("k2",), (None,)], "k string")
    matched_df = semi_join(skewed, keys_df, "k")
    unmatched_df = anti_join(skewed, keys_df, "k")
    prefiltered_df = prefilter_by_hash(skewed, keys_df, ["k"])
    assert [df.count() for df in (matched_df, unmatched_df, prefiltered_df)] == [
        201,
        399,
        201 if broadcast else 600,
    ]
    assert all(
        ("Broadcast" in get_physical_plan(df)) == broadcast
        for df in (matched_df, unmatched_df, prefiltered_df)
    )


def test_substring_matching_is_consistent_for_short_and_long_lists(spark, any_scale):
    rng = random.Random(2)
    alphabet = "ab%\n\U0001f4da"
    texts = [
        None,
        "",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(60)),
    ] * 2
    entries = [
        "",
        *(
            text[start : start + rng.randint(1, 17)]
            for text in texts[2:30]
            for start in (0, 5)
        ),
    ]
    df = make_df(spark, zip(texts), "text string")
    expected = [
        (text, entry)
        for text in texts
        if text is not None
        for entry in set(entries)
        if entry in text
    ]
    assert_rows_equal(
        join_contained_entries(df, "text", create_entries(spark, entries)), expected
    )
    long_entries = [entry for entry in entries if len(entry) > 5]
    expected = [
        (text,)
        for text in texts
        if text and any(entry in text for entry in long_entries)
    ]
    assert_rows_equal(
        filter_contains_any(df, "text", create_entries(spark, long_entries)), expected
    )


@pytest.mark.parametrize("min_documents", [1, 2, 4])
def test_frequent_pairs_are_exact_with_many_wide_documents(
    spark, large_scale, min_documents
):
    rng = random.Random(min_documents)
    documents = [
        sorted(rng.sample("abcdefghijklmnopqrstuvwxyzé", rng.choice([1, 3, 6, 7, 20])))
        for _ in range(16)
    ]
    item_counts = Counter(item for items in documents for item in items)
    pair_counts = Counter(
        pair for items in documents for pair in itertools.combinations(items, 2)
    )
    rows = [
        (str(doc_id), item) for doc_id, items in enumerate(documents) for item in items
    ]
    assert_rows_equal(
        frequent_pairs(
            make_df(spark, rows, "dkey string, item string"), "item", min_documents
        ),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= min_documents
        ],
    )


@pytest.mark.parametrize("width", [128, 10], ids=["narrow", "wide"])
def test_frequent_pairs_bounds_shuffle_records_per_task(
    spark, configure, tmp_path, width
):
    limit, rng = 10_000, random.Random(0)
    configure({settings.TASK_PAIRS.key: limit, settings.WIDE_GROUP_SIZE.key: width})
    # By default, AQE coalesces partitions smaller than 1 MB, which is far more than this limit allows.
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"})
    documents = [sorted(rng.sample(range(2000), 60)) for _ in range(200)]
    pair_counts = Counter(
        pair for items in documents for pair in itertools.combinations(items, 2)
    )
    rows = [
        (str(doc_id), item) for doc_id, items in enumerate(documents) for item in items
    ]
    items_df = stash(make_df(spark, rows, "dkey string, item int"))
    actual = []

    tasks = collect_task_metrics(
        spark,
        tmp_path,
        lambda: actual.extend(frequent_pairs(items_df, "item", 3).collect()),
    )
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*pair, count) for pair, count in pair_counts.items() if count >= 3],
    )
    assert (
        max(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 3 * limit
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 3 * limit
    )


def test_frequent_pairs_avoids_pair_explosion_for_wide_document(spark):
    """One document contains all 100,000 items, and each item also appears in one two-item document."""
    dkey_expr = "explode(array('huge', string(id DIV 2))) AS dkey"
    pairs_df = frequent_pairs(
        stash(spark.range(100_000).selectExpr(dkey_expr, "string(id) AS item")),
        "item",
        2,
    )
    assert_rows_equal(pairs_df.groupBy("documents").count(), [(2, 50_000)])


def test_document_with_many_journals_does_not_cause_join_explosion(spark):
    df = spark.range(50_000).selectExpr(
        "'huge' AS dkey",
        "concat('J', id) AS journal",
        "concat('A', id) AS author",
        "'2001' AS pub_date",
    )
    assert_rows_equal(
        authors.author_profiles(df).groupBy("journals").count(), [(50_000, 50_000)]
    )
    signatures_df = phrases.journal_signature_keywords(
        df.withColumnRenamed("author", "keywords_lc"), df, n=2
    )
    assert_rows_equal(
        signatures_df.groupBy("phrase", "journals").count(),
        [("A0", 50_000, 50_000), ("A1", 50_000, 50_000)],
    )


@pytest.fixture
def signature_inputs(spark, configure):
    """Return keywords and metadata for 200 documents with 50 phrases and one journal each, plus one hot document."""
    configure(
        {settings.HOT_KEY_ROWS.key: 200, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    keywords_df = spark.range(10_500).selectExpr(
        "string(least(id DIV 50, 200)) AS dkey", "string(id % 70) AS keywords_lc"
    )
    return keywords_df, spark.range(201).selectExpr(
        "string(id) AS dkey", "concat('J', id) AS journal"
    )


def test_document_with_many_journals_does_not_reshuffle_other_rows(
    spark, signature_inputs, tmp_path_factory
):
    keywords_df, metadata_df = signature_inputs

    def measure_shuffle(journals_df):
        log_dir = tmp_path_factory.mktemp("events")
        return count_shuffled_rows(
            spark,
            log_dir,
            lambda: phrases.journal_signature_keywords(keywords_df, journals_df),
        )

    extra_journals_df = spark.range(12).selectExpr(
        "'0' AS dkey", "concat('J', id) AS journal"
    )
    assert (
        measure_shuffle(metadata_df.union(extra_journals_df))
        - measure_shuffle(metadata_df)
        < keywords_df.count() / 2
    )


def test_phrase_deduplication_and_journal_join_share_one_shuffle(
    spark, signature_inputs, tmp_path
):
    keywords_df, metadata_df = signature_inputs
    one_journal_df = metadata_df.withColumn("journal", lit("J"))
    num_shuffled = count_shuffled_rows(
        spark,
        tmp_path,
        lambda: phrases.journal_signature_keywords(keywords_df, one_journal_df),
    )
    assert num_shuffled < 1.5 * keywords_df.count()


def test_author_disambiguation_avoids_pair_explosion_for_wide_document(spark):
    dkey_expr = "explode(array('huge', string(id DIV 2))) AS dkey"
    df = spark.range(40_000).selectExpr(
        dkey_expr, "concat('Ann Lee', id) AS author", "'' AS journal"
    )
    people_df = disambiguate_authors(df, df.withColumnRenamed("journal", "keywords_lc"))
    assert_rows_equal(
        people_df.groupBy("basis").agg(count_distinct("person_id")),
        [("shared_work", 40_000)],
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_physical_plan(
        QUERIES["document_leading_keywords"](spark, sample_dir)
    )
    for name in (
        "top_keywords",
        "top_documents_by_score",
        "top_journals",
        "most_authored",
        "emerging_keywords",
    ):
        plan = get_physical_plan(QUERIES[name](spark, sample_dir))
        assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_queries_use_shared_scans_column_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    def get_plan(name):
        return get_physical_plan(QUERIES[name](spark, sample_dir), "formatted")

    for name in (
        "metadata_missing",
        "encoding_audit",
        "source_field_agreement",
        "journal_quality_scorecard",
    ):
        assert get_plan(name).count("ReadSchema") == 1
    assert "ReadSchema: struct<title:string,pub_date:string>" in get_plan(
        "publications_per_year"
    )
    assert "ReadSchema: struct<dkey:string,keyword_score:double>" in get_plan(
        "top_documents_by_score"
    )
    assert "GreaterThanOrEqual(pub_date,2003), LessThan(pub_date,2024)" in get_plan(
        "team_size_by_year"
    )
