"""Tests that compare each catalog query with its SQL definition."""

import functools
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfmark.queries.catalog import QUERIES, sql_definition
from tests.comparing import assert_matches_sql, get_physical_plan

STATED_IN_SQL = [name for name in QUERIES if sql_definition(name)]

# Queries that switch execution strategy for long lists, hot keys or wide documents.
SIZE_DEPENDENT_QUERIES = [
    "metadata_key_lookup",
    "recent_metadata_rollover",
    "dump_file_audit",
    "metadata_delivery_diff",
    "metadata_delivery_upsert",
    "keyword_delivery_append",
    "journal_coverage",
    "author_coverage_with_initials",
    "author_profiles",
    "coauthor_pairs",
    "keyword_search",
    "recent_metadata_search",
    "keyword_year_trends",
    "emerging_keywords",
    "journal_signature_keywords",
    "keyword_cooccurrence",
]

# Expected row counts on empty input for queries without a SQL definition (0 if not listed).
EMPTY_INPUT_ROW_COUNTS = {"approx_key_uniqueness": 7, "approx_journal_authors": 1}


def check(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    if name in STATED_IN_SQL:
        assert_matches_sql(result, sql_definition(name), data_dir)
    else:
        assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    return result


@pytest.fixture(scope="module")
def checked(request, spark, sample_dir, awkward_dir, empty_dir):
    """Return a query checker. The first call for a collection runs all of its selected checks concurrently."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checked" in item.fixturenames
    ]

    @functools.cache
    def run_checks(collection):
        data_dir = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}[
            collection
        ]
        names = [
            case["name"] for case in selected_cases if case["collection"] == collection
        ]
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {name: pool.submit(check, spark, data_dir, name) for name in names}

    return lambda collection, name: run_checks(collection)[name].result()


@pytest.mark.parametrize("name", STATED_IN_SQL)
@pytest.mark.parametrize("collection", ["sample", "awkward"])
def test_query_matches_sql_without_nested_loop_joins(checked, collection, name):
    plan = get_physical_plan(checked(collection, name))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("collection", ["empty"])
def test_query_handles_empty_collection(checked, collection, name):
    checked(collection, name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_scale_strategy_gives_the_same_result(
    spark, awkward_dir, large_scale, name
):
    check(spark, awkward_dir, name)
