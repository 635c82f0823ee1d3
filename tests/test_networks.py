"""Tests for connected components, PageRank and shortest paths against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from shelfmark.operators import networks
from shelfmark.operators.components import connected_components
from shelfmark.queries import authors, metadata_quality
from shelfmark.sources.collection import create_entries
from tests import brute_force
from tests.building import make_df, make_metadata_df
from tests.comparing import assert_rows_equal, read_table_rows


@pytest.fixture(
    params=[("sample_dir",), ("awkward_dir", "large_scale")],
    ids=["sample", "awkward and large"],
)
def network_dir(request):
    return [request.getfixturevalue(name) for name in request.param][0]


def teams_by_author(data_dir):
    teams = defaultdict(list)
    for team in brute_force.authors_by_document(
        read_table_rows(data_dir, "pub_metadata")
    ).values():
        for author in team:
            teams[author].append(team)
    return teams


def test_connected_components_handles_long_chains_hubs_and_isolated_nodes(
    spark, any_scale
):
    groups = {
        f"link {n:04}": {f"chain {n:04}", f"chain {n + 1:04}"}
        for n in range(500)
        if n != 333
    }
    groups["star 0"] = {f"star {n}" for n in range(700)}
    groups |= {f"spoke {n}": {"hub", f"leaf {n}"} for n in range(200)}
    links = random.Random(4).sample(list(groups), len(groups))
    rows = [
        (link, member)
        for link, members in zip(links, groups.values())
        for member in members
    ]
    rows += [(None, "loner"), (None, "other loner"), (None, "hub")]
    assert_rows_equal(
        connected_components(
            make_df(spark, rows, "link string, member string"), "link", "member"
        ),
        brute_force.components([*groups.values(), {"loner"}, {"other loner"}]),
    )


def test_coauthor_components(spark, network_dir):
    authors_by_doc = brute_force.authors_by_document(
        read_table_rows(network_dir, "pub_metadata")
    )
    assert_rows_equal(
        authors.coauthor_components(spark, network_dir),
        brute_force.components(authors_by_doc.values()),
    )


def test_doi_clusters(spark, network_dir):
    groups = defaultdict(set)
    for row in read_table_rows(network_dir, "pub_metadata"):
        if row["dkey"] not in brute_force.MISSING_VALUES:
            dois = [
                (row[name] or "").strip(" ").lower().removeprefix("doi:")
                for name in ("doi", "doc_doi", "meta_doi")
            ]
            for link in [
                (row["dkey"],),
                *(doi for doi in dois if doi.startswith("10.")),
            ]:
                groups[link].add(row["dkey"])
    assert_rows_equal(
        metadata_quality.doi_duplicate_clusters(spark, network_dir),
        brute_force.components(groups.values()),
    )


def test_pagerank_scores_are_within_one_percent_of_reference(spark, network_dir):
    teams = teams_by_author(network_dir)
    expected_scores = dict.fromkeys(teams, 1 / len(teams))
    for _ in range(100):
        previous_scores = expected_scores
        expected_scores = dict.fromkeys(teams, 0.15 / len(teams))
        for author, author_teams in teams.items():
            for team in author_teams:
                for coauthor in team:
                    expected_scores[coauthor] += (
                        0.85 * previous_scores[author] / len(author_teams) / len(team)
                    )

    ranks = authors.author_rank(spark, network_dir).collect()
    assert_rows_equal(
        [row[:2] for row in ranks],
        [(author, len(author_teams)) for author, author_teams in teams.items()],
    )
    assert {row.author: row.score for row in ranks} == pytest.approx(
        expected_scores, rel=0.01
    )
    assert sum(row.score for row in ranks) == pytest.approx(1, abs=1e-9)


def test_collaboration_distance_matches_breadth_first_search(spark, network_dir):
    teams = teams_by_author(network_dir)
    source_authors = {
        row["entry"]
        for row in read_table_rows(network_dir, "watch_list")
        if row["entry_kind"] == "author"
    }
    visited = {author: (0, author) for author in sorted(source_authors & set(teams))}
    queue = list(visited)
    for author in queue:
        for coauthor in sorted(set().union(*teams[author]) - set(visited)):
            visited[coauthor] = (visited[author][0] + 1, visited[author][1])
            queue.append(coauthor)
    expected = [(author, *visited.get(author, (None, None))) for author in teams]
    assert_rows_equal(authors.collaboration_distance(spark, network_dir), expected)


def test_collaboration_distance_is_unbounded_and_breaks_ties_by_name(spark):
    chain = make_metadata_df(
        spark, [{"dkey": f"d{n}", "author": f"A{n:02}; A{n + 1:02}"} for n in range(60)]
    )
    assert_rows_equal(
        networks.collaboration_distance(
            chain, create_entries(spark, ["A60", "A00", "A00", "Nobody"])
        ),
        [(f"A{n:02}", *min((n, "A00"), (60 - n, "A60"))) for n in range(61)],
    )
