"""Tests that evaluate the models on held-out documents and small synthetic datasets."""

import random
import re
import statistics
from collections import Counter, defaultdict

import pytest

from shelfmark.learning import classification, dating, topics
from shelfmark.learning.people import disambiguate_authors, evaluate_pairwise_accuracy
from shelfmark.queries import authors, estimates
from shelfmark.schemas import SOURCE_LABELS_SCHEMA
from shelfmark.sources.collection import Collection
from tests import brute_force
from tests.building import make_df, key, make_keywords_df, make_metadata_df
from tests.comparing import assert_rows_equal, read_table_rows

DOCUMENT_SCHEMA = "dkey string, role string, label string"
FEATURE_SCHEMA = "dkey string, trait string, feature long"


def is_held_out(dkey):
    return (dkey or " ")[-1] in "0123"


def expected_roles(data_dir, get_label):
    labels = defaultdict(set)
    for row in read_table_rows(data_dir, "pub_metadata"):
        if row["dkey"] not in brute_force.MISSING_VALUES:
            labels[row["dkey"]] |= {get_label(row)} - set(brute_force.MISSING_VALUES)
    return [
        (
            dkey,
            (
                "unlabelled"
                if not doc_labels
                else "test" if is_held_out(dkey) else "train"
            ),
            min(doc_labels, default=None),
        )
        for dkey, doc_labels in labels.items()
    ]


def labels_for_role(rows, role):
    return [row.label for row in rows if row.role == role]


def check_classifier(rows, warehouse, name):
    train_label_counts = Counter(labels_for_role(rows, "train"))
    test_rows = [row for row in rows if row.role == "test"]
    accuracy = statistics.fmean(row.label == row.predicted for row in test_rows)
    baseline = statistics.fmean(
        row.label == train_label_counts.most_common(1)[0][0] for row in test_rows
    )
    assert {row.predicted for row in rows} <= set(train_label_counts)
    assert accuracy > baseline + 0.25
    assert_rows_equal(
        warehouse[f"{name}_evaluation"].read(), [(len(test_rows), accuracy, baseline)]
    )
    unlabelled = [(row.dkey, row.predicted) for row in rows if row.role == "unlabelled"]
    assert_rows_equal(warehouse[f"{name}_suggestions"].read(), unlabelled)


def test_source_type_classifier_beats_baseline(spark, sample_dir, warehouse):
    labels = {
        row["dkey"]: row["source_type"]
        for row in read_table_rows(sample_dir, "source_labels")
    }
    rows = estimates.source_type_classifier(
        spark, sample_dir, warehouse.folder
    ).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        expected_roles(sample_dir, lambda row: labels.get(row["dkey"])),
    )
    check_classifier(rows, warehouse, "source_type")


def test_journal_classifier_beats_baseline(spark, sample_dir, warehouse):
    rows = estimates.missing_journal_prediction(
        spark, sample_dir, warehouse.folder
    ).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        expected_roles(sample_dir, lambda row: row["journal"]),
    )
    check_classifier(rows, warehouse, "journal")


def test_year_estimator_beats_baseline(spark, sample_dir, warehouse):
    def extract_valid_year(row):
        year = brute_force.extract_year(row["pub_date"])
        return year if 1600 <= (year or 0) <= 2023 else None

    rows = estimates.missing_year_estimate(
        spark, sample_dir, warehouse.folder
    ).collect()
    assert_rows_equal(
        [row[:3] for row in rows], expected_roles(sample_dir, extract_valid_year)
    )
    assert all(1600 <= row.predicted <= 2023 for row in rows)
    median = statistics.median(labels_for_role(rows, "train"))
    test_rows = [row for row in rows if row.role == "test"]
    mae = statistics.fmean(abs(row.predicted - row.label) for row in test_rows)
    baseline_mae = statistics.fmean(abs(median - row.label) for row in test_rows)
    assert mae < 0.9 * baseline_mae
    assert_rows_equal(
        warehouse["year_evaluation"].read(), [(len(test_rows), mae, baseline_mae)]
    )


@pytest.mark.parametrize(
    "predict, changes",
    [
        (classification.predict_journals, {"journal": "Another"}),
        (
            dating.estimate_years,
            dict.fromkeys(["pub_date", "doc_pub_date", "meta_pub_date"], "1777"),
        ),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_strategy(
    spark, awkward_dir, request, predict, changes
):
    rows = read_table_rows(awkward_dir, "pub_metadata")
    keywords = make_keywords_df(spark, read_table_rows(awkward_dir, "pub_keywords"))
    expected = (
        predict(make_metadata_df(spark, rows), keywords)
        .select("dkey", "predicted")
        .collect()
    )
    request.getfixturevalue("large_scale")
    modified_rows = [
        row | changes if is_held_out(row["dkey"]) else row for row in reversed(rows)
    ]
    assert_rows_equal(
        predict(make_metadata_df(spark, modified_rows), keywords).select(
            "dkey", "predicted"
        ),
        expected,
    )


def test_held_out_manual_labels_are_excluded_from_training(spark):
    metadata = make_metadata_df(
        spark, [{"dkey": "a0", "title": "Same"}, {"dkey": "a9", "title": "Same"}]
    )
    predictions = classification.predict_source_types(
        metadata, make_df(spark, [("a0", "chapter")], SOURCE_LABELS_SCHEMA)
    )
    assert_rows_equal(
        predictions, [("a0", "test", "chapter", None), ("a9", "unlabelled", None, None)]
    )


def test_classifier_uses_features_shared_by_many_labels(spark):
    """Each label in a 12x12 grid has one row feature and one column feature, each shared with 11 other labels."""
    cells = [(row, column) for row in range(12) for column in range(12)]
    documents = [
        (f"{role}{cell}", role, str(cell))
        for cell in cells
        for role in ("train", "test")
    ]
    features = [
        (f"{role}{cell}", "phrase", f)
        for cell in cells
        for role in ("train", "test")
        for f in (cell[0], ~cell[1])
    ]
    predictions = classification.classify(
        make_df(spark, documents, DOCUMENT_SCHEMA),
        make_df(spark, features, FEATURE_SCHEMA),
    )
    assert_rows_equal(predictions, [(*document, document[2]) for document in documents])


def test_predicted_label_has_highest_brute_force_vote_total(spark):
    rng = random.Random(3)
    labels = {str(n): f"journal {int(rng.paretovariate(0.4)) % 40}" for n in range(500)}
    doc_features = {
        dkey: {int(rng.paretovariate(0.3)) % 90 for _ in range(12)} for dkey in labels
    }
    label_counts_by_feature = defaultdict(Counter)
    for dkey, features in doc_features.items():
        for feature in features:
            label_counts_by_feature[feature][labels[dkey]] += 1

    documents = make_df(
        spark,
        [(dkey, "train", label) for dkey, label in labels.items()],
        DOCUMENT_SCHEMA,
    )
    features = make_df(
        spark,
        [
            (dkey, "phrase", feature)
            for dkey in doc_features
            for feature in doc_features[dkey]
        ],
        FEATURE_SCHEMA,
    )
    for row in classification.classify(documents, features).collect():
        votes = Counter()
        for counts in map(label_counts_by_feature.get, doc_features[row.dkey]):
            votes.update(
                {
                    label: (count / (counts.total() + 3)) ** 4
                    for label, count in counts.items()
                }
            )
        assert votes[row.predicted] == pytest.approx(max(votes.values()))


def test_phrase_overlap_is_higher_within_topics(spark, sample_dir, warehouse):
    rows = estimates.keyword_topics(spark, sample_dir, warehouse.folder).collect()
    doc_phrases = {
        (row["dkey"], row["keywords_lc"])
        for row in read_table_rows(sample_dir, "pub_keywords")
    }
    doc_phrases = [
        pair for pair in doc_phrases if not set(pair) & set(brute_force.MISSING_VALUES)
    ]
    assert_rows_equal(
        [row[:2] for row in rows], Counter(dkey for dkey, _ in doc_phrases).items()
    )

    def count_equal_pairs(values):
        return sum(count * (count - 1) for count in Counter(values).values())

    doc_topics = {row.dkey: row.topic for row in rows}
    overlap = count_equal_pairs(
        (doc_topics[dkey], phrase) for dkey, phrase in doc_phrases
    ) / count_equal_pairs(doc_topics.values())
    assert overlap > 2.5 * count_equal_pairs(phrase for _, phrase in doc_phrases) / (
        len(doc_topics) * (len(doc_topics) - 1)
    )
    assert (
        set(doc_topics.values()) <= set(range(20))
        and max(Counter(doc_topics.values()).values()) < len(doc_topics) / 4
    )
    assert warehouse["topic_phrases"].read().count() == 10 * len(
        set(doc_topics.values())
    )


def test_topics_do_not_mix_unrelated_subjects(spark):
    rng = random.Random(6)
    subjects = {key(number): "abc"[number % 3] for number in range(300)}
    rows = [
        (dkey, None, f"{subject}{n}")
        for dkey, subject in subjects.items()
        for n in rng.sample(range(30), 8)
    ]
    assignments = topics.keyword_topics(
        make_keywords_df(spark, [*rows, ("lonely", None, "unheard of")]), topics=8
    ).collect()
    topic_subject_pairs = {
        (row.topic, subjects[row.dkey]) for row in assignments if row.dkey != "lonely"
    }
    assert len(assignments) == 301 and len(topic_subject_pairs) == len(
        {topic for topic, _ in topic_subject_pairs}
    )


def test_topics_are_robust_to_long_tail_phrases(spark):
    """Only 10 of each document's 1,000 phrases come from its subject's 40-phrase vocabulary; the rest are unique."""
    phrase_expr = "if(id % 1000 < 10, concat(id DIV 1000 % 3, ' ', pmod(hash(id), 40)), string(id)) AS keywords_lc"
    assignments = topics.keyword_topics(
        spark.range(600_000).selectExpr("string(id DIV 1000) AS dkey", phrase_expr),
        topics=8,
    )
    topic_subject_pairs = (
        assignments.selectExpr("topic", "int(dkey) % 3").distinct().collect()
    )
    assert len(topic_subject_pairs) == len({topic for topic, _ in topic_subject_pairs})


def collect_author_clusters(spark, metadata, keywords=()):
    """Run author disambiguation and return one set of (dkey, author) pairs per resolved person."""
    clusters = defaultdict(set)
    for row in disambiguate_authors(
        make_metadata_df(spark, metadata), make_keywords_df(spark, keywords)
    ).collect():
        clusters[row.person_id].add((row.dkey, row.author))
    return list(clusters.values())


def test_names_with_conflicting_tokens_are_not_merged(spark):
    # Fictional authors. Each of the last four pairs co-authors a paper, so both names have identical features.
    author_lists = [
        "Martin King Jr.",
        "Martin Sheen Jr.",
        "Maria Garcia Lopez",
        "Maria Torres Lopez",
        "Li Xiao Ming",
    ]
    author_lists += [
        "Li Jian Ming",
        "John A. Smith; John B. Smith",
        "J. A. Rook; J. B. Rook",
        "Al Vane Jr.; Vane, Al, Sr.",
    ]
    author_lists += ["Ida Garcia Fenn; Ida Gomez Fenn"]
    ambiguous_names = ["John Smith", "John Rook"]
    metadata = [
        {"dkey": names, "author": names, "journal": "Shared"}
        for names in author_lists + ambiguous_names
    ]
    clusters = collect_author_clusters(spark, metadata)
    assert all(
        sum(author not in ambiguous_names for _, author in cluster) <= 1
        for cluster in clusters
    )


@pytest.mark.parametrize("documents", [2, 50, 51, 500])
def test_same_name_authors_are_split_at_any_size_despite_generic_phrase(
    spark, documents
):
    journal_by_coauthor = {"Ben Rook": "Moss Letters", "Cy Vane": "Guild History"}
    metadata = [
        {
            "dkey": f"{coauthor} {n}",
            "author": f"Ada Quill; {coauthor}",
            "journal": journal,
        }
        for coauthor, journal in journal_by_coauthor.items()
        for n in range(documents)
    ]
    keywords = [(row["dkey"], None, "results") for row in metadata]
    metadata += [
        {"dkey": f"other {n}", "author": f"Eve Other{n}"}
        for n in range(documents % 2 * 300)
    ]
    clusters = collect_author_clusters(spark, metadata, keywords)
    assert all(
        {(f"{coauthor} {n}", "Ada Quill") for n in range(documents)} in clusters
        for coauthor in journal_by_coauthor
    )


@pytest.mark.parametrize(
    "catalogue, precision, recall", [("pub", 0.95, 0.85), ("supplement", 0.6, 0.75)]
)
def test_disambiguation_meets_precision_and_recall_thresholds(
    spark, sample_dir, catalogue, precision, recall
):
    metadata, keywords, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in (f"{catalogue}_metadata", f"{catalogue}_keywords", "author_labels")
    )
    metrics = evaluate_pairwise_accuracy(
        disambiguate_authors(metadata, keywords), labels
    ).first()
    assert metrics.precision > precision and metrics.recall > recall


def test_merges_name_variants_and_splits_same_name_authors(spark, any_scale):
    # Fictional authors: a chemist and a historian share a name, and one variant contains deliberate mojibake.
    chemist = [
        "Zoë Marsh; Ben Rook",
        "Dr ZOE MARSH;B. Rook",
        "Marsh, ZoÃ«; Ben Rook",
        "Z. Marsh; Rook, Ben",
    ]
    historian = ["Zoë Marsh", "Zoë Marsh et al.", "Zoë K. Marsh", "Marsh, Z."]
    metadata = [
        {"dkey": f"chemistry {n}", "author": names} for n, names in enumerate(chemist)
    ]
    metadata += [
        {"dkey": f"history {n}", "author": names, "journal": "Past"}
        for n, names in enumerate(historian)
    ]
    metadata += [
        {"dkey": "history 9", "author": "Zoe Marsh"},
        {"dkey": "other 0", "author": "Zack Marsh and B. Rook"},
    ]
    keywords = [
        {"dkey": dkey, "keywords_lc": "guilds", "keyword_score": 0.1}
        for dkey in ("history 0", "history 9")
    ]

    documents_by_person = defaultdict(set)
    for row in disambiguate_authors(
        make_metadata_df(spark, metadata), make_keywords_df(spark, keywords)
    ).collect():
        documents_by_person[row.person_id, row.person_name].add(row.dkey)
    chemistry_keys = [f"chemistry {n}" for n in range(4)]
    history_keys = [f"history {n}" for n in (0, 1, 2, 3, 9)]
    assert_rows_equal(
        [
            (name, sorted(documents))
            for (_, name), documents in documents_by_person.items()
        ],
        [
            ("Zoë Marsh", chemistry_keys),
            ("Zoë Marsh", history_keys),
            ("Ben Rook", [*chemistry_keys, "other 0"]),
            ("Zack Marsh", ["other 0"]),
        ],
    )


def test_initial_without_matching_full_name_forms_own_cluster(spark):
    assert collect_author_clusters(spark, [{"dkey": "a", "author": "Q. Vane"}]) == [
        {("a", "Q. Vane")}
    ]


def test_every_author_mention_is_assigned_a_person_id(spark, data_dir):
    rows = authors.author_disambiguation(spark, data_dir).collect()
    authors_by_doc = brute_force.authors_by_document(
        read_table_rows(data_dir, "pub_metadata")
    )
    assert {row[:2] for row in rows} == {
        (dkey, author) for dkey, names in authors_by_doc.items() for author in names
    }
    assert all(row.person_id and row.person_name is not None for row in rows)


def test_abbreviated_names_resolve_to_full_names(spark, sample_dir):
    metadata = read_table_rows(sample_dir, "pub_metadata")
    train_name_counts = Counter(
        name
        for dkey, names in brute_force.authors_by_document(metadata).items()
        if not is_held_out(dkey)
        for name in names
    )
    full_names = {}
    for row in metadata:
        if is_held_out(row["dkey"]) and row["dkey"] not in brute_force.MISSING_VALUES:
            for name in brute_force.parse_author_names(row["author"]):
                if train_name_counts[name] and re.fullmatch(
                    "[A-Z][a-z]+ [A-Z][a-z]+", name
                ):
                    abbreviated = f"{name[0]}. {name.split()[1]}"
                    row["author"], full_names[row["dkey"], abbreviated] = (
                        row["author"].replace(name, abbreviated),
                        name,
                    )

    resolved = disambiguate_authors(
        make_metadata_df(spark, metadata), Collection(spark, sample_dir).keywords
    ).collect()
    matches = [
        row.person_name.lower() == full_names[row[:2]].lower()
        for row in resolved
        if row[:2] in full_names
    ]
    assert len(matches) > 200 and statistics.fmean(matches) > 0.9
