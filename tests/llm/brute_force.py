"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def jaccard(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return intersection_size and intersection_size / (
        len(a) + len(b) - intersection_size
    )


def cluster_by_similarity(sets: dict, threshold: float) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(sets, 2)
        if jaccard(sets[a], sets[b]) >= threshold
    )
    return find_component_roots(sets, edges)


def character_shingles(line: str, width: int = 8) -> set[str]:
    return {
        line[start : start + width] for start in range(max(len(line) - width + 1, 1))
    }


def deduplicate_lines(texts: dict[int, str | None]) -> dict[int, str | None]:
    lines = {
        (doc_id, i): line
        for doc_id, text in texts.items()
        for i, line in enumerate((text or "").split("\n"))
    }
    roots = cluster_by_similarity(
        {key: character_shingles(line) for key, line in lines.items() if line.strip()},
        0.8,
    )
    duplicates = {key for key in roots if roots[key] != key}
    return {
        doc_id: text
        and "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) not in duplicates
        )
        for doc_id, text in texts.items()
    }


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def near_duplicates(texts: dict[int, str | None]) -> set[tuple]:
    shingles = {doc_id: word_shingles(text) for doc_id, text in texts.items()}
    return {
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in cluster_by_similarity(shingles, 0.75).items()
    }


def ngram_counts(text: str) -> Counter:
    padded_words = [
        f" {''.join(chars)} "
        for is_word, chars in groupby(text.lower(), str.isalpha)
        if is_word
    ]
    ngrams = (
        word[start : start + n]
        for word in padded_words
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def compute_mixture_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(weight * budget_per_weight)
                for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def is_valid_pii(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if pii_type == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def find_seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid_pii(pii_type, match[0])
    ]


def match_licences(
    text: str | None, templates: Iterable[tuple[str, str]], threshold: float
) -> tuple:
    def tokenize(raw_text: str) -> list[str]:
        return re.findall(r"[^\W_]+", raw_text.lower().replace("licenc", "licens"))

    tokens = tokenize(text or "")
    spans = {(0, len(tokens))}
    for separator in (r"\n\s*\n", "\n", r"\n|[.!?]\s"):
        spans.update(
            pairwise(
                accumulate(
                    (
                        len(tokenize(segment))
                        for segment in re.split(separator, text or "")
                    ),
                    initial=0,
                )
            )
        )
    candidates = []
    for name, template in templates:
        length, template_bigrams = len(tokenize(template)), set(
            pairwise(tokenize(template))
        )
        for start, end in spans | {
            (start, start + length) for start in range(len(tokens) - length + 1)
        }:
            bigrams = set(pairwise(tokens[start:end]))
            candidates.append(
                (
                    -2
                    * len(bigrams & template_bigrams)
                    / (len(bigrams) + len(template_bigrams)),
                    start - end,
                    name,
                    start,
                    end,
                )
            )
    selected = []
    for neg_score, _, name, start, end in sorted(
        match for match in candidates if -match[0] >= threshold
    ):
        positions = set(range(start, end))
        if all(
            2 * len(positions & selected_positions) <= len(positions)
            for _, _, selected_positions in selected
        ):
            selected.append((neg_score, name, positions))
    matches = sorted(match[:2] for match in selected)
    return (
        (matches[0][1], -matches[0][0], sorted({name for _, name in matches}))
        if matches
        else (None, None, [])
    )


def find_nearest_neighbours(
    costs: np.ndarray, query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return each query's top-k (query, rank, candidate, cost) rows from a pairwise cost matrix indexed by vector ID."""
    rows = []
    for query_id in query_ids:
        candidates = [
            vec_id
            for vec_id in np.argsort(costs[query_id], kind="stable").tolist()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, costs[query_id, vec_id].item())
            for rank, vec_id in enumerate(candidates[:k], start=1)
        ]
    return rows
