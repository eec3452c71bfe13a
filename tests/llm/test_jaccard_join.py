import random
import re
from collections import Counter
from itertools import combinations

import pytest

from feedbrief.llm import jaccard_join
from feedbrief.llm.jaccard_join import near_duplicate_groups, find_similar_pairs
from feedbrief.llm.shingles import ShingleSimilarity
from tests.llm.support import make_documents_df, compute_component_ids, words
from tests.support import column, collect_rows


def brute_force_shingles_and_edges(texts):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {" ".join(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
            if tokens
            else set()
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return shingle_sets, edges


def brute_force_components(texts):
    shingle_sets, edges = brute_force_shingles_and_edges(texts)
    component_ids = compute_component_ids(range(len(texts)), edges)
    return [
        {"doc_id": i, "n_shingles": len(shingles), "component_id": component_ids[i]}
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = words(rng, 1)[0]
    return edited


def generate_near_duplicate_texts(rng):
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É x",
        "é x",
        "a\xa0b",
        "a b",
        "ha " * 9,
        "ha " * 50,
    ]
    shared_prefix = words(rng, 90)
    base_words = words(rng, 120)
    chain_words = words(rng, 400)
    texts += [
        " ".join(shared_prefix + words(rng, rng.randrange(5, 40))) for _ in range(40)
    ]
    texts += [
        " ".join(apply_random_edits(rng, base_words, rng.randint(1, 4)))
        for _ in range(50)
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 200, 10)]
    threshold_words = words(rng, 104)
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:79]),
        " ".join(threshold_words[26:]),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 75, 100])
@pytest.mark.parametrize("borders", [(), (1,), (2, 4)])
def test_similar_sets_share_a_signature_within_size_bounds(percent, borders):
    rng = random.Random(percent)
    similarity = ShingleSimilarity(percent, class_borders=borders)
    n_similar = 0
    for _ in range(150):
        universe = rng.sample(range(10**9), rng.choice([2, 5, 9, 20, 45, 140]))
        token_sets = [
            set(rng.sample(universe, rng.randint(len(universe) // 2, len(universe))))
            for _ in range(6)
        ]
        frequency = Counter(token for tokens in token_sets for token in tokens)
        sorted_tokens = [
            sorted(
                (t for t in tokens if frequency[t] > 1), key=lambda t: (frequency[t], t)
            )
            for tokens in token_sets
        ]
        signatures = [
            similarity.signatures(shared, [frequency[t] for t in shared], len(tokens))
            for shared, tokens in zip(sorted_tokens, token_sets)
        ]
        for (a, bounds_a), (b, bounds_b) in combinations(
            zip(token_sets, signatures), 2
        ):
            if 100 * len(a & b) >= percent * len(a | b):
                n_similar += 1
                assert any(
                    bounds_a[s] >= len(b) and bounds_b[s] >= len(a)
                    for s in bounds_a.keys() & bounds_b.keys()
                )
    assert n_similar > 100


def test_indexes_frequent_tokens_in_pairs_and_rare_tokens_individually():
    tokens = list(range(1000, 1100))
    assert set(ShingleSimilarity().signatures(tokens, [2] * 100, 100)) == set(
        tokens[:26]
    )
    assert not set(ShingleSimilarity().signatures(tokens, [500] * 100, 100)) & set(
        tokens
    )


@pytest.mark.parametrize("borders", [(32,), (2, 8)])
def test_groups_match_brute_force(spark, many_tasks, borders):
    texts = generate_near_duplicate_texts(random.Random(borders[0]))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts, 4), ShingleSimilarity(class_borders=borders)
    )
    assert collect_rows(groups_df, "doc_id") == brute_force_components(texts)


def test_pairs_and_link_counts_match_brute_force_with_tiled_posting_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE_POSTINGS", 8)
    texts = generate_near_duplicate_texts(random.Random(0))
    texts += texts[:30]
    shingle_sets, edges = brute_force_shingles_and_edges(texts)
    representatives = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)

    result = find_similar_pairs(make_documents_df(spark, texts, 4))
    assert column(result.members, "representative", "doc_id") == representatives
    assert [tuple(row.values()) for row in collect_rows(result.pairs, "a", "b")] == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if representatives[a] == a and representatives[b] == b
    ]
    assert column(result.link_counts(), "n_links", "doc_id") == [
        degrees[i] for i in range(len(texts))
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda pairs_df, *args: candidate_counts.append(pairs_df.count())
        or original_verify(pairs_df, *args),
    )
    base_words = words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, base_words, 2)) for _ in range(600)]
    assert set(
        column(near_duplicate_groups(make_documents_df(spark, texts)), "component_id")
    ) == {0}
    assert sum(candidate_counts) < 20 * len(texts)


@pytest.mark.parametrize("n_docs", [200, 800])
def test_comparisons_scale_linearly_for_templated_documents(spark, monkeypatch, n_docs):
    rng = random.Random(6)
    candidate_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda pairs_df, *args: candidate_counts.append(pairs_df.count())
        or original_verify(pairs_df, *args),
    )
    template_slots = [words(rng, 1 + (position % 10 == 5)) for position in range(200)]
    texts = [" ".join(map(rng.choice, template_slots)) for _ in range(n_docs)]
    assert collect_rows(
        near_duplicate_groups(make_documents_df(spark, texts)), "doc_id"
    ) == brute_force_components(texts)
    assert sum(candidate_counts) < 4 * n_docs
