import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedbrief.llm import embedding_dedup, top_k
from feedbrief.llm.embedding_dedup import embedding_duplicates
from feedbrief.llm.top_k import quantize, top_inner_products
from tests.llm.support import EMBEDDINGS_SCHEMA, compute_component_ids
from tests.support import column, create_df, collect_rows

INVALID_VECTORS = [
    None,
    [1.0, None, 0.0, 0.0],
    [math.nan] * 4,
    [math.inf, 0.0, 0.0, 0.0],
]


@pytest.mark.parametrize("cell_rows, block_rows", [(8, 16), (512, 1024)])
def test_duplicates_match_brute_force_across_cell_boundaries(
    spark, many_tasks, cell_rows, block_rows
):
    rng = np.random.default_rng(cell_rows)
    points = np.vstack(
        [rng.normal(size=(300, 4)), 1 + rng.normal(size=(60, 4)) / 8, np.ones((30, 4))]
    ).astype(np.float32)
    labels = rng.integers(2, size=len(points)).tolist()
    singletons = (
        [(vector, 0) for vector in [*INVALID_VECTORS, [], [0.0] * 4] * 2]
        + [([1.0] * 4, None)] * 2
        + [([1.0] * 5, 0)]
    )
    rows = [
        (i, vector, label)
        for i, (vector, label) in enumerate(
            [*zip(points.tolist(), labels), *singletons]
        )
    ]

    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    edges = [
        (i, j)
        for i, j in combinations(range(len(points)), 2)
        if labels[i] == labels[j] and unit_vectors[i] @ unit_vectors[j] >= 0.98
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    component_ids = compute_component_ids(range(len(rows)), edges)
    result_df = embedding_duplicates(
        create_df(spark, EMBEDDINGS_SCHEMA, rows).repartition(3),
        cell_rows=cell_rows,
        block_rows=block_rows,
        max_cells=None,
    )
    assert collect_rows(result_df, "vec_id") == [
        {
            "vec_id": i,
            "n_links": degrees[i],
            "component_id": component_ids[i],
            "kept": component_ids[i] == i,
        }
        for i in component_ids
    ]


@pytest.mark.parametrize("max_cells, least_recall", [(None, 1.0), (5, 0.99)])
def test_recall_of_pairs_just_above_threshold_in_64_dimensions(
    spark, max_cells, least_recall
):
    originals, noise = np.random.default_rng(0).normal(size=(2, 1500, 64))
    near_duplicates = (
        originals
        + 0.19
        * noise
        * (np.linalg.norm(originals, axis=1) / np.linalg.norm(noise, axis=1))[:, None]
    )
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(np.vstack([originals, near_duplicates]).tolist())
    ]
    result_df = embedding_duplicates(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), cell_rows=100, max_cells=max_cells
    )
    assert (
        result_df.filter("n_links = 1 AND component_id = vec_id - 1500").count()
        >= least_recall * 1500
    )


@pytest.mark.parametrize("n_pairs", [2500, 10_000])
def test_probes_few_cells_with_high_recall_in_768_dimensions(
    spark, monkeypatch, n_pairs
):
    def compare_spy(assigned_df, *args):
        avg_cells_probed.append(assigned_df.selectExpr("avg(size(cells))").first()[0])
        return original_compare(assigned_df, *args)

    avg_cells_probed = []
    original_compare = embedding_dedup._compare
    monkeypatch.setattr(embedding_dedup, "_compare", compare_spy)
    originals, noise = np.random.default_rng(0).standard_normal(
        (2, n_pairs, 768), np.float32
    )
    points = pa.array(list(np.vstack([originals, originals + 0.18 * noise])))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "embedding": points})
    )
    result_df = embedding_duplicates(embeddings_df, label=None)
    assert (
        result_df.filter(f"component_id = vec_id - {n_pairs}").count() >= 0.98 * n_pairs
        and avg_cells_probed[0] <= 5
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    vectors = [[3.0, 0.0, 0.0, 0.0], [49.0, 7.0, 7.0, 1.0], [49.0, -7.0, -7.0, -1.001]]
    result_df = embedding_duplicates(
        create_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [(i, vector, 0) for i, vector in enumerate(vectors)],
        )
    )
    assert column(result_df, "component_id", "vec_id") == [0, 0, 2]


@pytest.mark.parametrize("seed, candidate_rows", [(2, 40), (3, 3), (1, 4096)])
def test_top_k_scores_match_brute_force(spark, many_tasks, seed, candidate_rows):
    rng = np.random.default_rng(seed)
    valid_vectors = rng.normal(size=(120, 4)).astype(np.float32).tolist()
    valid_vectors += (
        [[0.0] * 4] * 8
        + [[2.0, 2.0, -2.0, 2.0]] * 20
        + [[], [-1.0], [3e6, 3e6 + 1, 0.25, 0.0], [3e6, 3e6, 0.5, 0.0]] * 2
    )
    quantized = [[math.floor(256 * x) for x in vector] for vector in valid_vectors]
    expected = []
    for query_id in range(0, len(quantized), 2):
        scores = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], v)), i)
            for i, v in enumerate(quantized)
            if i != query_id
        )
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)
        ]

    vectors_df = quantize(
        create_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [(i, v, None) for i, v in enumerate([*valid_vectors, *INVALID_VECTORS])],
        )
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 5, 30, candidate_rows
    )
    assert [
        tuple(row.values()) for row in collect_rows(result_df, "query_id", "rank")
    ] == expected


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = quantize(
        create_df(
            spark, EMBEDDINGS_SCHEMA, [(0, [1.0], 0), (1, [-0.001], 0), (2, [0.5], 0)]
        )
    )
    assert column(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df), "score", "rank"
    ) == [256 * 128, -256]


def test_large_vectors_raise_only_when_result_overflows_int64(spark):
    def get_top_matches(*embeddings: list[float]) -> list[tuple[int, int]]:
        vectors_df = quantize(
            create_df(
                spark,
                EMBEDDINGS_SCHEMA,
                [(i, vector, 0) for i, vector in enumerate(embeddings)],
            )
        )
        rows = collect_rows(
            top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=2), "rank"
        )
        return [(row["vec_id"], row["score"]) for row in rows]

    cancelling_vectors = [[2.0**100, residual, -(2.0**100)] for residual in range(30)]
    assert get_top_matches([1, 1, 1], [1e7, 0, 0], [-1e30], *cancelling_vectors) == [
        (1, 655_360_000_000),
        (32, 29 << 16),
    ]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        get_top_matches([1.0], [1e30])


def test_cutoff_prunes_most_lists_from_second_pass_even_with_duplicates(
    spark, monkeypatch
):
    second_pass_counts = []
    original_collect = top_k._collected
    monkeypatch.setattr(
        top_k,
        "_collected",
        lambda *args: second_pass_counts.append(args[0].count())
        or original_collect(*args),
    )
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(2000, 16)), np.ones((1000, 16))]
    ).astype(np.float32)
    vectors_df = quantize(
        create_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [(i, vector, 0) for i, vector in enumerate(points.tolist())],
        )
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, candidate_rows=100
    )
    quantized = np.floor(256 * points.astype(float)).astype(np.int64)
    expected = np.argsort(
        np.diag([1 << 60] * 3000)[::10] - quantized[::10] @ quantized.T, kind="stable"
    )[:, :5]
    assert column(result_df, "vec_id", "query_id", "rank") == expected.ravel().tolist()
    assert second_pass_counts[0] <= 0.03 * 300 * 30
