"""Test the distributed operators against reference implementations, including skewed groups split across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc_nulls_last, row_number

from feedbrief.operators.components import connected_components, update_components
from feedbrief.operators.cover import greedy_set_cover
from feedbrief.operators.packing import concat_texts_by_group, pack_chunks
from feedbrief.operators.pagerank import pagerank
from feedbrief.operators.ranking import (
    keep_first,
    add_row_number,
    sort_into_slices,
    top_per_group,
)
from feedbrief.operators.runs import find_consecutive_runs
from feedbrief.operators.similarity import find_nearest_sets
from tests import brute_force as plain
from tests.brute_force import group_rows
from tests.support import assert_same_rows, column, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: half of the rows are in one group, and most of those have a null value."""
    return spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 37) AS g", "if(id % 5 = 0, id % 11, NULL) AS v"
    )


def test_row_numbering_matches_window_function(lopsided):
    order_by = [desc_nulls_last("v"), "id"]
    expected_df = lopsided.withColumn(
        "n", row_number().over(Window.partitionBy("g").orderBy(*order_by))
    )
    assert_same_rows(
        add_row_number(lopsided, ["g"], order_by, "n"), collect_rows(expected_df)
    )
    assert_same_rows(
        top_per_group(lopsided, ["g"], order_by, 1500, "n"),
        collect_rows(expected_df.filter("n <= 1500")),
    )


def test_row_numbers_are_stable_after_executor_loss(spark, lopsided):
    result_df = add_row_number(lopsided, ["g"], ["v"], "n")
    expected = collect_rows(result_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df.select("*"), expected)


def test_skewed_group_is_split_into_balanced_slices(lopsided):
    assert (
        max(
            column(
                sort_into_slices(lopsided, ["g", "v", "id"]).groupBy("_slice").count(),
                "count",
            )
        )
        < 4000 / 5
    )


def test_keep_first_preserves_nulls_in_first_row(spark):
    rows = [("a", 2, "later"), ("a", 1, None), ("A", 3, "x"), (None, 4, "y")]
    df = create_df(spark, "k string, at long, v string", rows)
    deduped_df = keep_first(df, ["k"], ["at"])
    assert column(deduped_df, "v", "at") == [None, "x", "y"]
    assert_same_rows(
        keep_first(deduped_df.union(df).repartition(3), ["k"], ["at"]),
        collect_rows(deduped_df),
    )


@pytest.mark.parametrize("max_group_rows", [10_000, 10], ids=["whole", "sliced"])
def test_find_consecutive_runs(spark, chance, max_group_rows):
    histories = {
        "steady": ["a"] * 150 + [None] * 3,
        "flapping": ["a", "b"] * 40,
        "random": chance.choices([None, "a", "a", "a"], k=120),
        "single": ["a"],
    }
    events = [
        (key, time, state, f"{key} {time}")
        for key in histories
        for time, state in enumerate(histories[key])
    ]
    expected = []
    for key, states in histories.items():
        events_by_time = {
            time: {"time": time, "note": f"{key} {time}"} for time in range(len(states))
        }
        for run_no, (state, run) in enumerate(
            groupby(events_by_time, states.__getitem__), 1
        ):
            times = list(run)
            boundaries = {
                "first": events_by_time[times[0]],
                "before": events_by_time.get(times[0] - 1),
                "after": events_by_time.get(times[-1] + 1),
            }
            expected.append(
                {"key": key, "state": state, "run_no": run_no, "n_rows": len(times)}
                | boundaries
            )
    df = create_df(
        spark,
        "key string, time long, state string, note string",
        chance.sample(events, len(events)),
    )
    assert_same_rows(
        find_consecutive_runs(
            df, ["key"], ["time"], ["state"], ["note"], max_group_rows
        ),
        expected,
    )


@pytest.mark.parametrize("batch_edges", [10_000, 3])
def test_connected_components(spark, chance, set_conf, batch_edges):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_edges)})
    chain_nodes = chance.sample(range(300), 300)
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    random_edges = [
        (chance.randrange(-150, 0), chance.randrange(-150, 0)) for _ in range(70)
    ]
    edges = [
        (a, b)
        for a, b in [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *random_edges]
        if a != b
    ]
    labels_df = connected_components(
        create_df(spark, "a long, b long", [*edges, (5000, 5000), (5001, None)])
    )
    components = group_rows(collect_rows(labels_df), lambda row: row["component"])
    assert {
        frozenset(row["node"] for row in rows) for rows in components.values()
    } == plain.components(edges)
    assert all(
        label == min(row["node"] for row in rows) for label, rows in components.items()
    )


def test_connected_components_deduplicates_nodes_across_partitions(spark):
    labels_df = connected_components(
        spark.range(8, numPartitions=4).selectExpr("2L AS a", "1L AS b")
    )
    assert sorted(labels_df.collect()) == [(1, 1), (2, 1)]


def test_pagerank_with_hub_cycle_and_dangling_nodes(spark):
    nodes = [f"n{i}" for i in range(30)]
    edges = [(node, "n0", 1) for node in nodes[5:25]]
    edges += [("n1", "n2", 1), ("n2", "n1", 4), ("n2", "n0", 1), ("n5", "n1", 3)]
    edges_df = create_df(spark, "src string, dst string, weight long", edges)
    scores_df = pagerank(create_df(spark, "node string", zip(nodes)), edges_df)
    assert dict(scores_df.collect()) == pytest.approx(
        plain.pagerank(nodes, edges), rel=5e-4
    )


@pytest.mark.parametrize("contenders", [3, 16])
def test_greedy_set_cover(spark, chance, contenders):
    memberships = {
        (f"s{chance.randrange(20)}", chance.randrange(40)) for _ in range(200)
    } | {("a", 0), ("b", 0)}
    selected_sets = greedy_set_cover(
        create_df(spark, "name string, item long", memberships), 8, contenders
    )
    assert selected_sets == plain.greedy_cover(memberships, 8)


@pytest.mark.parametrize("segment_rows", [1, 3, 25, 10_000])
def test_pack_chunks_matches_greedy_packing_for_any_segment_size(
    spark, chance, segment_rows
):
    texts = [
        (group, no, "🚨" * chance.choice([0, 1, 2, 5, 9, 9, 19, 20, 21, 50]))
        for group, size in enumerate([1, 2, 200])
        for no in sorted(chance.sample(range(-20, 300), size))
    ]
    expected = []
    for group, members in group_rows(texts, lambda row: row[0]).items():
        chunks = []
        for _, no, text in members:
            if not chunks or len("||".join([*chunks[-1].values(), text])) > 20:
                chunks.append({})
            chunks[-1][no] = text
        expected += [
            {
                "g": group,
                "chunk_no": chunk_no,
                "n_chunks": len(chunks),
                "first_no": min(chunk),
                "last_no": max(chunk),
            }
            | {"n_texts": len(chunk), "text": "||".join(chunk.values())}
            for chunk_no, chunk in enumerate(chunks, 1)
        ]
    df = create_df(
        spark, "g long, no long, text string", chance.sample(texts, len(texts))
    )
    assert_same_rows(pack_chunks(df, ["g"], "||", 20, segment_rows), expected)
    expected_texts = [
        "||".join(chunk["text"] for chunk in expected if chunk["g"] == group)
        for group in range(3)
    ]
    assert (
        column(concat_texts_by_group(df, ["g"], "||", segment_rows), "text", "g")
        == expected_texts
    )


def test_find_nearest_sets_approximates_exact_result_regardless_of_partitioning(
    spark, chance, monkeypatch
):
    def make_random_set():
        return {
            f"w{int(chance.paretovariate(0.6))}" for _ in range(chance.randrange(12))
        }

    duplicates = [{"same", "words"}] * 60
    near_duplicates = [{"a", "b", "c", f"own{i}"} for i in range(150)]
    boundary_cases = [{f"x{i}" for i in range(size)} for size in (3, 10, 11, 400, 401)]
    large_group = (
        [make_random_set() for _ in range(400)]
        + duplicates
        + near_duplicates
        + boundary_cases
    )
    groups = {
        0: chance.sample(large_group, len(large_group)),
        1: [make_random_set() for _ in range(30)],
        2: duplicates[:1],
    }
    expected = []
    for group, sets in groups.items():
        for no, terms in enumerate(sets):
            candidates = [
                (other_no, other)
                for other_no, other in enumerate(sets)
                if other and other_no != no
            ]
            ranked = sorted(
                (-len(terms & other) / len(terms | other), other_no)
                for other_no, other in candidates
            )
            expected += [
                {
                    "g": group,
                    "no": no,
                    "other_no": other_no,
                    "similarity": -neg_similarity,
                    "rank": rank,
                }
                for rank, (neg_similarity, other_no) in enumerate(ranked[:3], 1)
                if -neg_similarity >= 0.3
            ]
    rows = [
        (group, no, sorted(terms))
        for group, sets in groups.items()
        for no, terms in enumerate(sets)
    ]
    df = create_df(spark, "g long, no long, terms array<string>", rows)
    approximate = collect_rows(find_nearest_sets(df, ["g"], 3, 0.3))
    for row in approximate:
        terms, other = groups[row["g"]][row["no"]], groups[row["g"]][row["other_no"]]
        assert (
            row["no"] != row["other_no"]
            and row["similarity"] == len(terms & other) / len(terms | other) >= 0.3
        )
    assert_same_rows(find_nearest_sets(df, ["g"], 3, 0.3, exact=True), expected)
    assert sum(row["similarity"] for row in approximate) >= 0.97 * sum(
        row["similarity"] for row in expected
    )
    monkeypatch.setattr("feedbrief.operators.similarity._STRETCH_ROWS", 7)
    assert_same_rows(find_nearest_sets(df.repartition(5), ["g"], 3, 0.3), approximate)


def test_update_components_merges_extends_and_creates_components(spark, many_tasks):
    initial_labels = {2: 2, 3: 2, 5: 5, 6: 5, 8: 8, 9: 8, 20: 20, 21: 20}
    components_df = spark.createDataFrame(
        list(initial_labels.items()), "node long, component long"
    )
    edges_df = spark.createDataFrame(
        [(3, 6), (9, 1), (9, 1), (20, 21), (31, 30), (40, 40)], "a long, b long"
    )
    expected = {
        1: 1,
        8: 1,
        9: 1,
        2: 2,
        3: 2,
        5: 2,
        6: 2,
        20: 20,
        21: 20,
        30: 30,
        31: 30,
    }
    assert sorted(update_components(components_df, edges_df).collect()) == sorted(
        expected.items()
    )
    assert sorted(
        update_components(components_df, edges_df.limit(0)).collect()
    ) == sorted(initial_labels.items())
