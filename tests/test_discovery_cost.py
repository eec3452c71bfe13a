"""Tests that medium-sized reports avoid extra shuffles and produce the same trends as the distributed path."""

import random
import uuid
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from feedbrief.operators import communities, similarity
from feedbrief.plans import discovery
from tests.support import create_df


def collect_and_count_jobs(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return sorted(build_df().collect()), len(
            sc.statusTracker().getJobIdsForGroup(job_group)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_small_graph_avoids_per_round_jobs_and_matches_distributed_communities(
    spark, monkeypatch
):
    rng = random.Random(1)
    pairs = combinations(range(-150, 150, 3), 2)
    edges = [
        ("big", a, b)
        for a, b in pairs
        if rng.random() < (0.3 if a % 4 == b % 4 else 0.03)
    ]
    edges_df = create_df(
        spark,
        "g string, a long, b long",
        [*edges, ("path", 1, 2), ("path", 2, 3), (None, 1, 2)],
    )
    assignments, n_jobs = collect_and_count_jobs(
        spark, lambda: communities.detect_communities(edges_df, ["g"], 200, rounds=3)
    )
    assert n_jobs < 15 and len(assignments) == 103
    monkeypatch.setattr(communities, "_TASK_BLOCKS", 1)
    assert (
        sorted(communities.detect_communities(edges_df, ["g"], 200, rounds=3).collect())
        == assignments
    )


def test_medium_group_avoids_pair_shuffle_and_matches_distributed_edges(
    spark, monkeypatch, capsys
):
    rng = random.Random(1)
    keys = [
        (group, 7 * no - 500)
        for group, size in enumerate([300, 20, 2, 1])
        for no in range(size)
    ]
    rows = [
        (*key, rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(0, 12)))
        for key in keys
    ]
    df = create_df(spark, "g long, no long, terms array<string>", rows)
    monkeypatch.setattr(similarity, "_STEP_TERMS", 5000, raising=False)
    edges_df = similarity.build_similarity_graph(df, ["g"], 0.2)
    edges_df.explain()
    assert "Join" not in capsys.readouterr().out
    monkeypatch.setattr(similarity, "_STRETCH_ROWS", 7)
    assert (
        []
        != sorted(edges_df.collect())
        == sorted(similarity.build_similarity_graph(df, ["g"], 0.2).collect())
    )


def test_chapter_profiles_explode_terms_at_most_once(spark, capsys):
    rows = [
        (1, 1, 2, ["botnet", "news"]),
        (1, 1, 2, ["botnet", "router"]),
        (1, None, None, ["news"]),
    ]
    assignments_df = create_df(
        spark, "g long, chapter_no long, n_members long, terms array<string>", rows
    )
    chapters_df = discovery._build_chapter_profiles(assignments_df, ["g"])
    chapters_df.explain()
    assert capsys.readouterr().out.count("explode(terms") <= 1
    assert chapters_df.first()["heading"] == ["botnet", "router", "news"]
