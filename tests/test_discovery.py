"""Tests for keyword-free trend discovery.

Communities, headings and quotes are checked against pure-Python reference logic and synthetic data.
"""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import format_string, split

from feedbrief import schemas
from feedbrief.functions.language import StopWords
from feedbrief.functions.outcomes import BRIEFING_END_MARKER, BRIEFING_TOO_SHORT_MESSAGE
from feedbrief.jobs import analyse
from feedbrief.operators.communities import detect_communities
from feedbrief.operators.diversity import select_top_by_mmr
from feedbrief.operators.similarity import build_similarity_graph
from feedbrief.plans.discovery import TrendWriter
from feedbrief.plans.model_log import check_briefing_rules
from feedbrief.queries import briefings
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    column,
    read_text_files,
    create_df,
    collect_rows,
    read_table_rows,
)


def compute_modularity(
    edges: list[tuple[int, int]], community_by_node: dict[int, object]
) -> float:
    volumes = Counter(community_by_node[node] for edge in edges for node in edge)
    n_internal_edges = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    )
    return n_internal_edges / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def validate_and_score_trends(
    trend_rows: list[dict], data_dir: str
) -> tuple[float, float]:
    """Assert the chapter, heading and quote invariants, and return (coverage, modularity).

    Coverage is the fraction of linked articles assigned to a chapter. Modularity is averaged over
    reports, weighted by their number of linked articles.
    """
    stop_words = {
        row["word"].lower()
        for row in read_table_rows(data_dir, "stop_words")
        if row["lang"] == "en"
    }
    bodies = {
        (row["report_id"], row["article_no"]): row["body_en"]
        for row in plain.add_english_bodies(
            data_dir, read_table_rows(data_dir, "report_rows")
        )
        if row["body_en"] is not None
    }
    assert sorted(
        (row["report_id"], row["article_no"]) for row in trend_rows
    ) == sorted(bodies)
    n_linked = n_assigned = weighted_modularity = 0
    for report_id in {row["report_id"] for row in trend_rows}:
        rows = {
            row["article_no"]: row
            for row in trend_rows
            if row["report_id"] == report_id
        }
        terms = {
            no: set(plain.words(bodies[report_id, no])) - stop_words for no in rows
        }
        pairs = combinations(rows, 2)
        edges = [
            (a, b)
            for a, b in pairs
            if 5 * len(terms[a] & terms[b]) >= len(terms[a] | terms[b]) > 0
        ]
        chapter_by_article = {
            no: row["chapter_no"] or f"alone {no}" for no, row in rows.items()
        }
        assigned = {no for no, row in rows.items() if row["chapter_no"]}
        assert assigned == {
            no
            for a, b in edges
            if chapter_by_article[a] == chapter_by_article[b]
            for no in (a, b)
        }
        assert all(
            rows[no]["heading"] is rows[no]["quote"] is None
            for no in rows.keys() - assigned
        )

        report_doc_freq = Counter(term for no in rows for term in terms[no])
        chapters = [
            sorted(no for no in assigned if chapter_by_article[no] == chapter_no)
            for chapter_no in {chapter_by_article[no] for no in assigned}
        ]
        for chapter_no, members in enumerate(
            sorted(chapters, key=lambda members: (-len(members), members)), 1
        ):
            chapter_doc_freq = Counter(term for no in members for term in terms[no])
            freq_diff = {
                term: Fraction(report_doc_freq[term], len(rows))
                - Fraction(n, len(members))
                for term, n in chapter_doc_freq.items()
            }
            heading = sorted(freq_diff, key=lambda term: (freq_diff[term], term))[:3]
            assert all(
                (rows[no]["chapter_no"], rows[no]["heading"]) == (chapter_no, heading)
                for no in members
            )
            quotes = {
                no: rows[no]["quote"] for no in members if rows[no]["quote"] is not None
            }
            assert 1 <= len(quotes) == len(set(quotes.values())) <= 3
            for no, quote in quotes.items():
                assert quote in re.split(
                    r"(?<=[.!?])\s+", bodies[report_id, no].strip()
                )
                assert set(heading) & set(plain.words(quote))
        linked = {no for edge in edges for no in edge}
        n_linked = n_linked + len(linked)
        n_assigned = n_assigned + len(assigned)
        weighted_modularity += (
            len(linked) * compute_modularity(edges, chapter_by_article) if edges else 0
        )
    return n_assigned / n_linked, weighted_modularity / n_linked


def test_sample_reports_meet_coverage_and_modularity_thresholds(spark, sample):
    coverage, modularity = validate_and_score_trends(
        collect_rows(briefings.briefing_trend_discovery(spark, sample)), sample
    )
    assert coverage >= 0.97 and modularity >= 0.45


def test_edge_case_reports_meet_coverage_threshold(spark, odd):
    assert (
        validate_and_score_trends(
            collect_rows(briefings.briefing_trend_discovery(spark, odd)), odd
        )[0]
        >= 0.97
    )


@pytest.mark.parametrize("block_arcs", [100_000, 300])
def test_detects_planted_communities_with_single_and_multiple_blocks(spark, block_arcs):
    rng = random.Random(0)
    edges = [
        (a, b)
        for a, b in combinations(range(240), 2)
        if rng.random() < (0.3 if a % 6 == b % 6 else 0.01)
    ]
    edges_df = create_df(
        spark,
        "g string, a long, b long",
        [("big", *edge) for edge in edges] + [("pair", 1, 2)],
    )
    assignments = collect_rows(
        detect_communities(edges_df, ["g"], block_arcs, rounds=4)
    )
    community_by_node = {
        row["node"]: row["community"] for row in assignments if row["g"] == "big"
    }
    assert compute_modularity(edges, community_by_node) >= 0.9 * compute_modularity(
        edges, {node: node % 6 for node in range(240)}
    )
    assert len({row["community"] for row in assignments if row["g"] == "pair"}) == 1
    if block_arcs > len(edges):
        assert_same_rows(
            detect_communities(edges_df.repartition(5), ["g"], block_arcs), assignments
        )


def test_exact_graph_has_all_edges_and_approximate_graph_is_a_subset(spark):
    rng = random.Random(0)
    term_sets = [
        set(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(0, 15)))
        for _ in range(150)
    ]
    pairs = combinations(enumerate(term_sets), 2)
    expected_edges = {
        (1, a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= len(left | right) > 0
    }
    df = create_df(
        spark,
        "g long, no long, terms array<string>",
        [(1, no, sorted(terms)) for no, terms in enumerate(term_sets)],
    )
    assert sorted(
        build_similarity_graph(df, ["g"], 0.2, exact=True).collect()
    ) == sorted(expected_edges)
    assert (
        set()
        < set(build_similarity_graph(df, ["g"], 0.2, bands=4).collect())
        < expected_edges
    )


def test_mmr_prefers_diverse_rows_and_skips_duplicates(spark):
    rows = [
        (1, 1, 0.9, "a b c"),
        (1, 2, 0.8, "a b c d"),
        (1, 3, 0.3, "x y"),
        (1, 1, 0.7, "z"),
        (1, 4, 0.5, "a b c"),
    ]
    df = create_df(spark, "g long, no long, relevance double, text string", rows)
    df = df.withColumn("terms", split("text", " "))
    assert column(select_top_by_mmr(df, ["g"], 4, ["no"]), "no", "pick") == [1, 3, 2]


def test_synthetic_trend_without_keyword_gets_chapter_and_quotes(spark, tmp_path):
    rng = random.Random(0)
    trend_templates = [
        "Smart fridges leak recipes to strangers in {}. The fridges were recalled.",
        "A botnet floods the routers of {}. Carriers filter the botnet traffic.",
    ]
    summaries = [
        trend_templates[no % 3 > 0].format(f"town{no}")
        + f" It rained on day{rng.random()}."
        for no in range(30)
    ]
    summaries.append("The orchestra is rehearsing a symphony for spring.")
    fields = ("report_id", "article_no", "title", "summary")
    rows = [
        dict(zip(fields, (1, no, f"Story\n{no}" * (no != 2), text)))
        for no, text in enumerate(summaries, 1)
    ]
    rows = create_df(
        spark, schemas.REPORT_ROWS, [*rows, {"report_id": 2, "article_no": 1}]
    )
    inputs = (
        rows.select("report_id").distinct(),
        rows,
        create_df(spark, schemas.TRANSLATIONS, []),
        StopWords.built_in(),
    )
    trends_df = analyse.publish_discovered_trends(
        *inputs, str(tmp_path), format_string("%s.txt", "report_id")
    )

    assert column(trends_df, "chapter_no", "article_no") == [2, 1, 1] * 10 + [None]
    output_files = read_text_files(tmp_path)
    _, botnet, fridges, _ = (
        paragraph.split("\n") for paragraph in output_files["1.txt"].split("\n\n")
    )
    assert (botnet[0], fridges[0]) == (
        "1. botnet, carriers, filter",
        "2. fridges, leak, recalled",
    )
    assert all("botnet" in quote for quote in botnet[2:4]) and all(
        "fridges" in quote for quote in fridges[2:4]
    )
    flat_trend_suffix = "건이 보고서의 최근 절반에 실려, 뚜렷한 증감은 보이지 않는다."
    assert botnet[4:] == [
        "최근 사례: Story 3",
        f"추이: 그 가운데 10{flat_trend_suffix}",
    ]
    assert fridges[4:] == [
        "최근 사례: Story 1",
        f"추이: 그 가운데 5{flat_trend_suffix}",
    ]
    assert output_files["2.txt"] == BRIEFING_TOO_SHORT_MESSAGE + BRIEFING_END_MARKER
    coverage_df = spark.read.parquet(f"{tmp_path}/{analyse.TREND_COVERAGE_DIR}")
    assert sorted(coverage_df.collect()) == [(1, 31, 30, 2), (2, 0, 0, 0)]


def test_tree_reduce_keeps_quote_from_last_chunk_and_marks_new_trend_as_rising(spark):
    bodies = [f"Fridges leak recipes from kitchen{no}." for no in range(9)]
    bodies += [f"Wipers halt ports near town{no} today." for no in range(29)] + [
        "Wipers halt ports near today."
    ]
    rows = [
        (1, no, "", body)
        for no, body in zip([*range(1, 10), *range(41, 71)], bodies, strict=True)
    ]
    articles_df = create_df(
        spark, "g long, article_no long, title string, body_en string", rows
    )
    writer = TrendWriter(StopWords.built_in(), chunk_articles=10, fan_in=3)
    (briefing,) = collect_rows(
        writer(create_df(spark, "g long", [(1,)]), articles_df, ["g"])
    )
    _, wipers, fridges = briefing["response"].split("\n\n")
    assert briefing["n_levels"] == 3 and wipers.splitlines()[2] == f"- {bodies[-1]}"
    assert (
        wipers.endswith("줄고 있다.")
        and fridges.endswith("늘고 있다.")
        and "사례" not in briefing["response"]
    )


@pytest.mark.parametrize(
    "query", [briefings.trend_briefing_generated, briefings.briefing_reduce_rounds]
)
def test_offline_briefings_report_correct_counts_and_follow_prompt_rules(
    spark, sample, query
):
    briefing_rows = collect_rows(query(spark, sample))
    assert len(briefing_rows) == len(
        {row["report_id"] for row in read_table_rows(sample, "report_rows")}
    )
    rows_with_chapters = [
        row
        for row in briefing_rows
        if not row["text"].startswith(BRIEFING_TOO_SHORT_MESSAGE)
    ]
    assert len(rows_with_chapters) > len(briefing_rows) / 2
    for row in rows_with_chapters:
        chapter_sizes = [
            int(size)
            for size in re.findall(r"(?m)^\d+\. .*\n.* (\d+)건이며", row["text"])
        ]
        assert list(map(int, re.findall(r"\d+", row["text"])[:3])) == [
            row["n_articles"],
            sum(chapter_sizes),
            len(chapter_sizes),
        ]

    # Quotes stay in English, so strip them and check the rules against the generated text only.
    generated_texts = {
        row["report_id"]: re.sub(r"(?m)^- .*", "", row["text"])
        for row in rows_with_chapters
    }
    model_calls = [
        {"call_id": report_id, "task": "briefing", "response": text}
        for report_id, text in generated_texts.items()
    ]
    assert set(
        column(
            check_briefing_rules(create_df(spark, schemas.MODEL_CALLS, model_calls)),
            "passed",
        )
    ) == {True}
