"""Tests that run queries on small synthetic datasets and compare them with hand-computed results."""

import math
from datetime import date

import pytest

from feedbrief.queries import briefings, collection, feeds, reports, store, trends
from tests.support import parse_timestamp, collect_rows, write_dataset

KEYWORDS = [
    ("Worm", "malware"),
    ("leak", "privacy"),
    ("data leak", "privacy"),
    ("spy", None),
]


def articles(*rows: tuple) -> list[dict]:
    """Build article rows from ``(month-day, title[, summary[, source]])``, collected and published in input order."""
    return [
        {
            "article_id": i,
            "collection_date": day(month_day),
            "collected_at": parse_timestamp(f"2024-{month_day}T00:{i:02}"),
        }
        | {"published_at": parse_timestamp(f"2024-{month_day}T00:{i:02}")}
        | dict(zip(["title", "summary", "source"], text_fields))
        for i, (month_day, *text_fields) in enumerate(rows)
    ]


def make_feed_entries(feed_pos: int, **links_by_day: str) -> list[dict]:
    """Build feed entry rows from keyword arguments: ``d3="ab"`` means the feed listed links a and b on January 3."""
    return [
        {
            "entry_id": hash((feed_pos, int(day_key[1:]), entry_pos)),
            "feed_pos": feed_pos,
            "entry_pos": entry_pos,
        }
        | {
            "collected_at": parse_timestamp(f"2024-01-{int(day_key[1:]):02}"),
            "link": link.strip(),
        }
        for day_key, links in links_by_day.items()
        for entry_pos, link in enumerate(links)
    ]


def day(month_day: str) -> date:
    return date.fromisoformat(f"2024-{month_day}")


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, columns: str, **tables) -> list[tuple]:
        df = query(spark, write_dataset(tmp_path, **({"keywords": KEYWORDS} | tables)))
        return [
            tuple(row.values())
            for row in collect_rows(
                df.select(*columns.split()).orderBy(*columns.split())
            )
        ]

    return run_query


def test_keyword_bursts(result):
    no_keyword_rows = [
        (f"01-{number:02}", f"weather {number}") for number in (1, 2, 3, 4, 5, 6, 9)
    ]
    baseline_rows = [
        ("01-01", "worm old"),
        *(("01-02", f"spy {number}") for number in range(8)),
    ]
    burst_rows = [
        ("01-10", title)
        for title in ("worm old", "worm 1", "worm 2", "spy a", "spy b", "leak")
    ]
    actual = result(
        trends.keyword_bursts,
        "keyword collection_date n_stories baseline score",
        articles=articles(*no_keyword_rows, *baseline_rows, *burst_rows),
    )
    assert actual == [
        (
            "worm",
            day("01-10"),
            2,
            pytest.approx(1 / 7),
            pytest.approx((13 / 7) / math.sqrt(8 / 7)),
        )
    ]


def test_keyword_weekly_trends(result):
    rows = articles(
        ("01-01", "worm"),
        ("01-07", "worm"),
        ("01-07", "weather"),
        ("01-15", "worm"),
        ("01-15", "spy worm"),
    )
    columns = "week_start keyword n_stories share delta week_rank"
    assert result(
        trends.keyword_weekly_trends,
        columns,
        articles=rows,
        keywords=[("worm", None), ("spy", None)],
    ) == [
        (day("01-01"), "spy", 0, 0.0, None, 2),
        (day("01-01"), "worm", 1, 0.5, None, 1),
        (day("01-08"), "spy", 0, None, 0, 1),
        (day("01-08"), "worm", 0, None, -1, 1),
        (day("01-15"), "spy", 1, 0.5, 1, 2),
        (day("01-15"), "worm", 2, 1.0, 2, 1),
    ]


def test_keyword_cooccurrence(result):
    rows = articles(
        ("01-01", "worm data", "leak"),
        ("01-02", "worm data", "spy"),
        ("01-02", "leak"),
        ("01-02", "weather"),
    )
    assert result(
        trends.keyword_cooccurrence,
        "keyword_a keyword_b n_both n_a n_b lift",
        articles=rows,
    ) == [
        ("data leak", "worm", 1, 1, 1, 3.0),
        ("leak", "worm", 1, 2, 1, 1.5),
    ]


def test_theme_rollup(result):
    domestic = "a.kr.example"
    international = "KR.EXAMPLE"
    rows = articles(
        ("01-01", "worm", "", domestic),
        ("01-02", "worm", "", international),
        ("01-02", "spy", "", domestic),
        ("01-03", "data leak"),
    )
    assert result(
        trends.theme_rollup, "scope theme n_stories n_sources share", articles=rows
    ) == [
        ("all", "malware", 1, 2, 1 / 3),
        ("all", "privacy", 1, 0, 1 / 3),
        ("domestic", "malware", 1, 1, 0.5),
        ("international", "malware", 1, 1, 0.5),
        ("international", "privacy", 1, 0, 0.5),
    ]


def test_run_counts(result):
    rows = articles(
        ("01-01", "a"),
        ("01-01", "a"),
        ("01-01", "b"),
        ("01-02", "a"),
        ("01-09", "c"),
        ("01-09", "b"),
    )
    actual = result(
        reports.run_counts,
        "run_date n_stored n_stories n_new days_loaded window_rows report_size",
        articles=rows,
    )
    assert [row[1:] for row in actual] == [
        (3, 2, 2, 1, 3, 2),
        (1, 1, 0, 2, 4, 2),
        *[(0, 0, 0, 2, 4, 2)] * 6,
        (2, 2, 1, 2, 3, 3),
    ]


def test_report_changes(result):
    earlier_rows = [
        ("02-18", "too old"),
        ("02-19", "gone"),
        ("02-20", "edited", "first"),
        ("02-26", "shared day"),
    ]
    rows = articles(
        *earlier_rows,
        ("03-01", "edited", "second"),
        ("03-04", "new"),
        ("03-05", "too late"),
    )
    assert result(
        reports.report_changes,
        "title state article_no previous_no summary_changed",
        articles=rows,
    ) == [
        ("edited", "carried", 2, 2, True),
        ("gone", "gone", None, 3, False),
        ("new", "new", 1, None, False),
        ("shared day", "carried", 3, 1, False),
    ]


def test_feed_turnover(result):
    entries = make_feed_entries(1, d1="aab", d2="bc", d3="a", d4=" ")
    actual = result(
        feeds.feed_turnover,
        "collected_at n_links n_new n_dropped may_have_missed",
        feed_entries=entries,
    )
    assert [row[1:] for row in actual] == [
        (2, 2, 0, False),
        (2, 1, 1, False),
        (1, 1, 2, True),
        (0, 0, 1, False),
    ]


def test_feed_health(result):
    entries = (
        make_feed_entries(1, d1="a", d3="ab") * 2
        + make_feed_entries(2, d2="a", d4="a ")
        + make_feed_entries(9, d5="z")
    )
    registry = [(1, "just in time"), (2, "repeats itself"), (3, "never delivers")]
    columns = "feed_pos n_polls n_entries n_links last_new_at state"
    assert result(feeds.feed_health, columns, feeds=registry, feed_entries=entries) == [
        (1, 2, 3, 2, parse_timestamp("2024-01-03"), "active"),
        (2, 2, 3, 1, parse_timestamp("2024-01-02"), "stalled"),
        (3, 0, 0, 0, None, "silent"),
    ]


def test_feed_poll_plan(result):
    entries = make_feed_entries(
        1, d1="a", d2="abc", d3="bc", d4="c", d5="b", d6="z"
    ) + make_feed_entries(2, d1=" ", d2="a", d9="a", d10=" ")
    columns = (
        "feed_pos n_polls n_stays n_once median_stay_seconds safe_interval_seconds"
    )
    assert result(
        feeds.feed_poll_plan,
        columns,
        feed_entries=entries + make_feed_entries(3, d1="a"),
    ) == [
        (1, 6, 3, 1, 86_400, 0),
        (2, 4, 1, 0, 7 * 86_400, 172_800),
        (3, 1, 0, 0, None, None),
    ]


def test_collection_funnel(result):
    raw_entries = [
        (1, "worm", None),
        (1, "worm", "2023-12-01"),
        (1, "weather", None),
        (2, "<b>worm</b>", None),
        (2, "spy", None),
    ]
    entries = [
        {
            "entry_id": i,
            "entry_pos": i,
            "collected_at": parse_timestamp("2024-01-01T15:00"),
            "feed_pos": feed_pos,
        }
        | {
            "feed_url": f"feed {feed_pos}",
            "title_raw": title,
            "published_raw": published,
        }
        for i, (feed_pos, title, published) in enumerate(raw_entries)
    ]
    columns = (
        "collection_date feed_url n_entries n_stale n_irrelevant n_repeated n_stored"
    )
    assert result(
        collection.collection_funnel, columns, feed_entries=entries + entries[:1]
    ) == [
        (day("01-02"), "feed 1", 3, 1, 1, 0, 1),
        (day("01-02"), "feed 2", 2, 0, 0, 1, 1),
    ]


def test_briefing_grounding(result):
    tables = {
        "entities": [
            (1, "organization", "Acme", ["애크미"]),
            (2, "organization", "Zenith", None),
            (3, "subject", "Worm", ["웜"]),
        ],
        "briefing_drafts": [
            (1, 7, "애크미는 zenith2와 다르다.\n# 1. **웜**\n2. Made up")
        ],
        "report_rows": [
            {
                "report_id": report_id,
                "article_no": article_no,
                "title": title,
                "summary": summary,
            }
            for article_no, (report_id, title, summary) in enumerate(
                [(7, "ACME", "애크미 worm"), (7, "Made", "up worms"), (8, "Acme", "")]
            )
        ],
    }
    assert result(
        briefings.briefing_grounding, "kind item n_articles unsupported", **tables
    ) == [
        ("organization", "애크미", 1, False),
        ("subject", "made up", 0, True),
        ("subject", "웜", 1, False),
    ]


def test_threat_group_profiles(result):
    entity_specs = [
        ("group", "Red Fox"),
        ("group", "Fox"),
        ("product", "Gate"),
        ("product", "Vault"),
        ("organization", "Gate Inc"),
    ]
    rows = articles(
        ("01-01", "RED FOX hits Gate Inc", "vault"),
        ("01-02", "Red Fox", "Gate, Vault"),
        ("01-03", "Red Fox", "Fox"),
    )
    entities = [
        (entity_id, kind, name, None)
        for entity_id, (kind, name) in enumerate(entity_specs)
    ]
    columns = "name n_stories last_at n_organizations n_products top_products"
    assert result(
        store.threat_group_profiles, columns, articles=rows, entities=entities
    ) == [("Red Fox", 2, parse_timestamp("2024-01-02T00:01"), 1, 2, ["Vault", "Gate"])]


def test_briefing_corpus_rejects_corpus_over_row_size_limit(result, monkeypatch):
    monkeypatch.setattr("feedbrief.plans.briefings.MAX_CORPUS_BYTES", 100)
    rows = [{"report_id": 7, "article_no": 1, "summary": "the " * 30}]
    with pytest.raises(ValueError, match="'report_id': 7.*corpus_chunks"):
        result(
            briefings.briefing_corpus,
            "corpus",
            report_rows=rows,
            stop_words=[("en", "the")],
        )
