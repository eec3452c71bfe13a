"""Verify queries that cannot be expressed in SQL against row-by-row reference implementations."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from feedbrief.queries import (
    briefings,
    collection,
    feeds,
    insights,
    reports,
    store,
    streams,
    trends,
)
from tests import brute_force as plain
from tests.brute_force import group_rows, select_columns
from tests.support import assert_same_rows, collect_rows, run_sql, read_table_rows


def test_feed_snapshot_scan(spark, tables):
    expected = [
        select_columns(
            row, "snapshot_id", "collected_at", "feed_url", "charset", "status"
        )
        | {"n_entries": len(row["entries"])}
        for row in plain.snapshots(tables)
    ]
    assert len({row["status"] for row in expected}) == 6
    assert_same_rows(collection.feed_snapshot_scan(spark, tables), expected)


def test_feed_entry_parse(spark, tables):
    assert_same_rows(collection.feed_entry_parse(spark, tables), plain.entries(tables))


def test_daily_collection(spark, tables):
    expected = [
        select_columns(row, "collection_date", *plain.CSV_HEADERS)
        for row in plain.build_daily_store(tables)
    ]
    assert_same_rows(collection.daily_collection(spark, tables), expected)


def test_stream_snapshot_parse(spark, tables):
    group_keys = ("collection_date", "feed_pos", "status")
    expected = [
        select_columns(rows[0], *group_keys)
        | {
            "n_snapshots": len(rows),
            "n_entries": sum(len(row["entries"]) for row in rows),
        }
        for rows in group_rows(
            plain.snapshots(tables), lambda row: tuple(row[key] for key in group_keys)
        ).values()
    ]
    assert_same_rows(streams.stream_snapshot_parse(spark, tables), expected)


def test_emits_one_alert_per_story_matching_a_source_entry(spark, tables):
    stories = {
        (row["title"], row["link"])
        for row in run_sql(tables, collection.DAILY_ARTICLES_SQL).to_pylist()
    }
    cleaned_by_id = {
        row["entry_id"]: row
        for row in run_sql(tables, collection.CLEAN_ENTRIES_SQL).to_pylist()
    }
    raw_by_id = {
        row["entry_id"]: row for row in read_table_rows(tables, "feed_entries")
    }
    alerts = collect_rows(streams.stream_new_story_alerts(spark, tables))
    assert sorted((row["title"], row["link"]) for row in alerts) == sorted(stories)
    for alert in alerts:
        entry = raw_by_id[alert["entry_id"]] | cleaned_by_id[alert["entry_id"]]
        assert alert == select_columns(
            entry, "title", "link", "entry_id", "collected_at"
        ) | {"source": entry["feed_url"]}


def test_feeds_to_briefing(spark, tables):
    week_rows = [
        row
        for row in plain.build_daily_store(tables)
        if 19 <= row["collection_date"].day <= 26
    ]
    deduped_rows = [
        rows[0]
        for rows in group_rows(
            week_rows, lambda row: (row["title"], row["link"])
        ).values()
    ]
    report = plain.add_english_bodies(
        tables, sorted(deduped_rows, key=lambda row: -row["published_at"].timestamp())
    )
    expected = [
        select_columns(
            row, "published_at", "title", "link", "source", "lang", "body_en"
        )
        | {
            "article_no": article_no,
            "has_insight": article_no <= 6 and row["lang"] == "en",
        }
        for article_no, row in enumerate(report, 1)
    ]
    assert_same_rows(briefings.feeds_to_briefing(spark, tables), expected)


def test_daily_file_import(spark, tables):
    expected = [
        {
            "folder": file["folder"],
            "collection_date": file["day"],
            "row_no": row_no,
            "published_at": plain.parse_csv_timestamp(row),
        }
        | select_columns(row, "title", "link", "summary", "source")
        for file in plain.daily_files(tables)
        for row_no, row in enumerate(file["records"], 1)
    ]
    assert_same_rows(store.daily_file_import(spark, tables), expected)


def test_daily_file_audit(spark, tables):
    expected = []
    for folder, files in group_rows(
        plain.daily_files(tables), lambda file: file["folder"]
    ).items():
        stats_by_day = {
            file["day"]: (file["outcome"], len(file["records"]), len(file["content"]))
            for file in files
        }
        for offset in range((max(stats_by_day) - min(stats_by_day)).days + 1):
            day = min(stats_by_day) + timedelta(days=offset)
            values = (folder, day, *stats_by_day.get(day, ("missing", 0, None)))
            expected.append(
                dict(
                    zip(["folder", "file_date", "outcome", "n_rows", "n_bytes"], values)
                )
            )
    assert_same_rows(store.daily_file_audit(spark, tables), expected)


def test_weekly_report_from_files(spark, tables):
    def newest_first_key(row):
        published_at = plain.parse_csv_timestamp(row)
        return -published_at.timestamp() if published_at else math.inf

    week_files = [
        file
        for file in plain.daily_files(tables)
        if date(2024, 1, 25) <= file["day"] <= date(2024, 2, 1)
    ]
    expected = []
    for folder, files in group_rows(week_files, lambda file: file["folder"]).items():
        rows_by_story = group_rows(
            [row for file in files for row in file["records"]],
            lambda row: (row["title"], row["link"]),
        )
        for article_no, row in enumerate(
            sorted((rows[0] for rows in rows_by_story.values()), key=newest_first_key),
            1,
        ):
            expected.append(
                row
                | {
                    "folder": folder,
                    "report_date": date(2024, 2, 1),
                    "article_no": article_no,
                }
            )
    assert_same_rows(reports.weekly_report_from_files(spark, tables), expected)


def test_latest_report_scan(spark, tables):
    expected = [row for _, rows in plain.read_latest_reports(tables) for row in rows]
    assert_same_rows(reports.latest_report_scan(spark, tables), expected)


def test_article_insights(spark, tables):
    top_articles = plain.add_english_bodies(
        tables,
        [row for _, rows in plain.read_latest_reports(tables) for row in rows[:6]],
    )
    expected = [
        select_columns(
            row, "folder", "file_name", "article_no", "title", "summary", "source"
        )
        | {"url": row["link"], "status": "ok"}
        for row in top_articles
        if row["lang"] == "en"
    ]
    actual = collect_rows(insights.article_insights(spark, tables))
    for row in actual:
        insight_words = row.pop("ai_insight").split(" ")
        assert 1 <= len(insight_words) <= 60 and set(insight_words) <= set(
            row["summary"].split()
        )
    assert expected
    assert_same_rows(actual, expected)


def test_trend_briefing(spark, tables):
    briefings_by_folder = {
        row["folder"]: row
        for row in collect_rows(briefings.trend_briefing(spark, tables))
    }
    keywords = plain.keywords(tables)
    for report, rows in plain.read_latest_reports(tables):
        articles = [
            row
            for row in plain.add_english_bodies(tables, rows)
            if row["body_en"] is not None
        ]
        corpus_chars = len(plain.build_corpus(articles))
        matches = [
            (keyword, row["title"])
            for row in articles
            for keyword in plain.hits(keywords, row["title"], row["body_en"])
        ]
        matches_by_keyword = (
            group_rows(matches, lambda pair: pair[0]) if corpus_chars >= 100 else {}
        )
        chapters = sorted(
            matches_by_keyword,
            key=lambda keyword: (-len(matches_by_keyword[keyword]), keyword),
        )
        briefing = briefings_by_folder.pop(report["folder"])
        text = briefing.pop("text")
        status = "ok" if corpus_chars >= 100 else "too_short"
        corpus_stats = {"n_articles": len(articles), "corpus_chars": corpus_chars}
        assert briefing == report | corpus_stats | {
            "status": status,
            "chapters": chapters,
        }
        assert text.endswith("\n\n--- End of Overall Insights ---")
        offset = 0
        for fragment in (
            fragment
            for keyword in chapters
            for fragment in [
                keyword,
                *(title for _, title in matches_by_keyword[keyword][:3]),
            ]
        ):
            offset = text.index(fragment, offset) + len(fragment)
    assert not briefings_by_folder


def test_briefing_corpus(spark, tables):
    rows_by_report = group_rows(
        plain.add_english_bodies(tables, read_table_rows(tables, "report_rows")),
        lambda row: row["report_id"],
    )
    actual = collect_rows(briefings.briefing_corpus(spark, tables), "report_id")
    assert [row["report_id"] for row in actual] == sorted(rows_by_report)
    for row in actual:
        articles = [
            article
            for article in rows_by_report[row["report_id"]]
            if article["body_en"] is not None
        ]
        corpus = plain.build_corpus(articles)
        assert (row["corpus"], row["corpus_chars"], row["n_articles"]) == (
            corpus,
            len(corpus),
            len(articles),
        )
        assert row["enough"] == (len(corpus) >= 100) == (row["prompt"] is not None)
        if row["enough"]:
            assert (
                row["prompt"].count(corpus) == 1
                and f" {len(articles)} articles" in row["prompt"]
            )


def test_story_clusters(spark, tables):
    nodes = {
        (row["collected_at"], row["article_id"]): row
        for row in read_table_rows(tables, "articles")
    }
    edges = [
        (node, (name, row[name]))
        for node, row in nodes.items()
        for name in ("title", "link")
        if row[name]
    ]
    edges += zip(nodes, nodes)
    clusters = [
        sorted(component & nodes.keys()) for component in plain.components(edges)
    ]
    expected = [
        {
            "article_id": article_id,
            "cluster_id": members[0][1],
            "cluster_size": len(members),
        }
        for members in clusters
        for _, article_id in members
    ]
    assert_same_rows(store.story_clusters(spark, tables), expected)


def test_feed_influence_rank(spark, tables):
    syndication_edges = run_sql(tables, feeds.FEED_SYNDICATION_SQL).to_pylist()
    sources = {
        row["source"] for row in read_table_rows(tables, "articles") if row["source"]
    }
    expected = plain.pagerank(
        sources,
        [(row["follower"], row["origin"], row["n_links"]) for row in syndication_edges],
    )
    actual = collect_rows(feeds.feed_influence_rank(spark, tables))
    assert {row["source"]: row["score"] for row in actual} == pytest.approx(
        expected, rel=1e-3
    )
    assert sum(row["score"] for row in actual) == pytest.approx(1)
    assert Counter({row["source"]: row["n_followers"] for row in actual}) == Counter(
        row["origin"] for row in syndication_edges
    )


def test_feed_cover_selection(spark, tables):
    source_links = {
        (row["source"], row["link"])
        for row in read_table_rows(tables, "articles")
        if row["source"] and row["link"]
    }
    n_links = len({link for _, link in source_links})
    n_covered = 0
    expected = []
    for pick_no, (source, n_added) in enumerate(
        plain.greedy_cover(source_links, 13), 1
    ):
        n_covered += n_added
        selection = {"pick_no": pick_no, "source": source, "n_added": n_added}
        expected.append(
            selection | {"n_covered": n_covered, "covered_share": n_covered / n_links}
        )
    assert_same_rows(feeds.feed_cover_selection(spark, tables), expected)


def test_delay_quantiles_are_within_one_percent_rank_error(spark, tables):
    articles = read_table_rows(tables, "articles")
    articles_by_source = group_rows(
        [row for row in articles if row["published_at"]],
        lambda row: row["source"] or "",
    )
    actual = collect_rows(feeds.approx_collection_delay(spark, tables))
    assert {row["source"]: row["n_rows"] for row in actual} == {
        source: len(rows) for source, rows in articles_by_source.items()
    }
    for row in actual:
        delays = [
            article["collected_at"] - article["published_at"]
            for article in articles_by_source[row["source"]]
        ]
        delay_seconds = [delay // timedelta(seconds=1) for delay in delays]
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert estimate in delay_seconds
            assert 100 * sum(delay <= estimate for delay in delay_seconds) >= (
                percentile - 1
            ) * len(delay_seconds)
            assert 100 * sum(delay < estimate for delay in delay_seconds) <= (
                percentile + 1
            ) * len(delay_seconds)


def test_frequent_terms_are_within_error_bounds(spark, tables):
    stop_words = {row["word"].lower() for row in read_table_rows(tables, "stop_words")}
    entries = read_table_rows(tables, "feed_entries")
    day_by_entry_id = {
        row["entry_id"]: row["collected_at"].astimezone(plain.SEOUL).date()
        for row in entries
    }
    entries_by_day = group_rows(
        run_sql(tables, collection.CLEAN_ENTRIES_SQL).to_pylist(),
        lambda row: day_by_entry_id[row["entry_id"]],
    )
    actual_by_day = group_rows(
        collect_rows(trends.approx_frequent_terms(spark, tables)),
        lambda row: row["collection_date"],
    )
    assert actual_by_day.keys() == entries_by_day.keys()
    for day, rows in actual_by_day.items():
        counts = Counter(
            word
            for row in entries_by_day[day]
            for word in plain.words(row["title"])
            if word not in stop_words
        )
        total = counts.total()
        assert {term for term, n in counts.items() if n >= 0.005 * total} <= {
            row["term"] for row in rows
        }
        for row in rows:
            assert row["day_total"] == total
            assert (
                abs(row["est_count"] - counts[row["term"]])
                <= 0.0025 * total
                <= counts[row["term"]]
            )


def test_keyword_reach_is_within_five_percent(spark, tables):
    articles = read_table_rows(tables, "articles")
    keywords = plain.keywords(tables)
    max_date = max(row["collection_date"] for row in articles)
    exploded_matches = [
        (row["collection_date"] + timedelta(days=offset), keyword, row)
        for row in articles
        for keyword in plain.hits(keywords, row["title"], row["summary"])
        for offset in range(min(7, (max_date - row["collection_date"]).days) + 1)
    ]
    windows = group_rows(exploded_matches, lambda match: match[:2])
    actual = collect_rows(trends.approx_keyword_reach(spark, tables))
    assert len(actual) == len(windows)
    for estimate in actual:
        rows = [
            row for *_, row in windows[estimate["report_date"], estimate["keyword"]]
        ]
        stories = {(row["title"] or "", row["link"] or "") for row in rows}
        sources = {row["source"] for row in rows}
        assert estimate["n_rows"] == len(rows)
        assert estimate["est_stories"] == pytest.approx(len(stories), rel=0.05, abs=2)
        assert estimate["est_sources"] == pytest.approx(
            len(sources - {None, ""}), rel=0.05, abs=2
        )
