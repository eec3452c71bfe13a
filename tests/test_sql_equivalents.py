"""Test that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

import pytest

from feedbrief.queries import (
    briefings,
    collection,
    feeds,
    insights,
    languages,
    learning,
    reports,
    store,
    streams,
    trends,
)
from tests.support import assert_same_rows, collect_rows, run_sql

SQL_EQUIVALENTS = {
    collection.entry_text_clean: collection.CLEAN_ENTRIES_SQL,
    collection.published_time_resolve: collection.PUBLISHED_TIMES_SQL,
    collection.domestic_date_diagnostics: collection.DATE_DIAGNOSTICS_SQL,
    collection.parser_time_drift: collection.PARSER_DRIFT_SQL,
    collection.daily_articles: collection.DAILY_ARTICLES_SQL,
    collection.daily_store_merge: collection.MERGED_STORE_SQL,
    collection.collection_funnel: collection.COLLECTION_FUNNEL_SQL,
    collection.lookback_sensitivity: collection.LOOKBACK_SENSITIVITY_SQL,
    collection.missed_stories: collection.MISSED_STORIES_SQL,
    store.daily_csv_export: store.EXPORTED_RECORDS_SQL,
    store.store_repeat_repair: store.REPAIRED_STORE_SQL,
    store.archive_search: store.ARCHIVE_HITS_SQL,
    store.store_validation: store.STORE_VIOLATIONS_SQL,
    store.lexicon_refilter: store.REFILTERED_STORE_SQL,
    store.archive_dedup: store.STORY_ARCHIVE_SQL,
    store.article_revisions: store.ARTICLE_REVISIONS_SQL,
    store.threat_group_profiles: store.THREAT_GROUP_PROFILES_SQL,
    reports.weekly_report: reports.WEEKLY_REPORT_SQL,
    reports.rolling_reports: reports.ROLLING_REPORTS_SQL,
    reports.weekly_report_by_link: reports.REPORT_BY_LINK_SQL,
    reports.report_changes: reports.REPORT_CHANGES_SQL,
    reports.run_counts: reports.RUN_COUNTS_SQL,
    reports.report_validation: reports.REPORT_VIOLATIONS_SQL,
    feeds.feed_health: feeds.FEED_HEALTH_SQL,
    feeds.feed_outages: feeds.FEED_OUTAGES_SQL,
    feeds.feed_turnover: feeds.FEED_TURNOVER_SQL,
    feeds.feed_poll_plan: feeds.FEED_POLL_PLAN_SQL,
    feeds.feed_syndication: feeds.FEED_SYNDICATION_SQL,
    trends.keyword_tagging: trends.KEYWORD_TAGS_SQL,
    trends.keyword_weekly_trends: trends.WEEKLY_KEYWORD_TRENDS_SQL,
    trends.keyword_bursts: trends.KEYWORD_BURSTS_SQL,
    trends.keyword_cooccurrence: trends.KEYWORD_COOCCURRENCE_SQL,
    trends.theme_rollup: trends.THEME_ROLLUP_SQL,
    trends.emerging_terms: trends.EMERGING_TERMS_SQL,
    trends.advisory_timeline: trends.ADVISORY_TIMELINE_SQL,
    trends.keyword_yield: trends.KEYWORD_YIELD_SQL,
    trends.keyword_filter_quality: trends.FILTER_QUALITY_SQL,
    trends.keyword_suggestions: trends.KEYWORD_SUGGESTIONS_SQL,
    languages.language_detect: languages.LANGUAGES_SQL,
    languages.translate_articles: languages.ENGLISH_BODIES_SQL,
    languages.translation_check: languages.TRANSLATION_ISSUES_SQL,
    languages.translation_backlog: languages.TRANSLATION_BACKLOG_SQL,
    insights.summarize_articles: insights.KEY_SENTENCES_SQL,
    insights.insight_requests: insights.INSIGHT_REQUESTS_SQL,
    insights.insights_from_responses: insights.LOGGED_INSIGHTS_SQL,
    insights.insight_resume: insights.UNFINISHED_INSIGHTS_SQL,
    insights.insight_grounding: insights.INSIGHT_GROUNDING_SQL,
    insights.model_call_status: insights.CALL_COUNTS_SQL,
    briefings.briefing_corpus_chunks: briefings.CORPUS_CHUNKS_SQL,
    briefings.briefing_chapters: briefings.BRIEFING_CHAPTERS_SQL,
    briefings.briefing_coverage: briefings.BRIEFING_COVERAGE_SQL,
    briefings.briefing_grounding: briefings.BRIEFING_GROUNDING_SQL,
    briefings.briefing_publish: briefings.LOGGED_BRIEFINGS_SQL,
    briefings.briefing_rule_check: briefings.BRIEFING_RULES_SQL,
    learning.language_profiles_learn: learning.LANGUAGE_PROFILES_SQL,
    streams.stream_daily_ingest: collection.DAILY_ARTICLES_SQL,
    streams.stream_feed_status: streams.FEED_STATUS_SQL,
    streams.stream_report_refresh: streams.MONDAY_REPORTS_SQL,
    streams.stream_keyword_windows: streams.KEYWORD_WINDOWS_SQL,
    streams.stream_newest_headlines: streams.LATEST_HEADLINES_SQL,
    streams.translation_memory_upsert: streams.TRANSLATION_MEMORY_SQL,
    streams.translation_memory_lookup: streams.LEADING_TRANSLATIONS_SQL,
    streams.stream_filtered_ingest: collection.DAILY_ARTICLES_SQL,
    streams.stream_translation_join: streams.TRANSLATION_MATCHES_SQL,
    streams.stream_quota_episodes: streams.QUOTA_EPISODES_SQL,
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_sql_equivalent(spark, tables, query):
    expected = run_sql(tables, SQL_EQUIVALENTS[query]).to_pylist()
    assert expected, "the input gives this query nothing to find"
    assert_same_rows(query(spark, tables), expected)


def test_related_cases_total_similarity_is_within_five_percent_of_exact(spark, tables):
    def index_similarity_by_pair(rows):
        return {
            (row["report_id"], row["article_no"], row["related_no"]): row["similarity"]
            for row in rows
        }

    approximate = index_similarity_by_pair(
        collect_rows(briefings.related_cases(spark, tables))
    )
    exact = index_similarity_by_pair(
        run_sql(tables, briefings.BEST_RELATED_CASES_SQL).to_pylist()
    )
    assert all(
        approximate[pair] == exact[pair] for pair in approximate.keys() & exact.keys()
    )
    assert 0.95 <= sum(approximate.values()) / sum(exact.values()) <= 1 + 1e-9
