"""Shared DuckDB expressions and common table expressions (CTEs) for the queries' SQL statements."""

WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def to_seoul_time(utc_time: str) -> str:
    return f"({utc_time} + INTERVAL 9 HOUR)"


def trim_text(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(text: str) -> str:
    without_tags = rf"regexp_replace(coalesce({text}, ''), '<[^>\n]*>', '', 'g')"
    return (
        f"trim(regexp_replace({without_tags}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )


def words(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{Nd}}]+')"


def is_korean(text: str) -> str:
    hangul_count = f"len(regexp_extract_all({text}, '[가-힣]'))"
    return rf"({hangul_count} > 0 AND 10 * {hangul_count} >= 3 * len(regexp_extract_all({text}, '\p{{L}}')))"


def mentions_name(text: str, name: str) -> str:
    whole_word_pattern = f"'(^|[^a-z0-9])' || regexp_escape({name}) || '($|[^a-z0-9])'"
    return f"CASE WHEN contains({text}, {name}) THEN regexp_matches({text}, {whole_word_pattern}) END"


def is_domestic(url: str) -> str:
    return f"(contains({url}, 'kr.example') OR contains({url}, 'korea.test'))"


def first_row_per_key(
    table: str, keys: str, order_by: str = "collected_at, article_id"
) -> str:
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def build_reports_cte(dates_query: str) -> str:
    """Build the ``reports`` CTE, which holds the weekly report for each ``report_date`` in ``dates_query``."""
    return f"""windows AS (
    SELECT * FROM stored JOIN ({dates_query}) ON collection_date BETWEEN report_date - 7 AND report_date
), reports AS (
    SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY {NEWEST_FIRST}) AS article_no
    FROM ({first_row_per_key("windows", "report_date, title, link")})
)"""


NEWEST_FIRST = "published_at DESC NULLS LAST, collected_at, article_id"
KEYWORD_MATCH = "contains(lower(title || ' ' || summary), keyword)"
IS_RELEVANT = f"EXISTS (FROM lexicon WHERE {KEYWORD_MATCH})"

LEXICON_CTE = "lexicon AS (SELECT DISTINCT lower(keyword) AS keyword FROM keywords)"
STOP_WORDS_CTE = (
    "common_words AS (SELECT DISTINCT lang, lower(word) AS word FROM stop_words)"
)

STORED_ARTICLES_CTE = f"""stored AS (
    SELECT article_id, collection_date, date_trunc('week', collection_date)::DATE AS week_start,
           {to_utc("collected_at")} AS collected_at, {to_utc("published_at")} AS published_at,
           coalesce(title, '') AS title, coalesce(link, '') AS link,
           coalesce(summary, '') AS summary, coalesce(source, '') AS source
    FROM articles
), stories AS ({first_row_per_key("stored", "title, link")}
), calendar AS (
    SELECT unnest(generate_series(min(collection_date), max(collection_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM stored
)"""

DATED_ENTRIES_CTE = rf"""entry_text AS (
    SELECT DISTINCT entry_id, feed_pos, entry_pos, feed_url, {to_utc("collected_at")} AS collected_at,
           {clean_text("title_raw")} AS title, coalesce(link, '') AS link, {clean_text("summary_raw")} AS summary,
           {to_utc("published_parsed")} AS parsed, {trim_text("published_raw")} AS raw
    FROM feed_entries
), date_parts AS (
    SELECT *,
           regexp_extract(upper(raw),
                          '^(?:[A-Z]+, *)?(\d\d?) +([A-Z]{{3}}) +(\d{{4}}|\d\d) +(\d\d:\d\d)(:\d\d)?(?: +(\S+))?$',
                          ['d', 'm', 'y', 'hm', 's', 'zone']) AS rfc,
           regexp_extract(raw, '^(\d{{4}}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?:(:\d\d)(?:\.(\d+))?)?(Z|[+-]\d\d:\d\d)?)?$',
                          ['ymd', 'hm', 's', 'fraction', 'zone']) AS iso
    FROM entry_text
), clock_times AS (
    SELECT *,
           CASE WHEN rfc.d <> ''
                THEN try_strptime(concat_ws(' ', rfc.d, rfc.m, lpad(rfc.y, 4, '20'), rfc.hm || rpad(rfc.s, 3, ':00')),
                                  '%d %b %Y %H:%M:%S')
                ELSE try_strptime(iso.ymd || ' ' || rpad(iso.hm, 5, '00:00') || rpad(iso.s, 3, ':00')
                                  || '.' || rpad(iso.fraction, 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
           END AS clock,
           replace(rfc.zone || iso.zone, ':', '') AS zone
    FROM date_parts
), written_times AS (
    SELECT *, clock - to_minutes(
           CASE WHEN regexp_full_match(zone, '[+-]\d\d[0-5]\d')
                THEN (zone[1] || '1')::INT * (zone[2:3]::INT * 60 + zone[4:5]::INT)
                ELSE 60 * MAP {{'': 9, 'Z': 0, 'GMT': 0, 'UT': 0, 'UTC': 0, 'KST': 9, 'EST': -5, 'EDT': -4,
                               'CST': -6, 'CDT': -5, 'MST': -7, 'MDT': -6, 'PST': -8, 'PDT': -7}}[zone]
           END) AS written
    FROM clock_times
), entries AS (
    SELECT entry_id, feed_pos, entry_pos, feed_url, collected_at, title, link, summary,
           {to_seoul_time("collected_at")}::DATE AS collection_date, coalesce(parsed, written, collected_at) AS published_at,
           CASE WHEN parsed IS NOT NULL THEN 'parsed' WHEN written IS NOT NULL THEN 'string' ELSE 'fallback' END
               AS date_origin,
           published_at < collected_at - INTERVAL 48 HOUR AS stale
    FROM written_times
)"""

DAILY_ARTICLES_CTE = f"""{LEXICON_CTE}, {DATED_ENTRIES_CTE}, qualifying AS (FROM entries WHERE NOT stale AND {IS_RELEVANT}),
daily AS (
    SELECT collection_date, title, link, summary, feed_url AS source,
           date_trunc('second', published_at) AS published_at, collected_at, entry_id
    FROM ({first_row_per_key("qualifying", "collection_date, title, link", "collected_at, feed_pos, entry_pos, entry_id")})
)"""

FETCHES_CTE = f"""fetches AS (
    SELECT *, row_number() OVER (PARTITION BY feed_pos ORDER BY collected_at, snapshot_id) AS place
    FROM (SELECT DISTINCT snapshot_id, feed_pos, {to_utc("collected_at")} AS collected_at, error,
                 error IS NOT NULL OR coalesce(octet_length(payload), 0) = 0 AS failed
          FROM feed_payloads)
)"""

TRIMMED_ROWS_CTE = f"""trimmed_rows AS (
    SELECT report_id, article_no, {trim_text("title")} AS title, {trim_text("summary")} AS summary,
           coalesce(link, '') AS link, coalesce(source, '') AS source,
           row_number() OVER (PARTITION BY report_id ORDER BY article_no) AS place
    FROM report_rows
)"""

LABELLED_ROWS_CTE = f"""{STOP_WORDS_CTE}, {TRIMMED_ROWS_CTE}, word_scores AS (
    SELECT report_id, article_no, lang, count(*) AS score
    FROM (SELECT report_id, article_no, unnest({words("summary")}) AS word FROM trimmed_rows)
    JOIN common_words USING (word) GROUP BY ALL
), labelled AS (
    SELECT trimmed_rows.*, CASE WHEN {is_korean("summary")} THEN 'ko' ELSE best.lang END AS lang,
           length(summary) >= 30 AS long_enough
    FROM trimmed_rows
    LEFT JOIN ({first_row_per_key("word_scores", "report_id, article_no", "score DESC, lang")}) best
    USING (report_id, article_no)
)"""

LATEST_TRANSLATIONS_CTE = f"""usable AS (FROM translations WHERE error IS NULL AND text_en IS NOT NULL),
latest AS ({first_row_per_key("usable", "text", "translated_at DESC, translation_id DESC")})"""

ENGLISH_BODIES_CTE = f"""{LABELLED_ROWS_CTE}, {LATEST_TRANSLATIONS_CTE}, bodies AS (
    SELECT report_id, article_no, title, lang, CASE lang WHEN 'en' THEN summary WHEN 'ko' THEN text_en END AS body_en,
           concat('--- Article ', article_no, ' ---', chr(10), 'Title: ', title, chr(10), 'Body: ', body_en, chr(10))
               AS block
    FROM labelled LEFT JOIN latest ON text = summary
    WHERE long_enough AND body_en IS NOT NULL
)"""

MODEL_CALLS_CTE = f"""calls AS (
    SELECT DISTINCT * REPLACE ({to_utc("called_at")} AS called_at),
           CASE WHEN error IS NULL AND response IS NOT NULL THEN 'ok'
                WHEN regexp_matches(lower(error), 'quota|rate limit') THEN 'rate_limited' ELSE 'failed' END AS status
    FROM model_calls
)"""

REVIEWED_ARTICLES_CTE = """judged AS (
    SELECT * REPLACE (coalesce(title, '') AS title, coalesce(summary, '') AS summary)
    FROM reviewed_articles WHERE relevant IS NOT NULL
)"""

ENTITY_NAMES_CTE = """names AS (
    SELECT DISTINCT entity_id, kind, lower(spelling) AS name
    FROM (SELECT entity_id, kind, unnest(list_concat([name], aliases)) AS spelling FROM entities) WHERE spelling <> ''
)"""
