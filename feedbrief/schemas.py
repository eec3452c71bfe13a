"""Explicit schemas for the tables that the library reads and writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
LONG = LongType()
STRING = StringType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


# Deduplication key: rows that match exactly on these columns are the same story.
STORY_KEY = ("title", "link")

# Maps the CSV headers of daily files and weekly reports to column names.
ARTICLE_CSV_COLUMNS = {
    "Date": "pub_date",
    "Time": "pub_time",
    "Title": "title",
    "Link": "link",
    "Summary": "summary",
    "Source": "source",
}

FEEDS = build_schema(feed_pos=LONG, feed_url=STRING)
KEYWORDS = build_schema(keyword=STRING, theme=STRING)
SUBSCRIPTIONS = build_schema(folder=STRING, source=STRING)
STOP_WORDS = build_schema(lang=STRING, word=STRING)
SNAPSHOTS = build_schema(
    snapshot_id=LONG,
    collected_at=TIMESTAMP,
    feed_pos=LONG,
    payload=BINARY,
    error=STRING,
)
ENTRY_FIELDS = build_schema(
    title_raw=STRING, link=STRING, summary_raw=STRING, published_raw=STRING
)
ENTRIES = build_schema(
    ENTRY_FIELDS,
    published_parsed=TIMESTAMP,
    entry_id=LONG,
    collected_at=TIMESTAMP,
    feed_pos=LONG,
    entry_pos=LONG,
    feed_url=STRING,
)
PARSED_ENTRIES = build_schema(
    build_schema(
        snapshot_id=LONG,
        entry_pos=LONG,
        collected_at=TIMESTAMP,
        feed_pos=LONG,
        feed_url=STRING,
    ),
    ENTRY_FIELDS,
    collection_date=DATE,
)
QUARANTINE = build_schema(
    snapshot_id=LONG,
    collected_at=TIMESTAMP,
    feed_pos=LONG,
    feed_url=STRING,
    charset=STRING,
    status=STRING,
    reason=STRING,
    payload=BINARY,
    collection_date=DATE,
)
RECEIPTS = build_schema(
    snapshot_id=LONG,
    run_no=LONG,
    collection_date=DATE,
    status=STRING,
    n_entries=LONG,
    n_added=LONG,
)

ARTICLE_TEXT = build_schema(title=STRING, link=STRING, summary=STRING, source=STRING)
ARTICLES = build_schema(
    ARTICLE_TEXT,
    article_id=LONG,
    published_at=TIMESTAMP,
    collected_at=TIMESTAMP,
    collection_date=DATE,
)
# Rows loaded from a legacy store have an article_id; rows collected by this library have their position
# in the run instead. In both cases, sorting by ARRIVAL_ORDER gives the ingestion order.
DAILY_STORE = build_schema(
    ARTICLES, feed_pos=LONG, entry_pos=LONG, entry_id=LONG, snapshot_id=LONG
)
ARRIVAL_ORDER = (
    "collected_at",
    "article_id",
    "feed_pos",
    "entry_pos",
    "entry_id",
    "snapshot_id",
)
REPORTS = build_schema(DAILY_STORE, article_no=LONG, report_date=DATE)

FILES = build_schema(
    file_id=LONG, folder=STRING, file_name=STRING, modified_at=TIMESTAMP, content=BINARY
)
CSV_RECORD = build_schema(**dict.fromkeys(ARTICLE_CSV_COLUMNS.values(), STRING))
REPORT_ROWS = build_schema(CSV_RECORD, report_id=LONG, article_no=LONG)
TRANSLATIONS = build_schema(
    translation_id=LONG,
    translated_at=TIMESTAMP,
    text=STRING,
    text_en=STRING,
    error=STRING,
)
MODEL_CALLS = build_schema(
    call_id=LONG,
    called_at=TIMESTAMP,
    task=STRING,
    report_id=LONG,
    article_no=LONG,
    response=STRING,
    error=STRING,
)
LABELLED_ARTICLES = build_schema(
    review_id=LONG,
    title=STRING,
    summary=STRING,
    lang=STRING,
    relevant=BOOLEAN,
    theme=STRING,
    held_out=BOOLEAN,
)
ENTITIES = build_schema(
    entity_id=LONG, kind=STRING, name=STRING, aliases=ArrayType(STRING)
)
BRIEFING_DRAFTS = build_schema(draft_id=LONG, report_id=LONG, text=STRING)
