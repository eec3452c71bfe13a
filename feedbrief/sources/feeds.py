"""Readers for landed RSS and Atom documents.

Documents are parsed with Python's XML parser inside the tasks, because ``from_xml`` cannot decode EUC-KR
or distinguish ``<x:title>`` from ``<title>``.
"""

import codecs
import re
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    format_string,
    isnull,
    make_valid_utf8,
    regexp_extract,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from feedbrief.batches import build_arrow_array
from feedbrief.functions.text import WHITESPACE_CHARS
from feedbrief.schemas import ENTRY_FIELDS, SNAPSHOTS, STRING, build_schema
from feedbrief.sources.folders import scan_folders, with_content
from feedbrief.sources.tables import read_table

_DOCUMENT_SCHEMA = build_schema(
    charset=STRING, status=STRING, reason=STRING, entries=ArrayType(ENTRY_FIELDS)
)
_DOCUMENT_BATCH_SIZE = 16
_DECLARED_CHARSET = re.compile(rb"""<\?xml\s[^>]*?\bencoding\s*=\s*["']([^"'>]*)["']""")
RUN_FOLDER_PATTERN = r"run=(\d{1,11})"
_SNAPSHOT_FOLDER_PATTERN = rf"\A{RUN_FOLDER_PATTERN}/feed_pos=(\d{{1,18}})\z"


def scan_snapshots(
    spark: SparkSession, root: str, entries_df: DataFrame | None = None
) -> DataFrame:
    """List the snapshots that a fetcher has landed as ``run=<epoch seconds>/feed_pos=<n>/<any name>``.

    Files are not opened until :func:`with_payloads`. A file outside this layout gets a null ``feed_pos`` and
    its modification time as ``collected_at``, so that it can be quarantined. If ``entries_df`` is given,
    only those entries of the root are listed.
    """
    run_epoch, feed_pos = (
        regexp_extract("folder", _SNAPSHOT_FOLDER_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return scan_folders(spark, root, entries_df).select(
        col("file_id").alias("snapshot_id"),
        coalesce(timestamp_seconds(run_epoch), "modified_at").alias("collected_at"),
        feed_pos.alias("feed_pos"),
        "uri",
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of snapshots, adding ``delivery``, a hash of the row location that distinguishes duplicates."""
    delivery = xxhash64("_metadata.file_path", "_metadata.row_index")
    return read_table(spark, path, SNAPSHOTS).withColumn("delivery", delivery)


def with_payloads(snapshots_df: DataFrame) -> DataFrame:
    """Read the listed snapshot files and add ``payload`` and ``error``. A snapshot table already has both.

    A file whose name ends in ``.error`` contains the error message of a failed fetch.
    """
    if "payload" in snapshots_df.columns:
        return snapshots_df
    is_failed_fetch = col("uri").endswith(".error")
    invalid_path_message = format_string(
        "%s is not in a folder run=<epoch seconds>/feed_pos=<n>", "uri"
    )
    error = when(isnull("feed_pos"), invalid_path_message).when(
        is_failed_fetch, make_valid_utf8(col("content").cast("string"))
    )
    payload = when(~is_failed_fetch, col("content"))
    return (
        with_content(snapshots_df)
        .withColumns({"payload": payload, "error": error})
        .drop("content")
    )


def parse_feed(payload: Column) -> Column:
    """Parse a document's raw bytes into a struct of ``charset``, ``status``, ``reason`` and ``entries``.

    ``status`` is 'fetch_failed' for a null payload, otherwise 'empty', 'undecodable', 'malformed', 'not_feed' or
    'ok'. Only 'ok' documents have entries: an invalid document never yields partial results.
    """
    arrow_type = to_arrow_type(_DOCUMENT_SCHEMA)

    @arrow_udf(_DOCUMENT_SCHEMA)
    def parse_feed_documents(payloads: pa.Array) -> pa.Array:
        return build_arrow_array(
            (_parse_feed_document(payload.as_py()) for payload in payloads),
            arrow_type,
            _DOCUMENT_BATCH_SIZE,
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call into a filter.
    return parse_feed_documents.asNondeterministic()(payload)


def _parse_feed_document(
    payload: bytes | None,
) -> tuple[str | None, str, str | None, list[tuple[str, ...]]]:
    if payload is None:
        return None, "fetch_failed", "no payload", []
    if not payload:
        return None, "empty", "no bytes", []
    payload = payload.removeprefix(codecs.BOM_UTF8)
    charset_match = _DECLARED_CHARSET.match(payload)
    charset = charset_match[1].decode("latin-1").upper() if charset_match else "UTF-8"
    try:
        utf8_bytes = payload.decode(charset).encode()
    except (LookupError, ValueError) as exc:
        return charset, "undecodable", str(exc), []
    try:
        root = _parse_xml(utf8_bytes)
    except expat.ExpatError as exc:
        return charset, "malformed", str(exc), []
    if root.tag == "rss":
        items = (
            item
            for channel in root.findall("channel")
            for item in channel.findall("item")
        )
        return charset, "ok", None, [_extract_rss_fields(item) for item in items]
    if root.tag == "feed":
        return (
            charset,
            "ok",
            None,
            [_extract_atom_fields(entry) for entry in root.findall("entry")],
        )
    return charset, "not_feed", f"the root element is {root.tag}", []


def _parse_xml(utf8_bytes: bytes) -> Element:
    """Parse XML without namespace processing, so tags keep their prefix and default namespaces are ignored."""

    def reject_entity(name: str, *_args: object) -> None:
        raise expat.ExpatError(f"the entity &{name}; is not defined in the document")

    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = reject_entity
    parser.Parse(utf8_bytes, True)
    return builder.close()


def _extract_rss_fields(item: Element) -> tuple[str, ...]:
    return (
        _text(item, "title"),
        _text(item, "link"),
        _text(item, "description"),
        _text(item, "pubDate"),
    )


def _extract_atom_fields(entry: Element) -> tuple[str, ...]:
    links = (
        link.get("href", "")
        for link in entry.findall("link")
        if link.get("rel") in (None, "alternate")
    )
    link = next(links, "").strip(WHITESPACE_CHARS)
    return (
        _text(entry, "title"),
        link,
        _text(entry, "summary"),
        _text(entry, "published"),
    )


def _text(parent: Element, tag: str) -> str:
    child = parent.find(tag)
    return "" if child is None else "".join(child.itertext()).strip(WHITESPACE_CHARS)
