"""Tests for file sources and sinks: byte-exact output, multipart exports and feed snapshots."""

import csv
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit

from feedbrief.plans.desk_files import file_audit
from feedbrief.schemas import ARTICLE_CSV_COLUMNS, CSV_RECORD, FILES, LONG, build_schema
from feedbrief.sinks.files import (
    build_relative_path,
    write_csv_files,
    write_csv_parts,
    write_text_files,
)
from feedbrief.sources.article_csv import (
    daily_files,
    get_latest_reports,
    parse_files,
    read_files,
    explode_records,
)
from feedbrief.sources.feeds import parse_feed, scan_snapshots, with_payloads
from feedbrief.sources.folders import scan_folders
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    column,
    read_text_files,
    create_df,
    collect_rows,
    write_files,
)

NUMBERED_RECORD_SCHEMA = build_schema(CSV_RECORD, row_no=LONG)


def read_csv_records(spark, folder):
    return explode_records(read_files(scan_folders(spark, str(folder))))


def test_csv_output_matches_expected_bytes(spark, tmp_path):
    df = create_df(
        spark,
        "no long, a string, b string",
        [(2, 'say "한"', None), (1, " x\\ ", "1,2\r3")],
    )
    assert (
        write_csv_files(df, str(tmp_path), lit("out.csv"), "no", {"A": "a", "B": "b"})
        == 1
    )
    assert read_text_files(tmp_path) == {
        "out.csv": '\ufeffA,B\r\n x\\ ,"1,2\r3"\r\n"say ""한""",\r\n'
    }


def test_multipart_export_round_trips_and_is_overwritten_by_smaller_export(
    spark, tmp_path
):
    edge_cases = [
        "",
        "NA",
        "null",
        '"',
        '\\"',
        " a ",
        "a\r\nb\n",
        "🚨,",
        "\ufeff",
        "\x00",
        "x" * 300_000,
    ]
    records = [
        dict.fromkeys(CSV_RECORD.names, value) | {"row_no": no}
        for no, value in enumerate(edge_cases, 1)
    ]
    folder = tmp_path / "a folder %41"
    for expected in (records, records[:4], records[:2]):
        write_csv_parts(
            create_df(spark, NUMBERED_RECORD_SCHEMA, expected),
            str(folder),
            lit("d/x.csv"),
            "row_no",
            ARTICLE_CSV_COLUMNS,
            4,
        )
        assert_same_rows(read_csv_records(spark, folder), expected)
    assert sorted(read_text_files(folder)) == [
        f"d/x.csv/rows-00000000000{start_row}.csv" for start_row in (1, 5, 9)
    ]
    assert collect_rows(
        scan_folders(spark, str(folder)).select("folder", "file_name").distinct()
    ) == [{"folder": "d", "file_name": "x.csv"}]


@pytest.mark.parametrize("n_rows", [10, 130_000])
def test_output_layout_is_independent_of_size_and_readable_by_stdlib_csv(
    spark, tmp_path, n_rows
):
    def read_ids(*files):
        lines_per_file = (
            file.read_text(encoding="utf-8-sig").splitlines() for file in files
        )
        return [
            int(record["N"])
            for lines in lines_per_file
            for record in csv.DictReader(lines)
        ]

    df = (
        spark.range(1, n_rows + 1)
        .withColumn("text", col("id").cast("string"))
        .repartition(4)
    )
    write_csv_files(df, str(tmp_path), lit("desk.csv"), "id", {"N": "text"})
    write_csv_parts(df, str(tmp_path), lit("store.csv"), "id", {"N": "text"})
    parts = sorted((tmp_path / "store.csv").iterdir())
    assert (
        read_ids(tmp_path / "desk.csv")
        == read_ids(*parts)
        == list(range(1, n_rows + 1))
    )
    assert len(parts) == 1 + n_rows // 100_000


def test_corrupt_part_makes_entire_export_unreadable(spark, tmp_path):
    export_name = "daily_news_2024-01-01.csv"
    write_files(
        tmp_path,
        {
            f"{export_name}/rows-{1:012}.csv": "Title\nfine\n",
            f"{export_name}/rows-{2:012}.csv": 'Title\n"cut',
        },
    )
    audit_df = file_audit(parse_files(daily_files(scan_folders(spark, str(tmp_path)))))
    assert audit_df.select("outcome", "n_rows").collect() == [("unreadable", 0)]
    assert collect_rows(read_csv_records(spark, tmp_path)) == []


@pytest.mark.parametrize("range_bytes", [1, 7, 40])
def test_split_read_matches_whole_file_read(spark, tmp_path, range_bytes):
    # Synthetic fuzz input: files with random quotes and line breaks, some containing invalid UTF-8.
    rng = random.Random(range_bytes)
    header = '"Title",Link,"Note\n",Summary,Source,Date,Time,,,'
    tokens = [
        '"',
        '"',
        '""',
        ',"',
        '"\n',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "한",
        "long text " * 5,
    ]
    for file_no in range(150):
        prefix = (
            rng.choice(["", "\ufeff"])
            + rng.choice(["", "\r\n" * 30])
            + rng.choice([header] * 9 + ["Title", ""])
        )
        body = "".join(rng.choices(tokens, k=rng.choice([0, 10, 60]))) + rng.choice(
            ["", "\n", '"\n']
        )
        (tmp_path / f"{file_no}.csv").write_bytes(
            f"{prefix}\n{body}".encode() + b"\n\xff" * (file_no % 30 == 0)
        )
    files_df = scan_folders(spark, str(tmp_path))
    whole_df = read_files(files_df)
    split_df = read_files(files_df, range_bytes)

    def summarize_outcomes(df):
        return df.groupBy("file_name", "outcome").agg(
            F.sum("n_bytes"), count_if(df.outcome == "unreadable")
        )

    assert split_df.count() > 200 and set(column(whole_df, "outcome")) >= {
        "loaded",
        "unreadable",
    }
    assert_same_rows(
        summarize_outcomes(split_df), collect_rows(summarize_outcomes(whole_df))
    )
    assert_same_rows(
        explode_records(split_df, "file_name"),
        collect_rows(explode_records(whole_df, "file_name")),
    )


@pytest.mark.parametrize("range_bytes", [4, 1000])
def test_file_deleted_after_listing_is_marked_unreadable_without_failing_job(
    spark, tmp_path, range_bytes
):
    files_df = scan_folders(
        spark,
        write_files(tmp_path, dict.fromkeys(["gone.csv", "kept.csv"], "Title\na\nb\n")),
    )
    (tmp_path / "gone.csv").unlink()
    parsed_df = read_files(files_df, range_bytes)
    assert column(parsed_df.filter("outcome = 'unreadable'"), "file_name") == [
        "gone.csv"
    ]
    assert column(explode_records(parsed_df), "title") == ["a", "b"]


def test_scan_skips_only_internal_folders_and_temp_files(spark, tmp_path):
    expected_paths = ["_apac/a.csv", ".hidden/_b.csv", "region/desk/deep/c.csv"]
    write_files(
        tmp_path,
        dict.fromkeys(
            [*expected_paths, "_apac/_status/table/part-0", f"_apac/.{'0' * 32}.tmp"],
            "",
        ),
    )
    paths_df = scan_folders(spark, str(tmp_path)).select(
        concat_ws("/", "folder", "file_name").alias("path")
    )
    assert column(paths_df, "path") == sorted(expected_paths)


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    write_files(tmp_path, {"x.csv": 'Title,Link\r\na\rb,l\r\r\n"c\r","\r\n"\n'})
    records_df = (
        read_csv_records(spark, tmp_path).orderBy("row_no").select("title", "link")
    )
    assert records_df.collect() == [("a\rb", "l\r"), ("c\r", "\r\n")]


def test_selects_latest_version_of_archived_daily_file(spark):
    versions = [(1, "2024-01-03"), (2, "2024-01-03"), (3, "2024-01-02")]
    archive_df = create_df(
        spark,
        FILES,
        [
            (file_id, "desk", "daily_news_2024-01-01.csv", parse_timestamp(day), b"")
            for file_id, day in versions
        ],
    )
    assert column(daily_files(archive_df), "file_id") == [2]


def test_relative_paths_prevent_path_traversal_and_collisions(spark, tmp_path):
    folders = [
        "",
        "..",
        "../..",
        "%..",
        "/abs",
        "a",
        "a/",
        "a//b",
        "a/b",
        ".",
        "s3://bucket",
    ]
    df = create_df(
        spark,
        "folder string, name string",
        [(folder, name) for folder in folders for name in ("f", "../f")],
    )
    write_text_files(
        df, str(tmp_path / "x" / "out"), build_relative_path("folder", "name"), "name"
    )
    assert (
        len(read_text_files(tmp_path))
        == len(read_text_files(tmp_path / "x" / "out"))
        == 2 * len(folders)
    )


def test_selects_latest_report_by_mtime_without_opening_other_files(spark, tmp_path):
    files_oldest_first = {
        "a/report_2024-02.csv": "Title\nnewer name\n",
        "a/report_2024-01.csv": "Title\nmodified last\n",
        "a/ai_insight_summary_x.csv": "Title\ninsight\n",
        "b/c/good.csv": "Title\nmust not stand in\n",
        "b/c/empty.csv": "",
    }
    write_files(tmp_path, files_oldest_first)
    files_df = scan_folders(spark, str(tmp_path))
    (tmp_path / "a/report_2024-02.csv").unlink()
    (tmp_path / "a/report_2024-02.csv").mkdir()
    parsed_df = parse_files(get_latest_reports(files_df))
    assert column(parsed_df, "outcome", "folder") == ["loaded", "empty"]
    assert column(explode_records(parsed_df), "title") == ["modified last"]


def test_scan_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_folders(spark, str(tmp_path / "absent"))


def test_quotes_inside_unquoted_field_are_literal(spark, tmp_path):
    write_files(tmp_path, {"x.csv": 'Title,Link\n5" disk,l\n"",\n'})
    assert column(read_csv_records(spark, tmp_path), "title", "row_no") == [
        '5" disk',
        "",
    ]


def test_reads_snapshot_payloads_and_errors(spark, tmp_path):
    snapshot_files = {
        "run=60/feed_pos=1/a.xml": "<rss/>",
        "run=60/feed_pos=2/a.xml": "",
    }
    write_files(tmp_path, snapshot_files | {"run=120/feed_pos=1/a.error": "timeout"})
    rows = collect_rows(
        with_payloads(scan_snapshots(spark, str(tmp_path))).drop("uri"),
        "collected_at",
        "feed_pos",
    )
    assert len({row.pop("snapshot_id") for row in rows}) == 3
    assert [tuple(row.values()) for row in rows] == [
        (parse_timestamp("1970-01-01T00:01"), 1, b"<rss/>", None),
        (parse_timestamp("1970-01-01T00:01"), 2, b"", None),
        (parse_timestamp("1970-01-01T00:02"), 1, None, "timeout"),
    ]


def test_malicious_xml_is_flagged_without_failing_job(spark, tmp_path):
    # Synthetic payloads that try to read a local file (XXE) or exhaust memory (billion laughs).
    write_files(tmp_path, {"private.txt": "private"})
    rss_body = "<rss><channel><item><title>&e9;</title></item></channel></rss>"
    nested_entities = "".join(
        f'<!ENTITY e{level} "{f"&e{level - 1};" * 20}">' for level in range(1, 10)
    )
    documents = [
        f'<!DOCTYPE rss [<!ENTITY e9 SYSTEM "file://{tmp_path}/private.txt">]>{rss_body}',
        f'<!DOCTYPE rss [<!ENTITY e0 "laugh">{nested_entities}]>{rss_body}',
        f'<!DOCTYPE rss SYSTEM "rss.dtd">{rss_body}',
        '<?xml version="1.0" encoding="hex"?><rss/>',
    ]
    df = create_df(
        spark,
        "no long, payload binary",
        enumerate(document.encode() for document in documents),
    )
    statuses = column(
        df.withColumn("status", parse_feed(col("payload"))["status"]), "status", "no"
    )
    assert statuses == ["malformed", "malformed", "malformed", "undecodable"]
