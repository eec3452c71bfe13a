"""End-to-end CLI tests from feed snapshots to a briefing, with each stage reading the previous stage's output."""

import csv
import json

import pytest

from feedbrief.cli import main
from feedbrief.models.inference import Model
from feedbrief.schemas import ENTRIES, TRANSLATIONS
from tests.odd_rows import ENGLISH_TEXT, KOREAN_TEXT
from tests.support import parse_timestamp, read_text_files, write_files, write_rows

RSS_FEED = (
    "<rss><channel><item><title>&lt;b&gt;Worm&lt;/b&gt; found</title><link>l</link>"
    f"<description>{ENGLISH_TEXT}</description><pubDate>Tue, 09 Jan 2024 16:30:00 +0000</pubDate></item>"
    "<item><title>Weather</title></item></channel></rss>"
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and parses its JSON output.

    '@' in the command expands to a temporary directory containing feeds, keywords and snapshots.
    """
    snapshots = {
        f"landed/run={int(parse_timestamp(day).timestamp())}/feed_pos=1/a.xml": RSS_FEED
        for day in ("2024-01-10", "2024-01-11")
    }
    config_files = {
        "feeds.csv": "feed_pos,feed_url\n1,https://a.example/rss\n",
        "keywords.csv": "keyword\nworm\n",
    }
    write_files(tmp_path, snapshots | config_files)

    def run_command(command: str) -> dict:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_individual_stages_match_full_pipeline_run(run, tmp_path):
    input_args = "--snapshots @landed --feeds @feeds.csv --keywords @keywords.csv"
    collect_result = run(
        f"collect {input_args} --store @store --quarantine @bad --export @daily"
    )
    assert collect_result == {"days": ["2024-01-10", "2024-01-11"]}
    assert run(
        "report-from-files --folders @daily --output @weekly --date 2024-01-15"
    ) == {"rows": 1}
    expected_counts = {"ok": 1, "folders_without_report": 0}
    assert run("insights --folders @weekly --output @insights") == expected_counts
    assert (
        run("briefing --folders @weekly --output @briefings --keywords @keywords.csv")
        == expected_counts
    )
    (report,) = read_text_files(tmp_path / "weekly").values()
    assert report.endswith(
        f"\r\n2024-01-10,01:30:00,Worm found,l,{ENGLISH_TEXT},https://a.example/rss\r\n"
    )

    counts = run(f"run {input_args} --output @all --date 2024-01-15")
    assert counts == {
        "collect": 2,
        "report": 1,
        "analyse": 1,
        "insights": 1,
        "briefing": 1,
    }
    for stage in ("daily", "weekly", "insights", "briefings"):
        outputs = (
            read_text_files(root / stage).items()
            for root in (tmp_path, tmp_path / "all")
        )
        stage_output, pipeline_output = (
            {name.partition("/")[0]: text for name, text in files} for files in outputs
        )
        assert pipeline_output == stage_output
    assert run(
        "import-files --folders @daily --output @imported --quarantine @unread"
    ) == {"rows": 2}


def test_collect_preserves_existing_desk_records(run, tmp_path):
    write_files(
        tmp_path,
        {
            "desk/daily_news_2024-01-10.csv": "Title\nmine\n",
            "desk/daily_news_2024-01-11.csv": "Link\nl\n",
        },
    )
    input_args = "--snapshots @landed --feeds @feeds.csv --keywords @keywords.csv"
    run(
        f"collect {input_args} --store @store --quarantine @bad --desk @desk --keys link"
    )
    titles = {
        name: [
            record["Title"]
            for record in csv.DictReader(text.removeprefix("\ufeff").splitlines())
        ]
        for name, text in read_text_files(tmp_path / "desk").items()
    }
    assert titles == {
        "daily_news_2024-01-10.csv": ["mine", "Worm found"],
        "daily_news_2024-01-11.csv": [""],
    }


def test_deliver_index_and_search_commands(run, tmp_path):
    write_files(
        tmp_path,
        {
            "desks.csv": "folder,source\na,https://a.example/rss\nb,https://a.example/rss\nc,other\n"
        },
    )
    run(
        "collect --snapshots @landed --feeds @feeds.csv --keywords @keywords.csv --store @store --quarantine @bad"
    )
    assert run(
        "deliver --store @store --folders @desks --subscriptions @desks.csv"
    ) == {"delivered": 4}
    assert {name.partition("/")[0] for name in read_text_files(tmp_path / "desks")} == {
        "a",
        "b",
    }
    write_files(
        tmp_path,
        {
            "desks.csv": "folder,source\na,https://a.example/rss\nnew,https://a.example/rss\n"
        },
    )
    assert run(
        "deliver --store @store --folders @desks --subscriptions @desks.csv --all-days"
    ) == {"delivered": 2}
    assert run("index --store @store --index @index")["n_stories"] == 1
    (hit,) = run("search --index @index --texts WORM weather")["hits"]
    assert (hit["search_text"], hit["title"]) == ("WORM", "Worm found")


def test_trends_command_writes_briefing_without_keywords(run, tmp_path):
    write_files(
        tmp_path,
        {"weekly/a/week.csv": f"Summary\n{ENGLISH_TEXT}\n{ENGLISH_TEXT} Again.\n"},
    )
    assert run("trends --folders @weekly --output @out --all-links") == {
        "articles": 2,
        "in_chapters": 2,
    }
    assert (
        "\n\n1. " in read_text_files(tmp_path / "out")["a/ai_overall_insights_week.txt"]
    )


def test_run_with_discover_flag_writes_trend_briefing(run, tmp_path):
    write_files(
        next(tmp_path.glob("landed/*/*")),
        {"b.xml": RSS_FEED.replace("<link>l", "<link>another")},
    )
    input_args = "--snapshots @landed --feeds @feeds.csv --keywords @keywords.csv"
    run(f"run {input_args} --output @all --date 2024-01-15 --discover")
    assert "\n최근 사례: Worm found\n" in "".join(
        read_text_files(tmp_path / "all" / "briefings").values()
    )


def test_briefing_command_translates_and_applies_length_thresholds(
    run, tmp_path, monkeypatch
):
    def fake_chat_model(url, name, key_variable=None, instruction=None):
        return Model(
            str(instruction),
            lambda: lambda prompts: [
                "in English" if instruction else p for p in prompts
            ],
        )

    monkeypatch.setattr("feedbrief.cli.hosted_chat_model", fake_chat_model)
    write_files(tmp_path, {"weekly/week.csv": "Summary\n짧은 글\n"})
    command = "briefing --folders @weekly --output @out --keywords @keywords.csv --chat url model --min-chars 3"
    assert run(command) == {"too_short": 1, "folders_without_report": 0}
    assert run(f"{command} --min-corpus-chars 10") == {
        "ok": 1,
        "folders_without_report": 0,
    }
    (prompt,) = read_text_files(tmp_path / "out").values()
    assert all(
        part in prompt
        for part in (
            "Body: in English",
            "positive and neutral",
            "lead sentence",
            "bullet points",
        )
    )


def test_store_maintenance_commands(run, tmp_path):
    entry = {
        "entry_id": 1,
        "collected_at": parse_timestamp("2024-01-10"),
        "feed_pos": 1,
        "entry_pos": 0,
        "feed_url": "u",
    }
    write_rows(
        tmp_path / "entries" / "0.parquet", ENTRIES, [entry | {"title_raw": "worm"}]
    )
    input_args = "--entries @entries --keywords @keywords.csv --store @store"
    assert run(f"store-entries {input_args}") == {"days": ["2024-01-10"]}
    assert run(f"ingest {input_args} --checkpoint @checkpoint") == {"stored_rows": 1}
    assert run(
        "merge-files --entries @entries --keywords @keywords.csv --output @desk"
    ) == {"days": ["2024-01-10"]}
    assert run("report --store @store --reports @reports --date 2024-01-17") == {
        "rows": 1
    }
    assert run("validate --store @store --output @faults") == {"faults": 1}
    assert run("drop-repeats --store @store") == {"files": 0}
    write_files(tmp_path, {"keywords.csv": "keyword\nbotnet\n"})
    assert run("refilter --store @store --keywords @keywords.csv") == {
        "days": ["2024-01-10"]
    }


def test_briefing_uses_new_translations(run, tmp_path):
    write_files(
        tmp_path,
        {
            "weekly/a/week.csv": f"Summary\n{KOREAN_TEXT} {KOREAN_TEXT}\n",
            "weekly/b/notes.txt": "",
        },
    )
    write_rows(
        tmp_path / "log.parquet",
        TRANSLATIONS,
        [
            (
                1,
                parse_timestamp("2024-01-01"),
                KOREAN_TEXT,
                "A worm " + "spread " * 9,
                None,
            )
        ],
    )
    translation_counts = run(
        "translate --folders @weekly --translations @log.parquet --output @new"
    )
    assert translation_counts == {"translated": 1, "failed": 0}
    briefing_counts = run(
        "briefing --folders @weekly --output @out --keywords @keywords.csv --translations @log.parquet @new"
    )
    assert briefing_counts == {"ok": 1, "folders_without_report": 1}


def test_query_command_runs_named_query_and_rejects_unknown_name(run, odd):
    assert run(f"query --name feeds.feed_health --data {odd} --output @health") == {
        "rows": 4
    }
    with pytest.raises(SystemExit):
        run(f"query --name feeds.unknown --data {odd} --output @health")
