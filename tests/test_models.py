"""Tests for model calls: batching, failures, restarts and map-reduce over long reports. All models are fakes."""

import io
import json
import re
import sys
import urllib.error
from collections import Counter
from dataclasses import replace
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, format_string, lit

from feedbrief import schemas
from feedbrief.functions.language import StopWords
from feedbrief.jobs.analyse import translate_backlog
from feedbrief.learning.insight_ranker import InsightRanker
from feedbrief.models import adapters
from feedbrief.models.inference import NOT_SENT_ERROR, Model, call_model
from feedbrief.plans.briefings import ModelWriter
from feedbrief.plans.translation import make_model_translator
from feedbrief.queries import briefings, insights, languages
from feedbrief.sinks.table import PartitionedTable
from tests.odd_rows import KOREAN_TEXT
from tests.support import (
    SimulatedCrash,
    parse_timestamp,
    column,
    create_df,
    collect_rows,
    run_sql,
)


def make_fake_model(reply_fn, failing: str | None = None) -> Model:
    def generate(prompts):
        if failing and any(failing in prompt for prompt in prompts):
            raise RuntimeError("quota spent")
        return [reply_fn(prompt) for prompt in prompts]

    return Model("fake", lambda: generate, batch_size=4, max_parallel=2)


class RecordingModel:
    """A fake model that records every prompt to a file, even if the response is never logged."""

    def __init__(self, folder, reply_fn=lambda prompt: "noted"):
        self._path = path = folder / "prompts.jsonl"

        def record_and_reply(prompt):
            with open(path, "ab", buffering=0) as prompt_file:
                prompt_file.write(json.dumps(prompt).encode() + b"\n")
            return reply_fn(prompt)

        self.model = make_fake_model(record_and_reply)

    def prompts(self) -> list[str]:
        return [json.loads(line) for line in self._path.read_text().splitlines()]


def add_up(prompt: str) -> str:
    """Return the sum of the bracketed numbers, so a dropped or duplicated article changes the total."""
    return f"[{sum(map(int, re.findall(r'\[(\d+)\]', prompt)))}]".ljust(40, ".")


def generate_briefs(spark, model: Model, log_path) -> list[dict]:
    articles = [(1, no, "t", f"[{no}]") for no in range(1, 61)] + [(2, 1, "t", "[5]")]
    reports_df = create_df(spark, "report_id long, n_articles long", [(1, 60), (2, 1)])
    articles_df = create_df(
        spark, "report_id long, article_no long, title string, body_en string", articles
    )
    return collect_rows(
        ModelWriter(model, str(log_path), max_chars=220)(
            reports_df, articles_df, ["report_id"]
        ),
        "report_id",
    )


def test_call_model_deduplicates_prompts_and_retries_only_failures(spark, tmp_path):
    df = create_df(
        spark, "no long, text string", enumerate(["a", "bad", "a", "c", None])
    )
    first_run = call_model(
        df, col("text"), make_fake_model(str.upper, failing="bad"), str(tmp_path)
    )
    assert column(first_run, "response", "no") == ["A", None, "A", "C", None]
    assert column(first_run, "error", "no") == [None, "quota spent", None, None, None]
    second_run = call_model(
        df, col("text"), make_fake_model(lambda prompt: "second try"), str(tmp_path)
    )
    assert column(second_run, "response", "no") == ["A", "second try", "A", "C", None]
    assert column(spark.read.parquet(str(tmp_path)), "run_no") == [1, 1, 1, 2]


def test_restart_after_crash_resends_at_most_one_wave(spark, tmp_path, monkeypatch):
    def crash_on_third_append(log_table, responses_df, append=PartitionedTable.append):
        if len(log_table.partitions()) == 2:
            responses_df.collect()
            raise SimulatedCrash
        return append(log_table, responses_df)

    recorder = RecordingModel(tmp_path)
    call_args = (
        spark.range(100),
        col("id").cast("string"),
        replace(recorder.model, calls_per_task=10),
        str(tmp_path / "log"),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "append", crash_on_third_append)
        call_model(*call_args)
    n_lost = len(recorder.prompts()) - spark.read.parquet(call_args[-1]).count()
    assert column(call_model(*call_args), "response") == ["noted"] * 100
    assert 0 < n_lost <= 30 and len(recorder.prompts()) == 100 + n_lost


def test_exhausted_quota_defers_remaining_prompts_to_next_run(spark, tmp_path):
    exhausted_model = replace(
        make_fake_model(str, failing="x"),
        batch_size=1,
        calls_per_task=10,
        give_up_after=3,
    )
    prompt = format_string("x%s", "id")
    errors = column(
        call_model(spark.range(100), prompt, exhausted_model, str(tmp_path)), "error"
    )
    assert Counter(errors) == {"quota spent": 6, NOT_SENT_ERROR: 94}
    assert (
        call_model(spark.range(100), prompt, make_fake_model(str), str(tmp_path))
        .filter("error IS NULL")
        .count()
        == 100
    )


def test_non_string_response_is_reported_as_error(spark, tmp_path):
    result_df = call_model(
        spark.range(1), lit("a"), make_fake_model(lambda prompt: None), str(tmp_path)
    )
    assert column(result_df, "error") == [
        "the model did not return one text per prompt"
    ]


def test_long_report_is_reduced_without_loss_and_resumes_after_failure(spark, tmp_path):
    long_brief, short_brief = generate_briefs(
        spark, make_fake_model(add_up, failing="[33]"), tmp_path
    )
    assert (long_brief["response"], long_brief["error"]) == (None, "quota spent")
    assert (
        short_brief["response"][:3],
        short_brief["n_levels"],
        short_brief["n_calls"],
    ) == ("[5]", 1, 1)

    long_brief, short_brief = generate_briefs(spark, make_fake_model(add_up), tmp_path)
    assert (
        long_brief["response"].startswith(f"[{sum(range(61))}]")
        and long_brief["n_levels"] == 3
    )
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == long_brief["n_calls"] + short_brief["n_calls"] + 1
    )


def test_reduce_fails_instead_of_looping_when_output_does_not_shrink(spark, tmp_path):
    long_brief, short_brief = generate_briefs(
        spark, make_fake_model(lambda prompt: prompt), tmp_path
    )
    assert "too long" in long_brief["error"] and short_brief["error"] is None


def test_translate_backlog_deduplicates_texts_and_retries_failures(spark, tmp_path):
    summaries = [
        KOREAN_TEXT,
        f" {KOREAN_TEXT}",
        f"{KOREAN_TEXT} 둘째",
        f"{KOREAN_TEXT} 셋째",
    ]
    report_df = create_df(
        spark,
        schemas.REPORT_ROWS,
        [{"report_id": 1, "summary": summary} for summary in summaries],
    )
    translations_df = create_df(
        spark,
        schemas.TRANSLATIONS,
        [(1, parse_timestamp("2024-01-01"), summaries[3], "done", None)],
    )
    inputs = (
        report_df,
        ["report_id"],
        StopWords({}).detect_language,
        translations_df,
        str(tmp_path / "attempts"),
    )

    def run_translation(model: Model, day: str) -> list[tuple]:
        attempts_df = translate_backlog(
            *inputs,
            make_model_translator(model, str(tmp_path / "log")),
            parse_timestamp(day),
        )
        return sorted(attempts_df.select("text", "text_en", "error").collect())

    first_run = run_translation(
        make_fake_model(lambda text: "one", failing="둘째"), "2024-01-02"
    )
    assert first_run == [
        (KOREAN_TEXT, "one", None),
        (summaries[2], None, "quota spent"),
    ]
    assert run_translation(make_fake_model(lambda text: "two"), "2024-01-03") == [
        (summaries[2], "two", None)
    ]


def test_every_backlog_text_gets_a_translation_or_an_error(spark, sample):
    attempts = collect_rows(languages.translate_generated(spark, sample), "text")
    backlog = run_sql(sample, languages.TRANSLATION_BACKLOG_SQL)
    assert [row["text"] for row in attempts] == sorted(backlog["text"].to_pylist())
    assert all((row["text_en"] is None) != (row["error"] is None) for row in attempts)
    translated = [row["text_en"] for row in attempts if row["error"] is None]
    assert len(translated) >= len(attempts) / 2 and not re.search(
        "[가-힣]", "".join(translated)
    )


def test_translator_receives_each_backlog_text_once(spark, sample, tmp_path):
    recorder = RecordingModel(tmp_path)
    attempts_df = languages.translate_generated(
        spark, sample, make_model_translator(recorder.model, str(tmp_path / "log"))
    )
    assert sorted(recorder.prompts()) == sorted(
        run_sql(sample, languages.TRANSLATION_BACKLOG_SQL)["text"].to_pylist()
    )
    assert set(column(attempts_df, "text_en")) == {"noted"}


def test_summarizer_receives_each_english_article_once_untruncated(
    spark, sample, tmp_path
):
    recorder = RecordingModel(tmp_path)
    generated = collect_rows(
        insights.article_insights_generated(spark, sample, recorder.model)
    )
    assert len(generated) == run_sql(sample, insights.KEY_SENTENCES_SQL).num_rows
    articles = {f"Title: {row['title']}\n\nBody: {row['summary']}" for row in generated}
    assert sorted(
        prompt.rpartition("\n\n")[0] for prompt in recorder.prompts()
    ) == sorted(articles)
    assert {(row["ai_insight"], row["model"]) for row in generated} == {
        ("noted", "fake")
    }


@pytest.mark.parametrize(
    "query", [briefings.trend_briefing_generated, briefings.briefing_reduce_rounds]
)
def test_briefing_model_receives_each_article_once_untruncated(
    spark, sample, tmp_path, query
):
    recorder = RecordingModel(tmp_path)
    ok_report_ids = set(
        column(
            query(spark, sample, recorder.model).filter("status = 'ok'"), "report_id"
        )
    )
    bodies = [
        row
        for row in run_sql(sample, languages.ENGLISH_BODIES_SQL).to_pylist()
        if row["report_id"] in ok_report_ids
    ]
    block_counts = Counter(
        "--- Article {article_no} ---\nTitle: {title}\nBody: {body_en}\n".format(**row)
        for row in bodies
    )
    sent_text = "".join(recorder.prompts())
    assert len(block_counts) > 500 and all(
        sent_text.count(block) == count for block, count in block_counts.items()
    )


def test_offline_summarizer_extracts_from_every_english_article(spark, sample):
    generated = collect_rows(insights.article_insights_generated(spark, sample))
    assert len(generated) == run_sql(sample, insights.KEY_SENTENCES_SQL).num_rows
    for row in generated:
        source_words = row["summary"].split()
        insight_words = row["ai_insight"].split()
        assert (row["status"], row["model"]) == ("ok", None)
        assert min(20, len(source_words)) <= len(insight_words) <= 60 and set(
            insight_words
        ) <= set(source_words)


def test_offline_summarizer_finds_key_sentence_at_end_of_long_article(spark):
    filler = "Staff met as usual on Monday. " * 500
    key_sentence = "Wipers now strike hospitals."
    padding_counts = product(range(5), repeat=2)
    df = create_df(
        spark,
        "title string, summary string",
        [("Wipers", filler + key_sentence), ("Routine", filler.strip())],
    )
    training_rows = [
        (
            f"{filler[: 30 * before]}{key_sentence} {filler[: 30 * after]}".strip(),
            key_sentence,
        )
        for before, after in padding_counts
    ]
    ranker = replace(
        InsightRanker.fit(
            create_df(spark, "summary string, reply string", training_rows)
        ),
        min_words=20,
    )
    routine_insight, news_insight = column(ranker(df), "response", "title")
    assert news_insight.endswith(key_sentence) and "Wipers" not in routine_insight


def test_hosted_model_retries_transient_errors_and_preserves_error_message(monkeypatch):
    requests = []
    statuses = iter([429, 503, None, 200, 403, 429, 429, 429, 429])

    def fake_urlopen(request, timeout):
        requests.append(request)
        if (status := next(statuses)) is None:
            raise TimeoutError
        if status != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "refused", None, io.BytesIO(b"quota exceeded")
            )
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "hello"}}]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr("time.sleep", lambda seconds: None)
    # Dummy API key for this test only.
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    generate = adapters.hosted_chat_model(
        "https://model.example/chat", "m", "MODEL_KEY", "Be brief."
    ).load()
    assert generate(["hi"]) == ["hello"]
    assert requests[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert [
        message["content"] for message in json.loads(requests[0].data)["messages"]
    ] == ["Be brief.", "hi"]
    with pytest.raises(RuntimeError, match="403.*quota exceeded"):
        generate(["hi"])
    with pytest.raises(RuntimeError, match="rate limit"):
        generate(["hi"])


def test_pretrained_summarizer_decodes_without_sampling(monkeypatch):
    def fake_pipeline(task, model, device):
        return lambda prompts, **options: [
            {"summary_text": json.dumps(options)} for _ in prompts
        ]

    monkeypatch.setitem(
        sys.modules, "transformers", SimpleNamespace(pipeline=fake_pipeline)
    )
    responses = adapters.pretrained_summarizer("some/checkpoint").load()(["a", "b"])
    assert json.loads(responses[1]) == {
        "batch_size": 2,
        "min_length": 20,
        "max_length": 60,
        "do_sample": False,
    }
