"""Tests for the translator and insight ranker trained on logs, using synthetic cases and holdout metrics."""

import random
import re
from collections import Counter
from itertools import product
from operator import itemgetter
from statistics import mean

import pytest

from feedbrief import schemas
from feedbrief.functions.extractive import rouge1_f_score
from feedbrief.functions.language import StopWords
from feedbrief.jobs import learn
from feedbrief.learning.insight_ranker import InsightRanker
from feedbrief.learning.translator import LearnedTranslator
from feedbrief.plans.insights import generate_article_insights
from feedbrief.queries import insights, languages
from tests import brute_force as plain
from tests.support import (
    parse_timestamp,
    column,
    get_data_dir,
    create_df,
    collect_rows,
    run_sql,
    read_table_rows,
)

# Syllables and suffixes used to generate synthetic company names.
ROMANIZED_SYLLABLES = {
    "한": "han",
    "빛": "bit",
    "새": "sae",
    "솔": "sol",
    "미": "mi",
    "누": "nu",
}
SUFFIX_TRANSLATIONS = {"은행": "Bank", "항공": "Air"}


def rouge_1(text: str, reference: str) -> float:
    text_counts = Counter(plain.words(text))
    reference_counts = Counter(plain.words(reference))
    return (
        2
        * (text_counts & reference_counts).total()
        / max(1, text_counts.total() + reference_counts.total())
    )


def test_translator_copies_numbers_reorders_transliterates_names_and_rejects_unknown_text(
    spark, tmp_path
):
    rng = random.Random(0)
    names = [
        (
            a + b + suffix,
            f"{(ROMANIZED_SYLLABLES[a] + ROMANIZED_SYLLABLES[b]).title()} {SUFFIX_TRANSLATIONS[suffix]}",
        )
        for a, b, suffix in product(
            ROMANIZED_SYLLABLES, ROMANIZED_SYLLABLES, SUFFIX_TRANSLATIONS
        )
        if a + b not in ("새솔", "한빛")
    ]
    translation_pairs = [
        ("하나. 둘.", "One. Two."),
        ("셋! 하나.", "Three! One."),
        ("넷. 다섯.", "Four and five."),
    ]
    translation_pairs.append(
        ("담당자는 Vault Pro 장비 3대를 껐다.", "Staff shut down 3 units of Vault Pro.")
    )
    for i in range(80):
        (buyer, buyer_en), (seller, seller_en) = rng.sample(names, 2)
        noise = "Reportedly: " * (i % 20 == 0)
        translation_pairs.append(
            (
                f"{buyer} 측은 {seller}의 지분을 모두 샀다.",
                f"{noise}All shares of {seller_en} went to {buyer_en}.",
            )
        )
    rows = [
        (translation_id, parse_timestamp("2024-01-01"), *pair, None)
        for translation_id, pair in enumerate(translation_pairs)
    ]
    rows.append(
        (
            999,
            parse_timestamp("2024-01-02"),
            "가장 새 글이다.",
            "A held-out reply.",
            None,
        )
    )
    _, holdout_df = learn.learn_translator(
        create_df(spark, schemas.TRANSLATIONS, rows), str(tmp_path)
    )

    expected = {
        "둘.\n셋!": "Two. Three!",
        "담당자는 Gate 장비 1,200대를 껐다.": "Staff shut down 1,200 units of Gate.",
        "새솔항공 측은 한빛은행의 지분을 모두 샀다. "
        * 300: " ".join(["All shares of Hanbit Bank went to Saesol Air."] * 300),
        "모르는곳 측은 한빛은행의 지분을 모두 샀다.": None,
        "하나. 넷.": None,
        "가장 새 글이다.": None,
        "": None,
    }
    translated_rows = collect_rows(
        LearnedTranslator.load(spark, str(tmp_path))(
            create_df(spark, "text string", zip(expected))
        )
    )
    assert {row["text"]: row["response"] for row in translated_rows} == expected
    assert "1 of 2 sentences were never translated before" in [
        row["error"] for row in translated_rows
    ]
    scores = spark.read.parquet(f"{tmp_path}/{learn.HELD_OUT_SCORES_DIR}").first()
    assert (
        holdout_df.count(),
        scores.n_texts,
        scores.n_translated,
        scores.precision,
    ) == (16, 16, 15, 1.0)


# The newest texts also mention entities absent from the training data, which the translator must not guess.
@pytest.mark.parametrize(
    "size, coverage, precision", [("sf0.01", 0.6, 0.95), ("sf0.1", 0.85, 0.95)]
)
def test_translator_meets_holdout_precision_and_covers_backlog(
    spark, size, coverage, precision
):
    data_dir, references = get_data_dir(size), {}
    for row in sorted(
        read_table_rows(data_dir, "translations"),
        key=itemgetter("translated_at", "translation_id"),
    ):
        if row["error"] is None and row["text_en"] and (row["text"] or "").strip():
            references.setdefault(row["text"].strip(), row["text_en"])
    result_rows = collect_rows(languages.translator_learn(spark, data_dir), "text")
    holdout_rows, backlog_rows = (
        [row for row in result_rows if row["kind"] == kind]
        for kind in ("held_out", "backlog")
    )
    assert [row["text"] for row in holdout_rows] == sorted(
        list(references)[-(len(references) // 5) :]
    )
    assert [row["text"] for row in backlog_rows] == sorted(
        run_sql(data_dir, languages.TRANSLATION_BACKLOG_SQL)[0].to_pylist()
    )
    assert not re.search(
        "[가-힣]", "".join(row["text_en"] or "" for row in result_rows)
    )
    assert (
        min(
            mean(bool(row["text_en"]) for row in rows)
            for rows in (holdout_rows, backlog_rows)
        )
        >= coverage
    )
    translated_rows = [row for row in holdout_rows if row["text_en"]]
    assert (
        mean(
            plain.words(row["text_en"]) == plain.words(references[row["text"]])
            for row in translated_rows
        )
        >= precision
    )


def test_rouge1_clips_repeated_word_counts(spark):
    pairs = [
        ("a a b", "A c a a"),
        ("", ""),
        ("!", "x"),
        ("é 한 1", "한, É"),
        ("w " * 20_000, "w w"),
    ]
    pairs_df = create_df(
        spark,
        "no long, a string, b string",
        [(i, *pair) for i, pair in enumerate([*pairs, ("a", None)])],
    )
    actual = column(
        pairs_df.withColumn("overlap", rouge1_f_score("a", "b")), "overlap", "no"
    )
    assert actual == [*(rouge_1(*pair) for pair in pairs), None]


def test_ranker_learns_quoted_sentences_and_works_as_summarizer(spark, tmp_path):
    rng, rows, calls = random.Random(0), [], []
    for article_no in range(200):
        key_sentences = [
            f"The attackers stole {article_no} records.",
            f"The breach cost {article_no} crowns.",
        ]
        filler_sentences = [
            f"The staff of office{article_no} met at noon.",
            f"The weather in town{article_no} was fine.",
            "It is a firm.",
        ]
        shuffled = rng.sample(key_sentences + filler_sentences, 5)
        rows.append(
            {"report_id": 1, "article_no": article_no, "summary": " ".join(shuffled)}
        )
        response = " ".join(
            sentence for sentence in shuffled if sentence in key_sentences
        )
        calls.append(
            (
                article_no,
                parse_timestamp("2024-01-01"),
                "insight",
                1,
                article_no,
                response,
                None,
            )
        )
    articles_df = create_df(spark, schemas.REPORT_ROWS, rows)
    ranker, _ = learn.learn_insight_ranker(
        articles_df, create_df(spark, schemas.MODEL_CALLS, calls), str(tmp_path)
    )
    scores = dict(
        spark.read.parquet(f"{tmp_path}/{learn.HELD_OUT_SCORES_DIR}")
        .select("method", "mean_overlap")
        .collect()
    )
    assert (
        scores.pop("model") == 1.0 and len(scores) == 3 and max(scores.values()) < 0.7
    )

    loaded_ranker = InsightRanker.load(spark, str(tmp_path))
    insights_df = generate_article_insights(
        articles_df, ["report_id"], StopWords.built_in().detect_language, loaded_ranker
    )
    assert column(insights_df, "ai_insight", "article_no") == [
        call[5] for call in calls[:6]
    ]
    corrupted_calls = calls[:160] + [
        (*call[:5], "The weather was fine.", None) for call in calls[160:]
    ]
    corrupted_calls = create_df(spark, schemas.MODEL_CALLS, corrupted_calls)
    retrained_ranker, _ = learn.learn_insight_ranker(
        articles_df.repartition(5), corrupted_calls, str(tmp_path)
    )
    assert retrained_ranker.weights == ranker.weights


def test_ranker_is_comparable_to_best_baseline_on_holdout(spark, tables):
    def article_key(row: dict) -> tuple[int, int]:
        return row["report_id"], row["article_no"]

    def join_and_truncate(selected_sentences: list[str]) -> str:
        return " ".join(" ".join(selected_sentences).split()[:60])

    frequency_baseline = {
        article_key(row): row["ai_insight"]
        for row in run_sql(tables, insights.KEY_SENTENCES_SQL).to_pylist()
    }
    english_rows = [
        row
        for row in read_table_rows(tables, "report_rows")
        if article_key(row) in frequency_baseline
    ]
    summaries = {article_key(row): row["summary"].strip() for row in english_rows}
    references = {}
    for call in sorted(
        read_table_rows(tables, "model_calls"),
        key=itemgetter("called_at", "call_id"),
        reverse=True,
    ):
        is_successful = call["error"] is None and call["response"] is not None
        if (
            call["task"] == "insight"
            and is_successful
            and article_key(call) in summaries
        ):
            references.setdefault(summaries[article_key(call)], call["response"])
    holdout_summaries = list(references)[: len(references) // 5]
    overlaps = {}

    result_rows = collect_rows(insights.insight_ranker(spark, tables))
    assert sorted(map(article_key, result_rows)) == sorted(summaries)
    for row in result_rows:
        summary, reference = summaries[article_key(row)], references.get(
            summaries[article_key(row)]
        )
        assert row["held_out"] == (summary in holdout_summaries) and set(
            row["ai_insight"].split()
        ) <= set(summary.split())
        assert row["overlap"] == (
            None if reference is None else rouge_1(row["ai_insight"], reference)
        )
        if row["held_out"]:
            sentences = re.split(r"(?<=[.!?])\s+", summary)
            candidates = (
                row["ai_insight"],
                join_and_truncate(sentences[:2]),
                join_and_truncate(sentences[-2:]),
                frequency_baseline[article_key(row)],
            )
            overlaps[summary] = [rouge_1(insight, reference) for insight in candidates]
    if len(references) >= 125:
        model_score, *baseline_scores = map(mean, zip(*overlaps.values()))
        assert model_score >= 0.98 * max(baseline_scores)
