import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedbrief.llm import mixing
from feedbrief.llm.mixing import (
    Margin,
    fit_mixture,
    mix_documents,
    add_token_count_and_topic,
)
from feedbrief.llm.topics import TopicModel
from tests.llm.support import make_documents_df, words
from tests.support import column, create_df, collect_rows

PROFILE_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
MARGINS = [
    Margin("source", {"web": 2, "books": 1}, other=1),
    Margin("lang", {"en": 0.6, "de": 0.4}),
    Margin("topic", exponent=0),
]


@pytest.fixture(scope="module")
def profiles(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(40_000):
        source = rng.choices(["web", "books", "forum", None], [12, 3, 2, 1])[0]
        lang = rng.choices(["en", "de", "xx"], [8 if source == "web" else 2, 2, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choices([0, 1], [3, 1])[0],
                rng.randint(1, 400 if source == "books" else 90),
            )
        )
    return create_df(spark, PROFILE_SCHEMA, rows)


def test_expected_and_sampled_tokens_match_margin_targets(profiles):
    sample_df = fit_mixture(profiles, MARGINS, 0.15).sample(profiles)
    token_budget = 0.15 * profiles.agg(F.sum("n_tokens")).first()[0]
    target_shares = {
        "source = 'web'": 0.5,
        "source = 'books'": 0.25,
        "lang = 'de'": 0.4,
        "lang = 'xx'": 0,
        "topic = 1": 0.5,
        "true": 1,
    }
    for predicate, share in target_shares.items():
        expected, actual = (
            sample_df.filter(predicate)
            .selectExpr("sum(n_tokens * probability)", "sum(n_tokens * int(sampled))")
            .first()
        )
        assert expected == pytest.approx(
            share * token_budget, rel=1e-5
        ) and actual == pytest.approx(expected, rel=0.08)


def test_sample_depends_on_seed_but_not_partitioning(profiles):
    mixture = fit_mixture(profiles, MARGINS, 0.15)
    baseline_ids, repartitioned_ids, reseeded_ids = (
        column(mixture.sample(df, seed).filter("sampled"), "doc_id")
        for df, seed in [(profiles, 0), (profiles.repartition(5), 0), (profiles, 1)]
    )
    assert baseline_ids == repartitioned_ids != reseeded_ids


def test_undersized_level_is_fully_sampled_and_reported(spark):
    df = create_df(
        spark,
        PROFILE_SCHEMA,
        [
            (0, "small", "en", 0, 10),
            (1, "large", "en", 0, 990),
            (2, "large", "en", 0, None),
        ],
    )
    mixture = fit_mixture(
        df, [Margin("source", {"small": 1, "large": 1, "absent": 5})], 0.2
    )
    assert column(mixture.sample(df), "probability", "doc_id") == pytest.approx(
        [1, 100 / 990, 100 / 990]
    )
    small_row = collect_rows(mixture.report(), "level")[1]
    assert (
        small_row["level"],
        small_row["target_tokens"],
        small_row["expected_tokens"],
    ) == ("small", 100, 10)


def test_each_small_source_is_upweighted_to_its_target(spark):
    df = create_df(
        spark,
        PROFILE_SCHEMA,
        [(i, f"host{i}", "en", 0, 900 if i == 0 else 1) for i in range(101)],
    )
    sample_df = fit_mixture(df, [Margin("source")], 0.1).sample(df)
    assert column(sample_df, "probability", "doc_id") == pytest.approx(
        [100 * 30 / 130 / 900] + [100 / 130] * 100
    )


def test_many_equal_sized_sources_get_equal_probability(spark):
    rows = [
        (i, "some common words", f"host{i}" if i else None, "en") for i in range(1000)
    ]
    sample_df = mix_documents(
        create_df(spark, "doc_id long, text string, source string, lang string", rows)
    )
    assert column(sample_df, "probability") == pytest.approx([0.5] * 1000)


def test_rakes_all_cells_above_in_memory_limit(spark):
    n_pairs = 500_001
    df = spark.range(2 * n_pairs).selectExpr(
        "id doc_id", "id source", "1 + id % 2 * 3 n_tokens"
    )
    sample_df = fit_mixture(df, [Margin("source")], 0.3).sample(df)
    counts_df = sample_df.groupBy("n_tokens", F.round("probability", 9)).count()
    assert sorted(counts_df.collect()) == [(1, 0.5, n_pairs), (4, 0.25, n_pairs)]


def test_distributed_raking_matches_in_memory_raking(profiles, monkeypatch):
    margins = [Margin("source"), *MARGINS[1:]]
    in_memory = column(
        fit_mixture(profiles, margins, 0.5, max_sweeps=3).sample(profiles),
        "probability",
        "doc_id",
    )
    monkeypatch.setattr(mixing, "MAX_CELLS_IN_MEMORY", 0)
    distributed = column(
        fit_mixture(profiles, margins, 0.5, max_sweeps=3).sample(profiles),
        "probability",
        "doc_id",
    )
    assert distributed == pytest.approx(in_memory, rel=1e-12) and {0, 1} < set(
        distributed
    )


def test_probabilities_match_reference_per_document_raking(profiles):
    rows = collect_rows(profiles.filter("doc_id < 2000"), "doc_id")
    factors, token_budget = [0.3] * len(rows), 0.3 * sum(
        row["n_tokens"] for row in rows
    )
    for col_name in ["source", "lang", "topic"] * 60:
        total_tokens, expected_tokens = Counter(), Counter()
        for row, factor in zip(rows, factors):
            total_tokens[row[col_name]] += row["n_tokens"]
            expected_tokens[row[col_name]] += row["n_tokens"] * min(factor, 1)
        scale = token_budget / sum(count**0.5 for count in total_tokens.values())
        factors = [
            f
            * scale
            * total_tokens[row[col_name]] ** 0.5
            / expected_tokens[row[col_name]]
            for row, f in zip(rows, factors)
        ]
    mixture = fit_mixture(profiles.filter("doc_id < 2000"), mixing.DEFAULT_MARGINS, 0.3)
    actual = column(
        mixture.sample(profiles.filter("doc_id < 2000")), "probability", "doc_id"
    )
    assert (
        actual == pytest.approx([min(factor, 1) for factor in factors])
        and mixture.converged
    )
    assert not fit_mixture(profiles, MARGINS, 0.15, max_sweeps=1).converged


def test_topics_are_learned_and_named_by_keywords(spark):
    rng = random.Random(0)
    topic_keywords = [
        "lava crater magma erupts ashes".split(),
        "goal striker penalty league referee".split(),
    ]
    texts = [
        " ".join(["the", *rng.sample(topic_keywords[n % 2], 4), *words(rng, 3)])
        for n in range(100)
    ] + ["a b", None]
    docs_df = make_documents_df(spark, texts)
    topics = column(
        add_token_count_and_topic(docs_df, TopicModel.fit(docs_df, n_topics=2)),
        "topic",
        "doc_id",
    )
    assert topics == topics[:2] * 50 + [None, None]
    assert all(
        set(name.split("-")) <= set(keywords)
        for name, keywords in zip(topics, topic_keywords)
    )


def test_preserves_existing_topic_and_counts_unsegmented_scripts_by_character(spark):
    texts = [
        "Volcanoes erupt; volcanoes cool.",
        "港口在暴风雨过后 reopened ไทย",
        "한국어 낱말",
        None,
    ]
    sample_df = mix_documents(
        make_documents_df(spark, texts).withColumn("topic", lit("mine")),
        [Margin("topic")],
    )
    assert column(sample_df, "n_tokens", "doc_id") == [4, 12, 2, 0] and set(
        column(sample_df, "topic")
    ) == {"mine"}


def test_conflicting_topic_margin_preserves_other_targets_and_token_budget(spark):
    topic_sizes = [
        ("en", "a", 6000),
        ("en", "b", 2990),
        ("en", "c", 10),
        ("de", "d", 4000),
    ]
    rows = [
        (source, lang, topic, multiplier * n)
        for lang, topic, n in topic_sizes
        for source, multiplier in (("x", 1), ("y", 4))
    ]
    docs_df = create_df(
        spark, "source string, lang string, topic string, n_tokens long", rows
    )
    report_df = (
        fit_mixture(docs_df, mixing.DEFAULT_MARGINS, 0.5)
        .report()
        .filter("margin != 'topic'")
    )
    assert column(report_df, "expected_tokens", "level") == pytest.approx(
        [13_000, 19_500, 32_500 / 3, 65_000 / 3], 2e-3
    )


def test_topic_model_uses_all_documents_regardless_of_partitioning(spark):
    topic_keywords = ["lava crater magma", "goal striker penalty"]
    n_docs = 12_000
    docs_df = make_documents_df(
        spark, [f"{topic_keywords[n // 2 % 2]} pair{n // 2}" for n in range(n_docs)]
    )
    model, repartitioned_model = (
        TopicModel.fit(df, n_topics=1) for df in (docs_df, docs_df.repartition(5))
    )
    doc_freqs = dict.fromkeys(" ".join(topic_keywords).split(), n_docs // 2) | {
        f"pair{n}": 2 for n in range(n_docs // 2)
    }
    assert model.vocabulary.keys() == {word.encode() for word in doc_freqs}

    # All document vectors have the same norm, so the centroid direction follows from the document frequencies.
    idf = {word: math.log(n_docs / count) for word, count in doc_freqs.items()}
    norm = math.hypot(*(count * idf[word] for word, count in doc_freqs.items()))
    expected = [
        doc_freqs[word] * idf[word] ** 2 / norm
        for word in map(bytes.decode, model.vocabulary)
    ]
    assert model.weights[:, 0].tolist() == pytest.approx(expected)
    assert (repartitioned_model.vocabulary, repartitioned_model.weights.tolist()) == (
        model.vocabulary,
        model.weights.tolist(),
    )
