import base64
import math
import random

import numpy as np
import pytest

from feedbrief.llm.labellers import BAD, GOOD, LabelModel
from feedbrief.llm.quality import classify_quality, fit_quality_classifier
from feedbrief.llm.queries import read_corpus_table
from tests.llm.support import make_documents_df, generate_prose, words
from tests.support import column


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate synthetic, deliberately low-quality text."""
    tokens = words(rng, rng.randint(40, 120))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            "$$$ ".join(tokens),
            " ".join(tokens[:1] * len(tokens)),
        ]
    )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.92, 0.97, 0.93])
    accuracy_on_bad = np.array([0.85, 0.6, 0.8, 0.4, 0.7])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert np.allclose(
        model.right_on_good, accuracy_on_good, atol=0.01
    ) and np.allclose(model.right_on_bad, accuracy_on_bad, atol=0.02)


def test_drops_unseen_low_quality_text_and_keeps_unseen_prose(spark):
    rng = random.Random(0)
    train_texts = [generate_prose(rng, rng.randint(1, 30)) for _ in range(300)] + [
        generate_low_quality_text(rng) for _ in range(60)
    ]
    good_texts = [
        "Yes.",
        generate_prose(rng, 3000),
        *(generate_prose(rng, rng.randint(1, 9)) for _ in range(50)),
    ]
    bad_texts = [
        None,
        "",
        " \n",
        generate_prose(rng, 2) + generate_low_quality_text(rng) * 9,
        *(generate_low_quality_text(rng) for _ in range(50)),
    ]
    classified_df = fit_quality_classifier(
        make_documents_df(spark, train_texts)
    ).classify(make_documents_df(spark, good_texts + bad_texts))
    assert column(classified_df, "keep", "doc_id") == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)


def test_drops_base64_and_unspaced_prose_but_keeps_unsegmented_scripts(spark):
    rng = random.Random(2)

    def generate_unspaced_texts(count):
        """Generate synthetic low-quality texts: base64 data and prose with its spaces removed."""
        encoded = [base64.b64encode(rng.randbytes(900)).decode() for _ in range(count)]
        return encoded + [
            generate_prose(rng, 12).replace(" ", "") for _ in range(count)
        ]

    train_texts = [
        generate_prose(rng, rng.randint(1, 30)) for _ in range(300)
    ] + generate_unspaced_texts(10)
    good_texts = [
        "港口在暴风雨过后于星期一重新开放。" * 30,
        generate_prose(rng, 5),
        "Yes.",
    ]
    bad_texts = generate_unspaced_texts(5)
    classified_df = fit_quality_classifier(
        make_documents_df(spark, train_texts)
    ).classify(make_documents_df(spark, good_texts + bad_texts))
    assert column(classified_df, "keep", "doc_id") == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)


@pytest.mark.parametrize("all_clean", [True, False])
def test_single_class_corpus_gets_a_single_label(spark, all_clean):
    rng = random.Random(1)
    texts = [
        (
            generate_prose(rng, rng.randint(1, 20))
            if all_clean
            else generate_low_quality_text(rng)
        )
        for _ in range(200)
    ]
    assert set(column(classify_quality(make_documents_df(spark, texts)), "keep")) == {
        all_clean
    }


def test_accuracy_on_held_out_documents_with_real_labels(spark, sample):
    docs_df, labels_df = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    classified_df = fit_quality_classifier(
        docs_df.join(labels_df, "doc_id", "left_anti")
    ).classify(docs_df.join(labels_df, "doc_id"))
    keep_rates = dict(
        classified_df.selectExpr("quality", "int(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.04


def test_drops_rare_low_quality_patterns_from_real_corpus(spark, sample):
    # Synthetic, deliberately low-quality texts.
    rng = random.Random(3)
    bad_texts = [
        (generate_prose(rng, 1) + rng.choice(" \n")) * rng.randint(50, 99)
        for _ in range(10)
    ]
    bad_texts.append(base64.b64encode(rng.randbytes(1500)).decode())
    bad_texts.append(
        " ".join(
            "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(3, 9)))
            for _ in range(200)
        )
    )
    injected_df = make_documents_df(spark, bad_texts).selectExpr(
        "-1 - doc_id AS doc_id", "text"
    )
    docs_df = (
        read_corpus_table(spark, sample, "documents")
        .select("doc_id", "text")
        .union(injected_df)
    )
    assert not any(
        column(
            classify_quality(docs_df, max_training_docs=600).filter("doc_id < 0"),
            "keep",
        )
    )


def test_label_model_matches_reference_expectation_maximisation():
    def compute_likelihood(row, accuracies, true_label):
        return math.prod(
            accuracy if vote == true_label else 1 - accuracy
            for vote, accuracy in zip(row, accuracies)
            if vote
        )

    def estimate_accuracy(
        labeller_index, posteriors, true_label, prior_accuracy, bounds
    ):
        weighted_votes = [
            (row[labeller_index], weight)
            for row, weight in zip(rows, posteriors)
            if row[labeller_index]
        ]
        correct_weight = sum(
            weight for vote, weight in weighted_votes if vote == true_label
        )
        return np.clip(
            (correct_weight + 10 * prior_accuracy)
            / (sum(weight for _, weight in weighted_votes) + 10),
            *bounds,
        )

    rng = random.Random(0)
    rows = [
        rng.choices([GOOD, 0, BAD], [2, 2, 6] if i % 4 == 0 else [15, 4, 1], k=4)
        for i in range(200)
    ]
    good_prior, accuracy_on_good, accuracy_on_bad = 0.8, [0.95] * 4, [0.5] * 4
    for _ in range(200):
        odds = [
            good_prior
            * compute_likelihood(row, accuracy_on_good, GOOD)
            / (1 - good_prior)
            / compute_likelihood(row, accuracy_on_bad, BAD)
            for row in rows
        ]
        p_good, p_bad = [ratio / (1 + ratio) for ratio in odds], [
            1 / (1 + ratio) for ratio in odds
        ]
        good_prior = (sum(p_good) + 8) / (len(rows) + 10)
        accuracy_on_good = [
            estimate_accuracy(i, p_good, GOOD, 0.95, (0.9, 0.999)) for i in range(4)
        ]
        accuracy_on_bad = [
            estimate_accuracy(i, p_bad, BAD, 0.5, (0.2, 0.9)) for i in range(4)
        ]
    model = LabelModel.fit(*np.unique(rows, axis=0, return_counts=True))
    assert model.posterior(np.array(rows)) == pytest.approx(p_good, abs=1e-5)
