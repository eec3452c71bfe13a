"""Tests for the source audit, checked against a reference implementation, and the perfect hashing it uses."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from feedbrief.llm import divergence, term_counts
from feedbrief.llm.divergence import audit_sources
from feedbrief.llm.perfect_hash import PerfectHash, build_shard, compute_fingerprints
from tests.llm.support import words
from tests.llm.test_awkward_input import ROWS, table
from tests.support import assert_same_rows, column, create_df, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string"


def compute_expected_audit(
    rows: list[tuple], min_docs: int, top_terms: int
) -> list[dict]:
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_proportions(lang: str, term_freqs: Counter) -> dict[str, int]:
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        total = sum(term_freqs[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_freqs[term] + 1) // total for term in vocabulary
        }

    audit = []
    for (lang, source), source_counts in counts.items():
        counts_by_source = {
            other: term_freqs
            for (other_lang, other), term_freqs in counts.items()
            if other_lang == lang
        }
        p, lang_proportions = compute_proportions(
            lang, source_counts
        ), compute_proportions(lang, sum(counts_by_source.values(), Counter()))
        pairs = {
            other: sum(
                (p[term] - q) ** 2 // q
                for term, q in compute_proportions(lang, term_freqs).items()
            )
            for other, term_freqs in counts_by_source.items()
            if other != source
        }
        terms = {
            term: (p[term] - q) ** 2 // q
            for term, q in lang_proportions.items()
            if source_counts[term] and p[term] > q
        }
        for part, values, limit in (("pair", pairs, None), ("term", terms, top_terms)):
            ranked = enumerate(
                sorted(values, key=lambda item: (-values[item], item.encode()))[:limit],
                1,
            )
            audit += [
                dict(
                    lang=lang,
                    source=source,
                    part=part,
                    item=item,
                    value=values[item],
                    rank=rank,
                )
                for rank, item in ranked
            ]
    return audit


@pytest.mark.parametrize(
    "plan",
    [
        {},
        dict(shard_terms=40, tile_sources=2, max_broadcast_bytes=1500),
        dict(max_broadcast_bytes=0),
    ],
    ids=str,
)
def test_audit_matches_reference_for_each_plan(spark, many_tasks, monkeypatch, plan):
    monkeypatch.setattr(term_counts, "_FAN_IN", 2)
    rng = random.Random(0)
    vocabulary = [*words(rng, 200), "É", "é", "😀", "￮", "A_b", "x y", "R2D2", "\x00"]
    weights = [1 / (1 + index % 50) for index in range(len(vocabulary))]
    rows = [
        (
            n,
            " ".join(rng.choices(vocabulary, weights, k=30)),
            rng.choice(["en", "de", None, ""]),
            rng.choice("aaabcd"),
        )
        for n in range(150)
    ]
    rows += [
        (200, None, "en", "mute"),
        (201, "1 2", "en", None),
        (202, "once", "fr", "a"),
        (203, "", "fr", "b"),
    ]
    result_df = audit_sources(
        create_df(spark, SCHEMA, rows).repartition(3), top_terms=25, **plan
    )
    assert_same_rows(result_df, compute_expected_audit(rows, 3, 25))


def test_audit_handles_duplicate_ids_long_texts_column_conflicts_and_empty_input(spark):
    rows_by_id = {
        doc_id: (doc_id, text, lang, source)
        for doc_id, text, source, lang, *_ in ROWS
        if doc_id is not None
    }
    result_df = audit_sources(table(spark, ROWS), min_docs=1)
    empty_result_df = audit_sources(table(spark, []))
    assert_same_rows(
        result_df, compute_expected_audit(list(rows_by_id.values()), 1, 200)
    )
    assert (
        collect_rows(empty_result_df) == []
        and empty_result_df.dtypes == result_df.dtypes
    )


def test_broadcasts_most_common_terms_within_size_limit(spark):
    rows = [
        (n, " ".join(["everywhere", *words(random.Random(n // 3), 20)]), "en", "a")
        for n in range(60)
    ]
    result = term_counts.count_terms(
        create_df(spark, SCHEMA, rows), 3, 100, max_broadcast_bytes=25
    )
    assert column(result.shards.filter("broadcast"), "terms") == [["everywhere"]]
    assert sum(map(sum, column(result.counts, "counts"))) == 60 * 21


def test_scaled_proportion_is_exact_beyond_64_bits(spark):
    rows = [
        (count, 10**15, 7) for count in (0, 9_223_372_034, 9_223_372_036, 10**14 + 1)
    ]
    proportions_df = create_df(spark, "count long, n long, v long", rows).withColumn(
        "p", divergence._scaled_proportion(col("count"), "n")
    )
    assert column(proportions_df, "p", "count") == [
        1 + 10**9 * (count + 1) // (n + v) for count, n, v in rows
    ]


@pytest.mark.parametrize(
    "n_keys, n_shards", [(1, 1), (2, 1), (3, 7), (5, 1), (50_000, 3)]
)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(n_keys, n_shards):
    keys = pa.array([f"key {n}" for n in range(n_keys)])
    shard_ids = compute_fingerprints(keys)["shard"] % n_shards
    shards = [
        build_shard(keys.filter(shard_ids == n)) if n in shard_ids else (None, None)
        for n in range(n_shards)
    ]
    shard_keys, pilots = zip(*shards)
    perfect_hash = PerfectHash.of_shards(
        pa.array(shard_keys, pa.list_(pa.string())),
        pa.array(pilots, pa.list_(pa.int32())),
    )
    assert (np.sort(perfect_hash.find(keys)) == np.arange(n_keys)).all()
    assert (
        perfect_hash.find(pa.array(["", *(f"stranger {n}" for n in range(1000))])) == -1
    ).all()
