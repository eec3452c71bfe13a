import random
from collections import defaultdict

import numpy as np
import pytest

from feedbrief.llm.cuckoo import CuckooFilter
from feedbrief.llm.line_dedup import LineIndex, LineRules, remove_boilerplate_lines
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents_df
from tests.support import column, create_df, collect_rows

RULES = LineRules(min_chars=6, min_docs=3)


def brute_force_line_dedup(texts: dict[int, str]) -> list[str]:
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_key[line.strip().lower()].add(doc_id)

    def should_keep(doc_id, key):
        return (
            len(key) < RULES.min_chars
            or len(doc_ids_by_key[key]) < RULES.min_docs
            or doc_id == max(doc_ids_by_key[key])
        )

    return [
        "\n".join(
            line
            for line in text.split("\n")
            if should_keep(doc_id, line.strip().lower())
        )
        for doc_id, text in sorted(texts.items())
    ]


def test_cuckoo_filter_has_no_false_negatives_after_overflow_and_deletion():
    rng = np.random.default_rng(0)
    members, non_members = rng.integers(-(1 << 63), (1 << 63) - 1, (2, 3000))
    # Force collisions: these keys differ only in bits unused by the fingerprint and the bucket index.
    members[:20] = members[0] ^ (np.arange(20) << 20)
    cuckoo_filter = CuckooFilter(256)
    cuckoo_filter.insert(members)
    cuckoo_filter = CuckooFilter(256, cuckoo_filter.to_bytes())
    assert (
        cuckoo_filter.contains(members).all()
        and cuckoo_filter.contains(non_members).mean() < 0.005
    )
    cuckoo_filter.delete(members[::2])
    assert (
        cuckoo_filter.contains(members[1::2]).all()
        and cuckoo_filter.contains(members[20::2]).mean() < 0.005
    )
    cuckoo_filter.delete(members[1::2])
    assert cuckoo_filter.to_bytes() == b""


def test_normalizes_keys_applies_thresholds_and_keeps_lines_in_last_document(spark):
    notice = "n" * 40
    short = "é" * 39
    accented = "é" * 40
    texts = [f"\t{notice.upper()} \r\n{short}\n{accented}\n{notice}"] * 4 + [
        f"{notice}\n{short}\n{accented.upper()}\n{notice}"
    ]
    cleaned = collect_rows(
        remove_boilerplate_lines(make_documents_df(spark, [*texts, None, "", "\n"])),
        "doc_id",
    )
    assert [(row["n_lines"], row["n_dropped"]) for row in cleaned] == [(4, 2)] * 4 + [
        (4, 0),
        (1, 0),
        (1, 0),
        (2, 0),
    ]
    assert [row["text"] for row in cleaned] == [f"{short}\n{accented}"] * 4 + [
        texts[4],
        "",
        "",
        "\n",
    ]


def test_index_reflects_upserts_and_deletes(spark, tmp_path):
    rng = random.Random(3)
    line_pool = ["Hot line"] * 20 + ["", "tiny"] + [f" line {i}" for i in range(40)]
    texts = {doc_id: "\n".join(rng.choices(line_pool, k=4)) for doc_id in range(60)}

    def make_docs_df(ids):
        return create_df(
            spark, DOCUMENTS_SCHEMA, [(doc_id, texts[doc_id]) for doc_id in ids]
        )

    def assert_matches_brute_force(index, ids):
        assert column(
            index.clean(make_docs_df(ids)), "text", "doc_id"
        ) == brute_force_line_dedup({i: texts[i] for i in ids})

    index = LineIndex.build(make_docs_df(range(30)), RULES)
    texts[29] = "line 7\nsomething new"
    index = index.insert(make_docs_df(range(25, 60))).save(str(tmp_path / "index"))
    assert_matches_brute_force(index, range(60))
    deleted_ids_df = create_df(
        spark, "doc_id long", [(doc_id,) for doc_id in [*range(20, 70), 20, None]]
    )
    assert_matches_brute_force(
        LineIndex.load(spark, str(tmp_path / "index")).delete(deleted_ids_df), range(20)
    )
    empty_index = index.delete(make_docs_df(range(60)))
    assert empty_index.counts.isEmpty() and set(
        column(empty_index.filters, "filter")
    ) == {b""}


def test_loading_incomplete_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LineIndex.load(spark, str(tmp_path))
