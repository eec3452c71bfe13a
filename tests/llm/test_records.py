"""Test that the block shuffle delivers records over any number of hops, in full blocks and without relay skew."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedbrief.llm import records
from feedbrief.llm.jaccard_join import near_duplicate_groups
from feedbrief.llm.records import Exchange, make_records
from feedbrief.llm.suffix_dedup import remove_repeated_substrings
from feedbrief.llm.unit_dedup import remove_repeated_units
from tests.llm.support import make_documents_df, generate_prose
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup
from tests.support import column

MESSAGE_DTYPE = np.dtype([("sender", "i8"), ("number", "i4"), ("flag", "?")])


def make_messages(sender: int, size: int) -> np.ndarray:
    return make_records(
        MESSAGE_DTYPE,
        size,
        sender=sender,
        number=np.arange(size),
        flag=np.arange(size) % 2,
    )


@pytest.fixture
def one_relay(monkeypatch):
    monkeypatch.setattr(records, "_MAX_FAN_OUT", 16)
    assert Exchange.between(MESSAGE_DTYPE, records.bucket_count(0, 1)).hops == 2


@pytest.mark.parametrize(
    "n_buckets, way",
    [(1, (1, 1)), (8192, (1, 8192)), (8193, (2, 91)), (10**9, (3, 1000))],
)
def test_exchange_minimizes_hops_and_balances_fan_out(n_buckets, way):
    exchange = Exchange.between(MESSAGE_DTYPE, n_buckets)
    assert (exchange.hops, exchange.fan_out) == way


@pytest.mark.parametrize("hops, fan_out", [(1, 27), (2, 6), (3, 3)])
def test_each_record_reaches_its_bucket_exactly_once(spark, hops, fan_out):
    exchange = Exchange(MESSAGE_DTYPE, 27, hops, fan_out)

    def send(batches):
        for batch in batches:
            for sender in batch["id"].to_pylist():
                messages = make_messages(-sender, 10 * sender)
                yield exchange.blocks(
                    messages, (messages["number"].astype("i8") % 27 - 13) << 40
                )

    def receive(messages):
        return pa.table({"notes": [str(sorted(messages.tolist()))]})

    received_df = exchange.per_bucket(
        spark.range(0, 12, 1, 3).mapInArrow(send, exchange.schema),
        receive,
        "notes string",
    )
    sent = sorted(
        message
        for sender in range(12)
        for message in make_messages(-sender, 10 * sender).tolist()
    )
    assert column(received_df, "notes") == sorted(
        str([message for message in sent if message[1] % 27 == n]) for n in range(27)
    )


def test_blocks_stay_full_when_bucket_count_exceeds_batch_size():
    buckets = np.random.default_rng(0).integers(250_000, size=40_000)
    assert (
        Exchange(MESSAGE_DTYPE, 250_000, 1, 250_000)
        .blocks(make_messages(1, 40_000), buckets)
        .num_rows
        > 36_000
    )
    assert (
        Exchange.between(MESSAGE_DTYPE, 250_000)
        .blocks(make_messages(1, 40_000), buckets)
        .num_rows
        == 500
    )


def test_senders_with_identical_keys_do_not_skew_relays():
    exchange = Exchange(MESSAGE_DTYPE, 900, 2, 30)
    relay_loads = Counter()
    for sender in range(900):
        blocks = exchange.blocks(make_messages(30 * sender, 900), np.arange(900))
        relay_loads.update(
            dict(
                zip(blocks["bucket"].to_pylist(), map(len, blocks["flag"].to_pylist()))
            )
        )
    assert relay_loads.total() == 900 * 900 and max(relay_loads.values()) < 2.5 * 900


def test_routing_is_independent_of_record_order():
    exchange = Exchange(MESSAGE_DTYPE, 900, 2, 30)
    messages = make_messages(7, 500)
    forward_blocks, reversed_blocks = (
        exchange.blocks(batch, batch["number"]) for batch in (messages, messages[::-1])
    )
    assert forward_blocks["bucket"].equals(reversed_blocks["bucket"])


def test_multi_hop_substring_dedup_matches_brute_force(spark, one_relay):
    rng = random.Random(1)
    passage = generate_prose(rng, 6)
    texts = [
        None,
        "",
        passage,
        "ab" * 300,
        *(generate_prose(rng, 2) + passage[offset:] for offset in range(0, 200, 20)),
    ]
    cleaned_df = remove_repeated_substrings(make_documents_df(spark, texts))
    assert column(cleaned_df, "kept_bytes", "doc_id") == [
        kept_bytes for kept_bytes, _ in brute_force_suffix_dedup(texts, 100)
    ]


def test_multi_hop_line_dedup_keeps_first_occurrence(spark, one_relay):
    cleaned_df = remove_repeated_units(
        make_documents_df(spark, [f"line {n}\nline {n + 1}\n" for n in range(40)])
    )
    assert column(cleaned_df, "text", "doc_id") == [
        "line 0\nline 1\n",
        *(f"line {n}\n" for n in range(2, 41)),
    ]


def test_multi_hop_jaccard_join_finds_all_near_duplicates(spark, one_relay):
    rng = random.Random(2)
    originals = [generate_prose(rng, 20) for _ in range(8)]
    texts = [
        *originals,
        *(f"{text} {generate_prose(rng, 1)}" for text in originals),
        None,
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, texts))
    assert column(groups_df, "component_id", "doc_id") == [*range(8), *range(8), 16]
