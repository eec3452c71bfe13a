import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedbrief.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from feedbrief.llm.queries import TOKENIZER
from feedbrief.llm.tokens import (
    WordDedupEncoder,
    get_merge_ranks,
    resolve_tokenizer_path,
)
from tests.llm.support import make_documents_df, generate_prose
from tests.support import create_df, collect_rows

PIECE_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\xa0",
        "\u3000",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "a",
        "1",
        "!",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module", params=["with ranks", "without"])
def encoder(tokenizer, request):
    ranks = get_merge_ranks(tokenizer)
    assert len(ranks) == 50_256
    return WordDedupEncoder(tokenizer, ranks if request.param == "with ranks" else None)


def sequential_best_fit(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_capacities, length)
        bisect.insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def count_valid_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_tokenizer_ids(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


@pytest.mark.parametrize(
    "shortest, longest", [(1, 1024), (200, 520), (1, 40), (300, 300)]
)
def test_packing_uses_no_more_sequences_than_sequential_best_fit(
    spark, many_tasks, shortest, longest
):
    rng = random.Random(longest)
    lengths = [rng.randint(shortest, longest) for _ in range(3000)]
    pieces_df = create_df(
        spark, PIECE_SCHEMA, [(i, 0, length) for i, length in enumerate(lengths)]
    )
    packed_rows = collect_rows(
        pieces_df.join(pack_best_fit(pieces_df, 1024), ["doc_id", "piece"])
    )
    assert len(packed_rows) == len(lengths)
    assert count_valid_sequences(packed_rows, 1024) <= sequential_best_fit(
        lengths, 1024
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "한글 🙂",
        *(generate_prose(rng, rng.randrange(12)) for _ in range(40)),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, texts),
        resolve_tokenizer_path(TOKENIZER),
        capacity=64,
        keep_ids=True,
    )
    pieces = collect_rows(packed_df, "doc_id", "piece")
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    assert count_valid_sequences(pieces, 64) == len(sequences)

    restored_ids = defaultdict(list)
    for piece in pieces:
        ids = sequences[piece["sequence_id"]][
            piece["offset"] : piece["offset"] + piece["length"]
        ]
        assert piece["start"] == len(restored_ids[piece["doc_id"]]) and (
            piece["piece"] == 0 or piece["length"] == 64
        )
        assert piece["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        restored_ids[piece["doc_id"]] += ids
    assert list(restored_ids.values()) == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_documents_df(spark, ["text"]),
            resolve_tokenizer_path("word_bpe_49k.json"),
        )
