"""Train the block labeller and use it to extract the main text from a DataFrame of HTML pages."""

import string
from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, FloatType

from feedbrief.llm import corpus
from feedbrief.llm.html.blocks import BLOCK_FEATURE_DIM, split_blocks, vectorize
from feedbrief.llm.html.examples import SyntheticPage, labels_from_markup
from feedbrief.llm.html.network import BiLstm
from feedbrief.llm.html.paths import clear_hint_flags
from feedbrief.schemas import STRING, build_schema

N_SYNTHETIC_PAGES = 6000

_FLOAT_ARRAY = ArrayType(FloatType())
_EXAMPLE_SCHEMA = build_schema(
    rows=_FLOAT_ARRAY,
    unhinted=_FLOAT_ARRAY,
    labels=_FLOAT_ARRAY,
    words=ArrayType(STRING),
)
_MAX_WORD_LENGTH = 12
_BLOCKS_PER_BATCH = 20_000


def extract_main_text(pages: DataFrame, labeller: BiLstm | None = None) -> DataFrame:
    """Add a ``text`` column with the main content blocks of each page's ``html``, joined by newlines.

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and markup are removed.
    Character references are decoded, and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages yield ''. If no ``labeller`` is given, one is trained on ``pages``. See
    :mod:`feedbrief.llm` for the handling of null and duplicate ids, extra columns and empty tables.
    No data is shuffled.
    """
    pages = corpus.deduplicate_by_id(pages, "page_id", "html")
    labeller = labeller or fit_block_labeller(pages)

    @arrow_udf("string")
    def extract_text(pages: pa.Array) -> pa.Array:
        batches = corpus.rebatch_by_bytes([pa.record_batch({"html": pages})], "html")
        return pa.concat_arrays(
            [
                pa.array(
                    extract_main_texts(_decode_pages(batch["html"]), labeller),
                    pa.string(),
                )
                for batch in batches
            ]
        )

    return pages.withColumn("text", extract_text(corpus.as_utf8_bytes("html")))


def fit_block_labeller(
    pages: DataFrame,
    max_training_pages: int = 200,
    max_page_blocks: int = 200,
    n_synthetic_pages: int = N_SYNTHETIC_PAGES,
) -> BiLstm:
    """Train a labeller on up to ``max_training_pages`` sampled pages, plus synthetic pages built from their words.

    Executors parse each sampled page in full, regardless of size. To bound the data collected to the driver, at
    most ``max_page_blocks`` blocks per page are labelled, taken from the start and end of the page.
    """

    def build_example(html: str) -> dict[str, list]:
        blocks, n_head = split_blocks(html), max_page_blocks // 2
        blocks = (
            blocks
            if len(blocks) <= max_page_blocks
            else blocks[:n_head] + blocks[n_head - max_page_blocks :]
        )
        unhinted_blocks = [
            replace(block, path=clear_hint_flags(block.path)) for block in blocks
        ]
        words = dict.fromkeys(
            word
            for block in blocks
            for word in block.text.split()
            if len(word) <= _MAX_WORD_LENGTH
        )
        features = {
            "rows": vectorize(blocks).ravel(),
            "unhinted": vectorize(unhinted_blocks).ravel(),
        }
        return features | {
            "labels": labels_from_markup(blocks),
            "words": list(islice(words, max_page_blocks)),
        }

    @arrow_udf(_EXAMPLE_SCHEMA)
    def build_examples(pages: pa.Array) -> pa.Array:
        return pa.array(
            map(build_example, _decode_pages(pages)), to_arrow_type(_EXAMPLE_SCHEMA)
        )

    sample_ids_df = corpus.bounded_sample(
        pages.select("page_id"), "page_id", pages.count(), max_training_pages
    )
    examples_df = pages.join(broadcast(sample_ids_df), "page_id").withColumn(
        "page", build_examples(corpus.as_utf8_bytes("html"))
    )
    table = examples_df.select("page_id", "page.*").toArrow().sort_by("page_id")
    examples = []
    # Labels are derived from markup hints, so mask the hints on every other page to make the model learn from structure.
    for i, labels in enumerate(table["labels"].to_numpy()):
        if not np.isnan(labels).all():
            flat_features = table["unhinted" if i % 2 else "rows"][i].values
            examples.append(
                (flat_features.to_numpy().reshape(-1, BLOCK_FEATURE_DIM), labels)
            )
    return train_labeller(
        examples, pc.list_flatten(table["words"]).to_pylist(), n_synthetic_pages
    )


def train_labeller(
    examples: Sequence[tuple[np.ndarray, np.ndarray]] = (),
    words: Sequence[str] = (),
    n_synthetic_pages: int = N_SYNTHETIC_PAGES,
    seed: int = 0,
) -> BiLstm:
    """Train a labeller on per-page (features, labels) pairs, plus synthetic pages built from ``words`` and random words."""
    rng = np.random.default_rng(seed)
    examples = list(examples)
    random_words = (
        "".join(rng.choice(list(string.ascii_lowercase), size))
        for size in rng.integers(3, 8, 10_000)
    )
    words = list(dict.fromkeys([*words, *random_words]))
    for i in range(n_synthetic_pages):
        page = SyntheticPage(words, i, deceptive=i % 4 > 0)
        blocks, main_texts = split_blocks(page.html), set(page.main_blocks)
        examples.append(
            (
                vectorize(blocks),
                np.array([block.text in main_texts for block in blocks], np.float32),
            )
        )
    labeller = BiLstm.untrained(BLOCK_FEATURE_DIM, rng)
    labeller.fit(examples, rng)
    return labeller


def extract_main_texts(pages: Sequence[str], labeller: BiLstm) -> list[str]:
    """Classify each block using its whole page as context, and return each page's main content joined by newlines."""
    blocks_by_page = [split_blocks(html) for html in pages]
    blocks = [block for page_blocks in blocks_by_page for block in page_blocks]
    if not blocks:
        return [""] * len(pages)
    embeddings = np.concatenate(
        [
            labeller.embed(vectorize(batch))
            for batch in batched(blocks, _BLOCKS_PER_BATCH)
        ]
    )
    is_main = iter(
        (
            labeller.probabilities(
                embeddings,
                np.array([len(page_blocks) for page_blocks in blocks_by_page]),
            )
            >= 0.5
        ).tolist()
    )
    return [
        "\n".join([block.text for block in page_blocks if next(is_main)])
        for page_blocks in blocks_by_page
    ]


def _decode_pages(pages: Iterable[pa.Scalar]) -> list[str]:
    return [page.as_py().decode(errors="replace") for page in pages]
