"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

_SYLLABLES = (
    "an ber cho da el fin gor ha il jun ka lo mer né ol pra qui ru sto tü".split()
)
_FUNCTION_WORDS = "the of and to in a is that for it".split()


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(
        num_partitions
    )


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate random sentences that resemble natural-language text."""

    def generate_sentence() -> str:
        tokens = [
            rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word
            for word in words(rng, rng.randint(6, 14))
        ]
        return " ".join(tokens).capitalize() + "."

    return " ".join(generate_sentence() for _ in range(n_sentences))


def compute_component_ids(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
