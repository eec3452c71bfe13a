"""Find groups and pairs of near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Each shingle's document frequency is computed, and documents are indexed by the signatures from
   :mod:`feedbrief.llm.shingles`. Most documents have so many unique shingles that they need no signatures.
3. Documents that share a signature are verified against their texts, unless a bitmap filter proves them too
   different. For grouping, the closest pairs are verified first, and pairs already in the same connected
   component are skipped, so n near-duplicates cost about n comparisons instead of n squared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    struct,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from feedbrief.llm import corpus, records
from feedbrief.llm.shingles import ShingleSimilarity, intersection_and_union_sizes
from feedbrief.operators.components import find_cross_component_edges, update_components
from feedbrief.operators.frames import coalesce_by_row_count, empty_frame
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import top_per_group
from feedbrief.workspace import LoopState, transient_tables

# A token is identified by its shard plus 32 more bits of its hash. Collisions only add candidate pairs.
_TOKEN_DTYPE = np.dtype(
    [
        ("shard", "i4"),
        ("hash", "u4"),
        ("frequency", "i4"),
        ("batch", "i8"),
        ("doc_id", "i8"),
        ("size", "i4"),
    ]
)
_TOKENS_PER_SHARD = 600_000
_MAX_FREQUENCY = (1 << 31) - 1
_PROBE_GROWTH_FACTOR = 30
_ROWS_PER_TASK = 100_000
_PAIRS_PER_TASK = 1_000
_TILE_POSTINGS = 1_000
_BITMAP_WORDS = 16
_INITIAL_CANDIDATES_PER_DOC = 2


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs in a corpus, with identical shingle sets deduplicated to one representative.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative``: the smallest id with the same shingle
    set. ``pairs`` has the similar representatives ``a`` < ``b``, with ``n_common`` shingles and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other similar documents, including exact duplicates."""
        group_sizes = self.members.groupBy("representative").agg(
            count("*").alias("n_docs")
        )
        edges = self.pairs.selectExpr(
            "stack(2, a, b, b, a) AS (representative, partner)"
        )
        neighbour_sizes = (
            skew_safe_join(edges, group_sizes.toDF("partner", "n_docs"), ["partner"])
            .drop("partner")
            .unionByName(group_sizes)
        )
        totals = neighbour_sizes.groupBy("representative").agg(
            (F.sum("n_docs") - 1).alias("n_links")
        )
        return skew_safe_join(self.members, totals, ["representative"]).select(
            "doc_id", "n_links"
        )


def find_similar_pairs(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> SimilarPairs:
    """Find all pairs of similar documents and their Jaccard similarity. The result is exact, not approximate.

    The cost grows with the number of similar pairs of distinct sets; :func:`near_duplicate_groups` is much
    cheaper if only the groups are needed. A document with null text or no words is its own representative and
    is in no pair. See :mod:`feedbrief.llm` for null and duplicate ids, extra columns and empty tables.
    """
    texts, members, postings = _build_signature_index(
        corpus.deduplicate_by_id(docs), similarity
    )
    singleton_postings = postings.withColumn("component", col("doc_id"))
    postings = corpus.materialize(
        _filter_unresolved_postings(singleton_postings, postings.count()),
        "open-signatures",
    )
    texts = _build_document_bitmaps(postings, texts, similarity)
    pairs = _verified(
        _apply_bitmap_filter(_generate_candidate_pairs(postings), texts, similarity),
        texts,
        similarity,
    )
    return SimilarPairs(members.withColumnRenamed("node", "representative"), pairs)


def near_duplicate_groups(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    The similarity graph is exact, not approximate. A document with null text or no words forms its own
    group. See :mod:`feedbrief.llm` for null and duplicate ids, extra columns and empty tables.
    """
    return _assign_duplicate_groups(corpus.deduplicate_by_id(docs), similarity)


def remove_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns."""
    docs = corpus.deduplicate_by_id(docs)
    duplicates = _assign_duplicate_groups(docs, similarity).filter(
        col("doc_id") != col("component_id")
    )
    return corpus.filter_documents_by_ids(docs, duplicates, "left_anti")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    texts, members, postings = _build_signature_index(docs, similarity)
    labelled = skew_safe_join(
        members, _find_similarity_components(texts, postings, similarity), ["node"]
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
    )


def _build_signature_index(
    docs: DataFrame, similarity: ShingleSimilarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the texts as UTF-8 bytes, each document's representative, and the representatives' postings."""
    texts = docs.select(col("doc_id").cast("long"), corpus.as_utf8_bytes())
    members = corpus.materialize(
        _with_representatives(texts, similarity), "shingle-sets"
    )
    is_duplicate = col("doc_id") != col("node")
    distinct_texts = corpus.filter_documents_by_ids(
        texts, members.filter(is_duplicate), "left_anti"
    )
    n_tokens = members.filter(~is_duplicate).agg(F.sum("n_shingles")).first()[0] or 0
    return (
        texts,
        members,
        corpus.materialize(
            _postings(distinct_texts, similarity, n_tokens), "signatures"
        ),
    )


def _with_representatives(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``node``: the smallest id with the same set, or its own id if the set is empty."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.rebatch_by_bytes(batches):
            shingle_sets = similarity.hashed_shingles(batch["text"].to_pylist())
            columns = [
                batch["doc_id"],
                [len(hashes) for hashes in shingle_sets],
                [xxh3_128_digest(hashes) for hashes in shingle_sets],
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest"])

    digests = corpus.materialize(
        texts.mapInArrow(
            compute_digests, "doc_id long, n_shingles long, digest binary"
        ),
        "set-digests",
    )
    digest_groups = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    joined = coalesce_by_row_count(
        skew_safe_join(digests, digest_groups.filter("n > 1"), ["digest"]),
        digests.count(),
        _ROWS_PER_TASK,
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("node")
    )


def _postings(
    texts: DataFrame, similarity: ShingleSimilarity, n_tokens: int
) -> DataFrame:
    """Build the inverted index, with columns ``signature``, ``doc_id``, ``size`` and ``reach``.

    Tokens are shuffled by shard to be counted, then recurring tokens are shuffled back to their source batch.
    """
    exchange = records.Exchange.between(
        _TOKEN_DTYPE, records.bucket_count(n_tokens, _TOKENS_PER_SHARD)
    )
    token_records = corpus.sorted_text_bytes(texts).mapInArrow(
        partial(_emit_token_records, similarity, exchange), exchange.schema
    )
    token_counts = exchange.per_bucket(
        token_records, partial(_aggregate_token_counts, exchange), exchange.schema
    )
    build_postings = partial(_build_postings, similarity)
    return exchange.per_bucket(
        token_counts,
        build_postings,
        "signature long, doc_id long, size long, reach long",
    )


def _emit_token_records(
    similarity: ShingleSimilarity,
    exchange: records.Exchange,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a record per document and token, pre-aggregating the counts within each batch.

    One record per batch carries a token's count to its shard. The rest have frequency 0 and can go to any shard.
    """
    n_shards = exchange.n_buckets
    for batch in corpus.rebatch_by_bytes(batches):
        doc_ids, shingle_sets = batch["doc_id"].to_numpy(), similarity.hashed_shingles(
            batch["text"].to_pylist()
        )
        sizes, hashes = [len(hashes) for hashes in shingle_sets], np.concatenate(
            shingle_sets
        )
        tokens = records.make_records(
            _TOKEN_DTYPE,
            len(hashes),
            shard=(hashes >> 32) % n_shards,
            hash=hashes & 0xFFFFFFFF,
            batch=doc_ids[0],
            doc_id=np.repeat(doc_ids, sizes),
            size=np.repeat(sizes, sizes),
        )
        order, group_starts = _group_by_token(tokens)
        tokens["frequency"][order[group_starts]] = np.diff(
            group_starts, append=len(order)
        )
        yield exchange.blocks(
            tokens,
            np.where(
                tokens["frequency"] > 0, tokens["shard"], tokens["doc_id"] % n_shards
            ),
        )


def _aggregate_token_counts(exchange: records.Exchange, tokens: np.ndarray) -> pa.Table:
    """Sum the per-batch counts and drop the records of tokens that occur only once."""
    tokens["frequency"] = np.where(
        tokens["frequency"] > 0, _combine_frequencies(tokens, np.add), 0
    )
    recurring = tokens[tokens["frequency"] != 1]
    return pa.Table.from_batches([exchange.blocks(recurring, recurring["batch"])])


def _build_postings(similarity: ShingleSimilarity, tokens: np.ndarray) -> pa.Table:
    """Build the postings for one batch of documents from their recurring tokens."""
    tokens["frequency"] = _combine_frequencies(tokens, np.maximum)
    _, doc_indices, n_recurring = np.unique(
        tokens["doc_id"], return_inverse=True, return_counts=True
    )
    tokens = tokens[
        n_recurring[doc_indices]
        >= similarity.least_overlap(tokens["size"].astype("i8"))
    ]
    tokens = tokens[
        np.lexsort([_token_ids(tokens), tokens["frequency"], tokens["doc_id"]])
    ]
    postings = [np.empty((4, 0), "i8")]
    for start, end in pairwise(
        [*np.flatnonzero(records.mark_run_starts(tokens["doc_id"])), len(tokens)]
    ):
        doc_tokens = tokens[start:end]
        size = int(tokens["size"][start])
        reach_by_signature = similarity.signatures(
            _token_ids(doc_tokens).tolist(), doc_tokens["frequency"].tolist(), size
        )
        columns = (
            np.fromiter(reach_by_signature, "i8"),
            doc_tokens["doc_id"][0],
            size,
            np.fromiter(reach_by_signature.values(), "i8"),
        )
        postings.append(np.stack(np.broadcast_arrays(*columns)))
    return pa.table(
        list(np.concatenate(postings, axis=1)), ["signature", "doc_id", "size", "reach"]
    )


def _token_ids(tokens: np.ndarray) -> np.ndarray:
    return tokens["shard"].astype("i8") << 32 | tokens["hash"]


def _group_by_token(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the records by token id, and each token's start offset in that order."""
    token_ids = _token_ids(tokens)
    order = np.argsort(token_ids)
    return order, np.flatnonzero(records.mark_run_starts(token_ids[order]))


def _combine_frequencies(tokens: np.ndarray, reducer: np.ufunc) -> np.ndarray:
    order, group_starts = _group_by_token(tokens)
    totals = reducer.reduceat(tokens["frequency"][order].astype("i8"), group_starts)
    frequencies = np.empty(len(tokens), "i4")
    frequencies[order] = np.repeat(
        np.minimum(totals, _MAX_FREQUENCY), np.diff(group_starts, append=len(order))
    )
    return frequencies


def _find_similarity_components(
    texts: DataFrame, postings: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``node`` and ``component`` for each document that is similar to at least one other.

    Each iteration compares a few *probes* per posting list with its documents in other components, then removes
    them from the list. The number of probes grows geometrically until no posting list spans two components.
    """
    components = empty_frame(
        texts.sparkSession, StructType.fromDDL("node long, component long")
    )
    postings_state = LoopState("open-signatures")
    labels = LoopState("components")
    n_probes = 1
    postings = corpus.materialize(
        _filter_unresolved_postings(
            postings.withColumn("component", col("doc_id")), postings.count()
        ),
        postings_state,
    )
    texts = _build_document_bitmaps(postings, texts, similarity)
    while n_postings := postings.count():
        with transient_tables(texts.sparkSession):
            probe_candidates = postings.filter(col("component") != col("largest"))
            probes = top_per_group(
                probe_candidates,
                ["signature"],
                [desc("centrality"), "doc_id"],
                n_probes,
            )
            probes = corpus.materialize(
                coalesce_by_row_count(probes, n_postings, _ROWS_PER_TASK), "probes"
            )
            pairs = _apply_bitmap_filter(
                _candidates(probes, postings, n_postings * n_probes), texts, similarity
            )
            components = _merge_verified_pairs(
                pairs, components, labels, texts, similarity
            )
            remaining = postings.join(
                probes, ["signature", "doc_id"], "left_anti"
            ).drop("component", "largest")
            relabelled = remaining.join(
                components.toDF("doc_id", "component"), "doc_id", "left"
            )
            unresolved = _filter_unresolved_postings(
                relabelled.withColumn("component", coalesce("component", "doc_id")),
                n_postings,
            )
            postings = corpus.materialize(unresolved, postings_state)
        n_probes *= _PROBE_GROWTH_FACTOR
    return components


def _merge_verified_pairs(
    pairs: DataFrame,
    components: DataFrame,
    labels: LoopState,
    texts: DataFrame,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Merge the components linked by similar ``pairs``, verifying each document's closest pairs first in growing batches."""
    n_closest = _INITIAL_CANDIDATES_PER_DOC
    while n_pairs := pairs.count():
        closest = top_per_group(pairs, ["b"], ["gap", "a"], n_closest)
        closest = corpus.materialize(
            coalesce_by_row_count(closest, n_pairs, _PAIRS_PER_TASK), "closest-pairs"
        )
        edges = _verified(closest, texts, similarity).select("a", "b")
        if n_edges := edges.count():
            updated_components = update_components(components, edges)
            max_nodes = components.count() + 2 * n_edges
            components = corpus.materialize(
                coalesce_by_row_count(updated_components, max_nodes, _ROWS_PER_TASK),
                labels,
            )
        if closest.count() == n_pairs:
            break
        unresolved = find_cross_component_edges(
            pairs.join(closest, ["a", "b"], "left_anti"), components
        )
        pairs = corpus.materialize(unresolved.select("a", "b", "gap"), "open-pairs")
        n_closest *= _PROBE_GROWTH_FACTOR
    return components


def _filter_unresolved_postings(postings: DataFrame, n_postings: int) -> DataFrame:
    """Keep the postings that could still link two components, adding the ``largest`` component of their posting list.

    Probes come from outside that component, so its members are never paired with one another. A document's
    ``centrality`` is high if few rarer tokens precede the signature, as in the original of many near-duplicates.
    """
    postings = postings.withColumn("centrality", col("reach") / col("size"))
    component_stats = postings.groupBy("signature", "component").agg(
        struct(count("*"), -F.max("centrality"), "component").alias("weight"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        count("*").alias("components"),
        F.max("weight")["component"].alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
    )
    unresolved = skew_safe_join(
        postings,
        signature_stats.filter("components > 1 AND most_reach >= least_size"),
        ["signature"],
        "inner",
    )
    size_filtered = coalesce_by_row_count(
        unresolved.filter("reach >= least_size AND size <= most_reach"),
        n_postings,
        _ROWS_PER_TASK,
    )
    return size_filtered.drop("components", "least_size", "most_reach")


def _candidates(probes: DataFrame, postings: DataFrame, max_pairs: int) -> DataFrame:
    """Return distinct cross-component pairs of a probe ``a`` and a document ``b``, each no larger than the other's ``reach``."""
    pairs = skew_safe_join(
        postings,
        probes.select("signature", struct("*").alias("probe")),
        ["signature"],
        "inner",
    )
    eligible_pairs = pairs.filter(
        "probe.component != component AND probe.size <= reach AND size <= probe.reach"
    )
    pair_key = least("probe.doc_id", "doc_id").alias("low"), greatest(
        "probe.doc_id", "doc_id"
    ).alias("high")
    distinct_pairs = eligible_pairs.groupBy(*pair_key).agg(
        F.min("probe.doc_id").alias("a")
    )
    directed_pairs = distinct_pairs.selectExpr("a", "if(a = low, high, low) AS b")
    return corpus.materialize(
        coalesce_by_row_count(directed_pairs, max_pairs, _ROWS_PER_TASK),
        "candidate-pairs",
    )


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return distinct pairs ``a`` < ``b`` that share a signature, each no larger than the other's ``reach``.

    To limit skew, long posting lists are split into blocks, and each pair of blocks (a tile) gets its own join key.
    """
    block_counts = postings.groupBy("signature").agg(
        ceil(count("*") / _TILE_POSTINGS).alias("blocks")
    )
    blocked = skew_safe_join(postings, block_counts, ["signature"]).selectExpr(
        "signature",
        "blocks",
        "pmod(xxhash64(doc_id), blocks) AS block",
        "struct(doc_id, size, reach) AS posting",
    )
    left = blocked.selectExpr(
        "signature",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "posting x",
    )
    right = blocked.selectExpr(
        "signature", "explode(sequence(0L, block)) AS low", "block AS high", "posting y"
    )
    tiles = left.join(right, ["signature", "low", "high"])
    eligible_pairs = tiles.filter(
        "(low < high OR x.doc_id < y.doc_id) AND x.size <= y.reach AND y.size <= x.reach"
    )
    id_pairs = eligible_pairs.selectExpr(
        "least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b"
    )
    return corpus.materialize(id_pairs.distinct(), "candidate-pairs")


def _build_document_bitmaps(
    postings: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the texts of documents with postings, with their set ``size`` and a ``bitmap`` in which each token flips a bit."""

    @arrow_udf("size long, bitmap array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches, n_bits = [], 64 * _BITMAP_WORDS
        for hashes in similarity.hashed_shingles(texts.to_pylist()):
            parity_bits = (
                np.bincount((hashes >> 32).astype("i8") % n_bits, minlength=n_bits) & 1
            )
            sketches.append((len(hashes), np.packbits(parity_bits).view("i8")))
        return pa.array(
            sketches, pa.struct({"size": pa.int64(), "bitmap": pa.list_(pa.int64())})
        )

    indexed_texts = corpus.filter_documents_by_ids(
        texts, postings.select("doc_id").distinct()
    ).withColumn("set", compute_sketches("text"))
    return corpus.materialize(
        indexed_texts.select("doc_id", "text", "set.*"), "candidate-texts"
    )


def _apply_bitmap_filter(
    pairs: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Drop pairs whose bitmaps prove them dissimilar, and add the Hamming distance between the bitmaps as ``gap``.

    Each differing bit implies a token that is in only one of the two sets (Sandes, Teodoro and Melo, 2020).
    """
    for side in ("a", "b"):
        pairs = skew_safe_join(
            pairs,
            texts.selectExpr(
                f"doc_id AS {side}", f"struct(size, bitmap) AS set_{side}"
            ),
            [side],
        )
    hamming_distance = sum(
        expr(f"bit_count(set_a.bitmap[{word}] ^ set_b.bitmap[{word}])")
        for word in range(_BITMAP_WORDS)
    )
    max_scaled_distance = expr("set_a.size + set_b.size") * (100 - similarity.percent)
    filtered_pairs = pairs.withColumn("gap", hamming_distance).filter(
        col("gap") * (100 + similarity.percent) <= max_scaled_distance
    )
    return corpus.materialize(filtered_pairs.select("a", "b", "gap"), "plausible-pairs")


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Keep the pairs whose unhashed shingle sets meet the similarity threshold, adding ``n_common`` and ``jaccard``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            text_pairs = zip(batch["text_a"], batch["text_b"])
            sizes = [
                intersection_and_union_sizes(
                    get_shingles(a.as_py()), get_shingles(b.as_py())
                )
                for a, b in text_pairs
            ]
            n_common, n_union = np.array(sizes, "i8").reshape(-1, 2).T
            columns = {
                "a": batch["a"],
                "b": batch["b"],
                "n_common": n_common,
                "jaccard": n_common / n_union,
            }
            yield pa.record_batch(columns).filter(similarity.holds(n_common, n_union))

    texts = texts.drop("size", "bitmap")
    with_texts = skew_safe_join(
        skew_safe_join(pairs, texts.toDF("a", "text_a"), ["a"]),
        texts.toDF("b", "text_b"),
        ["b"],
    )
    with_texts = coalesce_by_row_count(with_texts, pairs.count(), _PAIRS_PER_TASK)
    return corpus.materialize(
        with_texts.mapInArrow(
            verify_batches, "a long, b long, n_common long, jaccard double"
        ),
        "links",
    )
