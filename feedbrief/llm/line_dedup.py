"""Boilerplate line removal, backed by an index that supports incremental document inserts and deletes."""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from feedbrief.llm import corpus, records
from feedbrief.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from feedbrief.operators.frames import empty_frame
from feedbrief.operators.joins import skew_safe_join
from feedbrief.storage import SharedPath

# The two halves of a key's 128-bit digest. The cuckoo filters use the first; the second determines the shard.
_KEY_COLUMNS = ["key_high", "key_low"]
_FILTERS_SCHEMA = "shard long, filter binary"
_OUTPUT_SCHEMA = "n_lines long, n_dropped long, text binary"
_TABLES = ("references", "counts", "filters")
_REFERENCES_PER_TASK = 500_000


@dataclass(frozen=True)
class LineRules:
    """Thresholds for classifying a line as boilerplate.

    A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
    A key is boilerplate if it has at least ``min_chars`` code points and occurs in at least ``min_docs``
    documents. Its lines are then kept only in the document with the largest ``doc_id`` that contains it.
    """

    min_chars: int = 40
    min_docs: int = 5


def remove_boilerplate_lines(
    docs: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Index and clean the documents, computing line references only once. See :meth:`LineIndex.clean`."""
    docs = corpus.deduplicate_by_id(docs)
    index = LineIndex.from_references(_build_line_references(docs, rules), rules)
    return corpus.edit_documents(
        docs, index.lines_to_drop(index.references), _drop_lines, _OUTPUT_SCHEMA
    ).transform(_cast_text_to_string)


@dataclass(frozen=True)
class LineIndex:
    """An incrementally updatable index of the boilerplate lines in a corpus.

    ``references`` has one row per key and document, ``counts`` has the exact document count and the largest
    ``doc_id`` per key, and ``filters`` has a cuckoo filter of each shard's boilerplate keys. The filters rule out
    most lines without a join to ``counts``, and ``counts`` determines when a key is added to or removed from them.

    An index is immutable. :meth:`insert` and :meth:`delete` write only the changes and return a new index,
    which depends on the old one until it is saved. Neither modifies document text: deleting documents and
    cleaning the originals again restores every line that is no longer boilerplate.
    """

    rules: LineRules
    shards: int
    filter_buckets: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, rules: LineRules = LineRules()) -> "LineIndex":
        return cls.from_references(
            _build_line_references(corpus.deduplicate_by_id(docs), rules), rules
        )

    @classmethod
    def from_references(cls, references: DataFrame, rules: LineRules) -> "LineIndex":
        """Build an index from line references, sizing its shards and filters to allow for 2x growth."""
        counts = corpus.materialize(_count_docs_per_key(references), "line-counts")
        is_frequent = col("n_docs") >= rules.min_docs
        n_references, n_frequent = counts.agg(
            F.sum("n_docs"), count_if(is_frequent)
        ).first()
        n_shards = records.bucket_count(n_references or 0, _REFERENCES_PER_TASK // 2)
        n_buckets = 1 << max(
            6, (2 * n_frequent // (n_shards * SLOTS_PER_BUCKET)).bit_length()
        )
        empty_filters = empty_frame(
            references.sparkSession, StructType.fromDDL(_FILTERS_SCHEMA)
        )
        index = cls(rules, n_shards, n_buckets, references, counts, empty_filters)
        return index._with_filter_changes(
            counts.filter(is_frequent).withColumn("enters", lit(True))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        settings_json = (SharedPath(spark, path) / "index.json").read_text()
        if not settings_json:
            raise FileNotFoundError(f"{path} holds no complete line index.")
        settings = json.loads(settings_json)
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in _TABLES}
        return cls(LineRules(**settings.pop("rules")), **settings, **tables)

    def save(self, path: str) -> "LineIndex":
        """Write the index to a new directory and return it reloaded from that path."""
        spark = self.counts.sparkSession
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {
            "rules": asdict(self.rules),
            "shards": self.shards,
            "filter_buckets": self.filter_buckets,
        }
        (SharedPath(spark, path) / "index.json").create(json.dumps(settings))
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents by ``doc_id``. Existing versions are replaced, so the operation is idempotent."""
        docs = corpus.deduplicate_by_id(docs)
        return self._updated(
            docs.select("doc_id"), _build_line_references(docs, self.rules)
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove the documents listed in the ``doc_id`` column from the index. Unknown and null ids are ignored."""
        return self._updated(doc_ids.select("doc_id"), self.references.limit(0))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate lines, adding ``n_lines`` (the original line count) and ``n_dropped``.

        Texts are split on line feeds, and the remaining lines are rejoined into ``text``. A null or empty
        text counts as one empty line. A key repeated within a document counts once for that document. See
        :mod:`feedbrief.llm` for the handling of null and duplicate ids, extra columns and empty tables.
        """
        docs = corpus.deduplicate_by_id(docs)
        dropped_lines = self.lines_to_drop(_build_line_references(docs, self.rules))
        return corpus.edit_documents(
            docs, dropped_lines, _drop_lines, _OUTPUT_SCHEMA
        ).transform(_cast_text_to_string)

    def lines_to_drop(self, references: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and zero-based ``line`` to drop, verifying filter hits against the exact counts."""
        frequent_keys = self.counts.filter(col("n_docs") >= self.rules.min_docs)
        confirmed = skew_safe_join(
            self._suspects(references), frequent_keys, _KEY_COLUMNS, "inner"
        )
        return confirmed.filter(col("doc_id") != col("last_doc")).select(
            "doc_id", explode("lines").alias("line")
        )

    def _suspects(self, references: DataFrame) -> DataFrame:
        """Return the references that match their shard's filter. Shards with hot keys are salted across tasks."""
        n_buckets = self.filter_buckets
        columns = references.columns

        def probe_filter(reference_table: pa.Table, filter_table: pa.Table) -> pa.Table:
            cuckoo_filter = CuckooFilter(
                n_buckets, b"".join(filter_table["filter"].to_pylist())
            )
            return reference_table.filter(
                cuckoo_filter.contains(reference_table["key_high"].to_numpy())
            ).select(columns)

        sharded = references.withColumn("shard", self._shard())
        rows_per_task = min(
            _REFERENCES_PER_TASK, 1 + 2 * references.count() // self.shards
        )
        salt_counts = corpus.salts_per_bucket(sharded, "shard", lit(1), rows_per_task)
        salted = sharded.join(salt_counts, "shard").withColumn(
            "salt", pmod(xxhash64("doc_id"), "salts")
        )
        filters = self.filters.join(salt_counts, "shard").withColumn(
            "salt", explode(expr("sequence(0L, salts - 1)"))
        )
        filters = filters.selectExpr(
            "shard AS filter_shard", "salt AS filter_salt", "filter"
        )
        cogrouped = (
            salted.drop("salts")
            .groupBy("shard", "salt")
            .cogroup(filters.groupBy("filter_shard", "filter_salt"))
        )
        return cogrouped.applyInArrow(probe_filter, references.schema)

    def _updated(self, doc_ids: DataFrame, new_references: DataFrame) -> "LineIndex":
        """Replace the references of ``doc_ids`` with ``new_references`` and recount the affected keys."""
        references = corpus.filter_documents_by_ids(
            self.references, doc_ids, "left_anti"
        ).unionByName(new_references)
        affected_keys = (
            corpus.filter_documents_by_ids(self.references, doc_ids)
            .unionByName(new_references)
            .select(*_KEY_COLUMNS)
            .distinct()
        )
        previous_status = self.counts.select(
            *_KEY_COLUMNS, (col("n_docs") >= self.rules.min_docs).alias("was_frequent")
        )
        new_counts = affected_keys.join(
            _count_docs_per_key(
                skew_safe_join(references, affected_keys, _KEY_COLUMNS, "left_semi")
            ),
            _KEY_COLUMNS,
            "left",
        )
        changes = new_counts.join(previous_status, _KEY_COLUMNS, "left").fillna(
            {"n_docs": 0, "was_frequent": False}
        )
        changes = corpus.materialize(changes, "line-count-changes")
        counts = self.counts.join(changes, _KEY_COLUMNS, "left_anti").unionByName(
            changes.drop("was_frequent")
        )
        filter_changes = changes.withColumn(
            "enters", col("n_docs") >= self.rules.min_docs
        ).filter("enters != was_frequent")
        return replace(
            self, references=references, counts=counts.filter("n_docs > 0")
        )._with_filter_changes(filter_changes)

    def _with_filter_changes(self, changed_keys: DataFrame) -> "LineIndex":
        """Insert keys into the filters where ``enters`` is true, and delete them where it is false."""
        n_buckets = self.filter_buckets

        def update_filter(
            group_key: tuple, change_table: pa.Table, filter_table: pa.Table
        ) -> pa.Table:
            cuckoo_filter = CuckooFilter(
                n_buckets, b"".join(filter_table["filter"].to_pylist())
            )
            hashes = change_table["key_high"].to_numpy()
            is_insert = change_table["enters"].to_numpy()
            cuckoo_filter.delete(hashes[~is_insert])
            cuckoo_filter.insert(hashes[is_insert])
            return pa.table(
                {"shard": [group_key[0].as_py()], "filter": [cuckoo_filter.to_bytes()]}
            )

        changes = changed_keys.select(
            self._shard().alias("shard"), "key_high", "enters"
        )
        filters = (
            changes.groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(update_filter, _FILTERS_SCHEMA)
        )
        return replace(self, filters=corpus.materialize(filters, "line-filters"))

    def _shard(self) -> Column:
        return pmod("key_low", lit(self.shards))


def _build_line_references(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Return one row per document and key that meets ``min_chars``, with the key's line numbers in ``lines``."""

    def extract_references(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in corpus.rebatch_by_bytes(batches):
            keys_per_doc = [
                _group_lines_by_key(text, rules.min_chars)
                for text in batch["text"].to_pylist()
            ]
            digests = np.frombuffer(
                b"".join(xxh3_128_digest(key) for keys in keys_per_doc for key in keys),
                "<i8",
            )
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(keys) for keys in keys_per_doc]
            )
            line_numbers = pa.array(
                [numbers for keys in keys_per_doc for numbers in keys.values()],
                pa.list_(pa.int32()),
            )
            yield pa.record_batch(
                [digests[::2], digests[1::2], doc_ids, line_numbers],
                [*_KEY_COLUMNS, "doc_id", "lines"],
            )

    texts = docs.select(col("doc_id").cast("long"), corpus.as_utf8_bytes())
    schema = "key_high long, key_low long, doc_id long, lines array<int>"
    return corpus.materialize(
        texts.mapInArrow(extract_references, schema), "line-references"
    )


def _group_lines_by_key(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    lines_by_key: dict[bytes, list[int]] = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            lines_by_key.setdefault(key, []).append(line_number)
    return lines_by_key


def _count_docs_per_key(references: DataFrame) -> DataFrame:
    return references.groupBy(*_KEY_COLUMNS).agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")
    )


def _drop_lines(text: bytes, numbers: np.ndarray) -> tuple:
    if not len(numbers):
        return text.count(b"\n") + 1, 0, text
    lines = text.split(b"\n")
    to_drop = set(numbers.tolist())
    return (
        len(lines),
        len(to_drop),
        b"\n".join(
            line for line_number, line in enumerate(lines) if line_number not in to_drop
        ),
    )


def _cast_text_to_string(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", col("text").cast("string"))
