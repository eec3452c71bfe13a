"""Batched, resumable model inference backed by a reply log."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from feedbrief.functions.columns import digest, hash_bucket
from feedbrief.functions.outcomes import RATE_LIMIT_PHRASES, is_successful
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import keep_first
from feedbrief.schemas import BINARY, LONG, STRING, build_schema
from feedbrief.sinks.table import PartitionedTable
from feedbrief.workspace import materialize, new_scratch_path

GenerateFn = Callable[[list[str]], Sequence[str]]

REPLY_LOG_SCHEMA = build_schema(
    request_key=BINARY, response=STRING, error=STRING, run_no=LONG
)
NOT_SENT_ERROR = "not sent, because the quota is used up"

_REQUEST_SCHEMA = build_schema(request_key=BINARY, prompt=STRING, wave=LONG)
_REPLY_SCHEMA = pa.schema(
    [("request_key", pa.binary()), ("response", pa.string()), ("error", pa.string())]
)


@dataclass(frozen=True)
class Model:
    """Configuration for a text-to-text model or service.

    ``load`` runs once per task and returns a function that maps a list of prompts to their responses.
    ``name`` is part of the cache key for logged replies, so it should change whenever the model does.
    ``max_parallel`` limits the number of concurrent tasks, for rate-limited services. Each task makes
    about ``calls_per_task`` calls before the replies are committed. After ``give_up_after`` consecutive
    rate-limited calls, the remaining prompts are deferred to the next run.
    """

    name: str
    load: Callable[[], GenerateFn]
    batch_size: int = 16
    max_parallel: int | None = None
    calls_per_task: int = 500
    give_up_after: int | None = None


def require_loadable(spark: SparkSession, model: Model) -> None:
    """Load the model in a single task so that a job fails fast, before it processes or writes any data."""

    def load_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.load()
        yield from batches

    spark.range(1, numPartitions=1).mapInArrow(load_model, "id long").first()


def call_model(df: DataFrame, prompt: Column, model: Model, log_path: str) -> DataFrame:
    """Run the model on each row's ``prompt`` and add ``response`` and ``error`` columns.

    Prompts are deduplicated, and those with a successful reply in the log at ``log_path`` are skipped.
    Requests are sent in waves, each committed to the log before the next starts, so an interrupted run repeats
    at most one wave. A failed prompt affects only its own row, and a null prompt yields null in both columns.
    Raises if the model cannot be loaded.
    """
    spark = df.sparkSession
    reply_log = PartitionedTable(spark, log_path, REPLY_LOG_SCHEMA, "run_no")
    keyed_df = materialize(
        df.withColumn("request_key", digest(lit(model.name), prompt))
    )
    requests = (
        keyed_df.select("request_key", prompt.alias("prompt")).dropna().distinct()
    )
    _process_requests(
        materialize(
            requests.join(
                reply_log.read().filter(is_successful()), "request_key", "left_anti"
            )
        ),
        model,
        reply_log,
    )
    best_replies = keep_first(
        reply_log.read(), ["request_key"], [is_successful().desc(), desc("run_no")]
    ).drop("run_no")
    return skew_safe_join(keyed_df, best_replies, ["request_key"]).drop("request_key")


def _process_requests(
    requests: DataFrame, model: Model, reply_log: PartitionedTable
) -> None:
    """Send the requests in waves and log a response or an error for each."""
    spark = requests.sparkSession
    n_tasks = model.max_parallel or spark.sparkContext.defaultParallelism
    n_waves = math.ceil(requests.count() / (n_tasks * model.calls_per_task))
    if not n_waves:
        return
    staging_table = PartitionedTable(
        spark, new_scratch_path(spark, "model-requests"), _REQUEST_SCHEMA, "wave"
    )
    staging_table.overwrite(
        requests.withColumn("wave", hash_bucket("request_key", n_waves))
    )
    for wave in range(n_waves):
        wave_requests = staging_table.read([wave]).repartition(n_tasks, "request_key")
        wave_replies = reply_log.read(
            [
                reply_log.append(
                    wave_requests.mapInArrow(
                        lambda batches: _run_inference(model, batches),
                        REPLY_LOG_SCHEMA[:-1],
                    )
                )
            ]
        )
        if (
            model.give_up_after
            and not wave_replies.filter(col("error") == NOT_SENT_ERROR).isEmpty()
        ):
            reply_log.append(
                staging_table.read()
                .filter(col("wave") > wave)
                .withColumn("error", lit(NOT_SENT_ERROR))
            )
            return


def _run_inference(
    model: Model, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    generate, consecutive_rate_limits = None, 0
    for batch in batches:
        generate = generate or model.load()
        for offset in range(0, batch.num_rows, model.batch_size):
            chunk = batch.slice(offset, model.batch_size)
            quota_exhausted = (
                model.give_up_after and consecutive_rate_limits >= model.give_up_after
            )
            replies = (
                [(None, NOT_SENT_ERROR)] * len(chunk)
                if quota_exhausted
                else _replies(generate, chunk["prompt"].to_pylist())
            )
            for _, error in replies:
                is_rate_limited = error and any(
                    phrase in error.lower() for phrase in RATE_LIMIT_PHRASES
                )
                consecutive_rate_limits = (
                    consecutive_rate_limits + 1 if is_rate_limited else 0
                )
            yield pa.record_batch(
                [chunk["request_key"], *zip(*replies)], schema=_REPLY_SCHEMA
            )


def _replies(
    generate: GenerateFn, prompts: list[str]
) -> list[tuple[str | None, str | None]]:
    """Return ``(response, error)`` for each prompt. A failed batch is retried one prompt at a time."""
    try:
        responses = list(generate(prompts))
        if len(responses) != len(prompts) or not all(
            isinstance(response, str) for response in responses
        ):
            raise ValueError("the model did not return one text per prompt")
    except Exception as exc:
        if len(prompts) == 1:
            return [(None, str(exc) or type(exc).__name__)]
        return [reply for prompt in prompts for reply in _replies(generate, [prompt])]
    return [(response, None) for response in responses]
