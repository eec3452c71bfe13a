"""Model adapters for a local pretrained summarizer and hosted chat APIs."""

import http.client
import json
import os
import time
import urllib.error
import urllib.request
from http import HTTPStatus

from feedbrief.models.inference import GenerateFn, Model
from feedbrief.settings import INSIGHT_MAX_LENGTH, INSIGHT_MIN_LENGTH

TRANSLATION_INSTRUCTION = "Translate the user's Korean news text into English. Reply with the translation only."

_RETRY_BACKOFF_SECONDS = (2, 10, 60)
_TIMEOUT_SECONDS = 300
_MAX_ERROR_BODY_BYTES = 2000


def pretrained_summarizer(
    checkpoint: str, device: int = -1, batch_size: int = 8
) -> Model:
    """Create a sequence-to-sequence summarizer that decodes without sampling. Requires ``transformers`` on executors.

    Inputs are not truncated: an article that exceeds the model's input limit produces a failed row.
    """

    def load() -> GenerateFn:
        from transformers import pipeline

        summarize = pipeline("summarization", model=checkpoint, device=device)
        generation_kwargs = {
            "min_length": INSIGHT_MIN_LENGTH,
            "max_length": INSIGHT_MAX_LENGTH,
            "do_sample": False,
        }
        return lambda prompts: [
            result["summary_text"]
            for result in summarize(
                prompts, batch_size=len(prompts), **generation_kwargs
            )
        ]

    return Model(checkpoint, load, batch_size)


def hosted_chat_model(
    url: str,
    name: str,
    key_variable: str | None = None,
    instruction: str | None = None,
    max_parallel: int = 4,
) -> Model:
    """Create a model backed by a chat-completions endpoint. Rate-limit, server and connection errors are retried.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it never
    appears in a task, query plan or log. Pass :data:`TRANSLATION_INSTRUCTION` to use the model for translation.
    After three consecutive rate-limited prompts, the remaining prompts are deferred to the next run.
    """
    system_messages = (
        [{"role": "system", "content": instruction}] if instruction else []
    )

    def load() -> GenerateFn:
        headers = {"Content-Type": "application/json"}
        if key_variable:
            headers["Authorization"] = f"Bearer {os.environ[key_variable]}"

        def request_completion(prompt: str) -> str:
            body = {
                "model": name,
                "temperature": 0,
                "messages": [*system_messages, {"role": "user", "content": prompt}],
            }
            response = _post_with_retries(
                urllib.request.Request(url, json.dumps(body).encode(), headers)
            )
            return response["choices"][0]["message"]["content"]

        return lambda prompts: [request_completion(prompt) for prompt in prompts]

    model_id = f"{name}: {instruction}" if instruction else name
    return Model(
        model_id,
        load,
        batch_size=1,
        max_parallel=max_parallel,
        calls_per_task=25,
        give_up_after=3,
    )


def _post_with_retries(request: urllib.request.Request) -> dict:
    backoff_delays = iter(_RETRY_BACKOFF_SECONDS)
    while True:
        try:
            with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
                return json.load(response)
        except (OSError, http.client.HTTPException) as exc:
            message, is_retryable = _classify_error(exc)
            delay = next(backoff_delays, None) if is_retryable else None
            if delay is None:
                raise RuntimeError(message) from exc
            time.sleep(delay)


def _classify_error(exc: Exception) -> tuple[str, bool]:
    """Return the error message, including any HTTP response body, and whether the error is retryable."""
    if not isinstance(exc, urllib.error.HTTPError):
        return f"{type(exc).__name__}: {exc}", True
    message = (
        f"{exc} {exc.read(_MAX_ERROR_BODY_BYTES).decode(errors='replace')}".strip()
    )
    if exc.code == HTTPStatus.TOO_MANY_REQUESTS:
        return f"rate limit: {message}", True
    return message, exc.code >= HTTPStatus.INTERNAL_SERVER_ERROR
