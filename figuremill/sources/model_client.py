"""Executor-side language model calls: rate limiting, retries and the client interface.

This module is provider-agnostic. The caller supplies ``connect``, a factory that runs once per task and
returns a client. The client is a callable that takes the instructions, the response JSON schema, the file
name and the file text, and returns the response as a JSON string. Its exceptions are handled by type:

* ``ConnectionError`` or ``TimeoutError``: a transient failure, such as a busy service, which is retried;
* ``ValueError``: a non-retryable failure for this document, such as oversized input; other documents continue;
* any other exception, such as invalid credentials, fails the job.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa

Client = Callable[[str, dict, str, str], str]

ANSWER_SCHEMA = "source_file string, record_json string, error string"


@dataclass(frozen=True)
class RateLimits:
    """Job-wide rate limits and retry settings. The quota is split evenly across ``parallel_calls`` tasks."""

    requests_per_minute: float = 120
    characters_per_minute: float = float("inf")
    parallel_calls: int = 8
    attempts: int = 4
    first_backoff_seconds: float = 2.0

    def seconds_for(self, text: str) -> float:
        """Return the minimum interval in seconds between a task starting a request for ``text`` and its next one."""
        return (
            60
            * self.parallel_calls
            * max(1 / self.requests_per_minute, len(text) / self.characters_per_minute)
        )


@dataclass
class RateLimitedCaller:
    """Map document batches to response batches, with one rate-limited request per document and no chunking."""

    connect: Callable[[], Client]
    instructions: str
    answer_schema: dict
    limits: RateLimits
    next_call_at: float = 0.0

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = self.connect()
        for batch in batches:
            results = [
                self._ask(client, row["source_file"], row["report_text"])
                for row in batch.to_pylist()
            ]
            records, errors = (
                [result[index] for result in results] for index in (0, 1)
            )
            columns = [
                batch["source_file"],
                pa.array(records, pa.string()),
                pa.array(errors, pa.string()),
            ]
            yield pa.record_batch(
                columns, names=["source_file", "record_json", "error"]
            )

    def _ask(
        self, client: Client, name: str, text: str
    ) -> tuple[str | None, str | None]:
        last_error = None
        for attempt in range(self.limits.attempts):
            time.sleep(max(0.0, self.next_call_at - time.monotonic()))
            self.next_call_at = time.monotonic() + self.limits.seconds_for(text)
            try:
                return client(self.instructions, self.answer_schema, name, text), None
            except ValueError as exc:
                return None, repr(exc)
            except (ConnectionError, TimeoutError) as exc:
                last_error = repr(exc)
                backoff = self.limits.first_backoff_seconds * 2**attempt
                self.next_call_at = max(self.next_call_at, time.monotonic() + backoff)
        return None, last_error
