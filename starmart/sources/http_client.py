"""Executor-side HTTP client for fetching API pages. It imports nothing else from this package."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa

NO_RESPONSE_STATUS = 0
BATCH_CHARACTERS = 1 << 20
_RETRYABLE_STATUSES = frozenset({NO_RESPONSE_STATUS, 408, 429, *range(500, 600)})

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str | None]]


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int, str | None]:
    """Send a GET request and return the response status and body."""
    try:
        with urlopen(Request(url, headers=dict(headers)), timeout=timeout) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class PageClient:
    """Fetches pages with retries. ``transport`` can be swapped for a signing or pooling client."""

    page_size: int = 100
    timeout_seconds: float = 30.0
    max_attempts: int = 4
    first_pause_seconds: float = 0.5
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = http_get

    def attempts(
        self, base_url: str, endpoint: str, offset: int
    ) -> Iterator[tuple[int, str | None]]:
        """Yield every response for a page, retrying transient failures with exponential backoff."""
        url = f"{base_url.rstrip('/')}/{endpoint}?limit={self.page_size}&skip={offset}"
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, self.headers, self.timeout_seconds)
            except (OSError, HTTPException, UnicodeDecodeError):
                status, body = NO_RESPONSE_STATUS, None
            yield status, body
            is_malformed = status == 200 and not _has_record_array(body, endpoint)
            if status not in _RETRYABLE_STATUSES and not is_malformed:
                return

    def fetch(self, batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator:
        """Fetch the requested pages sequentially and yield the responses as Arrow batches.

        Responses are buffered and flushed once their total body size reaches ``BATCH_CHARACTERS``.
        """
        for batch in batches:
            responses, buffered_chars = [], 0
            for page in batch.to_pylist():
                attempts = self.attempts(
                    page["base_url"], page["endpoint"], page["page_skip"]
                )
                for status, body in attempts:
                    responses.append(
                        dict(page, http_status=status, fetched_at=_utc_now(), body=body)
                    )
                    buffered_chars += len(body or "")
                if buffered_chars >= BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(responses, schema)
                    responses, buffered_chars = [], 0
            if responses:
                yield pa.RecordBatch.from_pylist(responses, schema)


def _has_record_array(body: str | None, endpoint: str) -> bool:
    try:
        return isinstance(json.loads(body)[endpoint], list)
    except (ValueError, TypeError, KeyError):
        return False


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
