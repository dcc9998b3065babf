"""What one task does to read from a service: ask, retry, and move on to the next page."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple

_OK = 200
_NOT_FOUND = 404
_TOO_MANY_REQUESTS = 429


@dataclass(frozen=True)
class Request:
    """One page of one collection. `subject` holds the columns of the row that asked for it.

    A `period` is in epoch milliseconds, from the first up to but excluding the second.
    """

    subject: Mapping[str, Any]
    query: str | None = None
    fields: Sequence[str] = ()
    offset: int | None = None
    limit: int | None = None
    cursor: str | None = None
    period: tuple[int, int] | None = None


class Attempt(NamedTuple):
    """One answer to the `step`-th page of a collection. Status and body are None if none came."""

    step: int
    attempt: int
    cursor: str | None
    http_status: int | None
    body: str | None


@dataclass(frozen=True)
class ServiceClient:
    """How to call a service, and how patiently.

    `fetch` returns the status and body for a request, or raises `OSError`. It owns the transport:
    addresses, signing and credentials. `query` and `fields` go with every request, so that the
    source does the filtering. At most `connections` requests are in flight. Waits are in seconds.
    """

    fetch: Callable[[Request], tuple[int, str]]
    query: str | None = None
    fields: Sequence[str] = ()
    connections: int = 5
    attempts: int = 20
    retry_wait: float = 5.0
    rate_limit_wait: float = 60.0
    page_pause: float = 0.3

    def read_by_offset(
        self,
        subject: Mapping[str, Any],
        path: Sequence[str],
        limit: int,
        first: int,
        stride: int,
    ) -> Iterator[Attempt]:
        """Read pages `first`, `first + stride`, ... until one is empty, not found or keeps failing.

        A `limit` of 0 means that the collection is a single page.
        """
        for step in count(first, stride):
            request = Request(subject, self.query, self.fields, step * limit, limit)
            attempts, document = self._read_page(request, step, path)
            yield from attempts
            if not limit or not _at(document, path):
                return

    def read_by_cursor(
        self,
        subject: Mapping[str, Any],
        path: Sequence[str],
        cursor_path: Sequence[str],
        period: tuple[int, int] | None = None,
    ) -> Iterator[Attempt]:
        """Follow the cursor until it is empty, comes a second time, or a page keeps failing."""
        cursor, sent = "", set()
        while cursor not in sent:
            request = Request(
                subject, self.query, self.fields, cursor=cursor, period=period
            )
            attempts, document = self._read_page(request, len(sent), path)
            yield from attempts
            sent.add(cursor)
            cursor = _at(document, cursor_path) or ""

    def _read_page(
        self, request: Request, step: int, path: Sequence[str]
    ) -> tuple[list[Attempt], Any]:
        """All attempts up to a 404 or a body with an array at `path`, and that body parsed."""
        attempts, wait = [], self.page_pause
        for number in range(self.attempts):
            if wait:
                time.sleep(wait)
            try:
                status, body = self.fetch(request)
            except OSError as error:
                logging.getLogger(__name__).info("No answer to %s: %s", request, error)
                status, body = None, None
            attempts.append(Attempt(step, number, request.cursor, status, body))
            if status == _NOT_FOUND:
                break
            document = _try_parse_json(body) if status == _OK else None
            if isinstance(_at(document, path), list):
                return attempts, document
            wait = (
                self.rate_limit_wait
                if status == _TOO_MANY_REQUESTS
                else self.retry_wait
            )
        return attempts, None


def _try_parse_json(body: str | None) -> Any:
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def _at(document: Any, path: Sequence[str]) -> Any:
    for name in path:
        document = document.get(name) if isinstance(document, dict) else None
    return document
