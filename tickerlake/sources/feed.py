"""Fetching vendor endpoints on executors.

* :class:`PagedFeedSource` is a Python data source: one partition per
  request (an endpoint and a date, say), each following ``next_url`` to the
  last page and yielding every page as a row.
* :func:`fetch_by_key` makes one request per key of a DataFrame inside
  ``mapInPandas``, spread over a fixed number of tasks and paced in each,
  so the request rate is bounded by ``tasks / min_interval``.

Requests that time out, fail to connect or answer 429 or 5xx are retried
(three attempts by default, with backoff and a numeric ``Retry-After``);
other 4xx answers and bodies that are not JSON are not. Rows are the raw
responses (landed before any parsing, so a retried task repeats requests
but never half-parses). Credentials stay in the transport: URLs in the rows
never carry them.
"""

from __future__ import annotations

import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = (
    "request_key string, page int, url string, http_status int, body string, error string, attempts int"
)


class TransportError(RuntimeError):
    """A timeout or connection failure (retried)."""


class HttpTransport:
    """GET over HTTP(S). The API key is read from the environment variable
    named by ``api_key_env`` at request time and added as ``apiKey``."""

    def __init__(self, api_key_env: str | None = None, timeout: float = 30.0):
        self.api_key_env = api_key_env
        self.timeout = timeout

    def get(self, url: str) -> tuple[int, str, dict]:
        full = url
        key = os.environ.get(self.api_key_env) if self.api_key_env else None
        if key:
            sep = "&" if urllib.parse.urlparse(url).query else "?"
            full = f"{url}{sep}{urllib.parse.urlencode({'apiKey': key})}"
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), dict(resp.headers)
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace"), dict(err.headers or {})
        except (urllib.error.URLError, TimeoutError, ConnectionError) as err:
            raise TransportError(type(err).__name__) from None


def make_transport(spec: str, args: dict | None = None):
    """Build a transport from ``"module:Class"`` and keyword arguments."""
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(**(args or {}))


def _retryable(status: int) -> bool:
    return status == 429 or 500 <= status < 600


def fetch(transport, url: str, attempts: int = 3, backoff: float = 0.5) -> tuple[int | None, str | None, str | None, int]:
    """GET with retries: ``(status, body, error, attempts_made)``."""
    status = body = error = None
    for attempt in range(1, attempts + 1):
        headers: dict = {}
        try:
            status, body, headers = transport.get(url)
            error = None
        except TransportError as err:
            status, body, error = None, None, str(err)
        if status is not None and not _retryable(status):
            return status, body, error, attempt
        if attempt < attempts:
            wait = backoff * (2 ** (attempt - 1))
            retry_after = headers.get("Retry-After") if headers else None
            if retry_after is not None:
                try:
                    wait = max(wait, float(retry_after))
                except ValueError:
                    pass
            if wait > 0:
                time.sleep(wait)
    return status, body, error or (f"gave up after {attempts} attempts" if status is None else None), attempts


def next_page(body: str | None) -> str | None:
    """``next_url`` of a JSON page, or None (also for bodies that are not JSON)."""
    if not body:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc.get("next_url") if isinstance(doc, dict) else None


def follow(transport, key: str, url: str, attempts: int = 3, backoff: float = 0.5):
    """Yield ``(key, page, url, status, body, error, attempts)`` for every
    page of one request, following ``next_url`` after successful pages.

    A page that is no JSON object, or that names a page already read, ends the
    feed with an error in its row, so that a load can tell it is incomplete."""
    page, seen = 1, set()
    while url:
        seen.add(url)
        status, body, error, tries = fetch(transport, url, attempts, backoff)
        following = None
        if status == 200:
            following = next_page(body)
            if not _is_object(body):
                error = "the body is not a JSON object"
            elif following in seen:
                error, following = "next_url names a page already read", None
        yield key, page, url, status, body, error, tries
        url = following
        page += 1


def _is_object(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body or ""), dict)
    except ValueError:
        return False


class _Request(InputPartition):
    def __init__(self, key: str, url: str):
        self.key, self.url = key, url


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> Sequence[InputPartition]:
        return [_Request(r["key"], r["url"]) for r in json.loads(self.options["requests"])]

    def read(self, partition: _Request) -> Iterator[tuple]:
        transport = make_transport(self.options["transport"], json.loads(self.options.get("transport_args", "{}")))
        attempts = int(self.options.get("attempts", "3"))
        backoff = float(self.options.get("backoff", "0.5"))
        yield from follow(transport, partition.key, partition.url, attempts, backoff)


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed")`` with options ``requests`` (JSON
    list of ``{"key", "url"}``), ``transport`` (``module:Class``),
    ``transport_args`` (JSON), ``attempts`` and ``backoff``."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(self.options)


def read_paged_feed(
    spark: SparkSession, requests: Sequence[tuple[str, str]], transport: str, transport_args: dict | None = None,
    attempts: int = 3, backoff: float = 0.5,
) -> DataFrame:
    """Land every page of every request as a row, one task per request."""
    spark.dataSource.register(PagedFeedSource)
    return (
        spark.read.format("paged_feed")
        .option("requests", json.dumps([{"key": k, "url": u} for k, u in requests]))
        .option("transport", transport)
        .option("transport_args", json.dumps(transport_args or {}))
        .option("attempts", str(attempts))
        .option("backoff", str(backoff))
        .load()
    )


def fetch_by_key(
    keys: DataFrame, url_template: str, transport: str, transport_args: dict | None = None,
    tasks: int = 8, min_interval: float = 1.0, attempts: int = 3, backoff: float = 0.5, key_col: str = "ticker",
) -> DataFrame:
    """One request per distinct key, ``url_template.format(key=...)``,
    spread over ``tasks`` tasks that each wait ``min_interval`` seconds
    between requests. Rows as :data:`RESPONSE_SCHEMA` (``page`` is 1)."""
    args = transport_args or {}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_transport(transport, args)
        last = 0.0
        for pdf in batches:
            out = []
            for key in pdf["key"].tolist():
                wait = min_interval - (time.monotonic() - last)
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                url = url_template.format(key=urllib.parse.quote(str(key), safe=""))
                status, body, error, tries = fetch(client, url, attempts, backoff)
                out.append((key, 1, url, status, body, error, tries))
            yield pd.DataFrame(out, columns=["request_key", "page", "url", "http_status", "body", "error", "attempts"])

    distinct = keys.select(keys[key_col].cast("string").alias("key")).where("key IS NOT NULL").distinct()
    return distinct.repartition(tasks).mapInPandas(run, RESPONSE_SCHEMA)
