"""HTTP JSON source: fetch a table of requests in parallel, with retries.

Each row of the request table (``url``, ``method``, ``headers``, ``params``
plus any key columns) becomes one HTTP call made inside a Spark task, so the
number of partitions is the number of concurrent clients.  Responses come
back as rows (``status_code``, ``body``, ``attempts``, ``error``); the bodies
are unwrapped by ``operators.envelopes``.  Because Spark may run a task again,
callers that use the bodies more than once should write them out first.

The transport is injectable: a callable ``(request: dict, timeout: float) ->
(status_code, body)`` that raises ``OSError`` on connection failures; a malformed URL is reported the same way.  The
default uses the standard library's ``urllib``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Transport = Callable[[dict, float], tuple[int, str]]

RETRY_STATUSES = (429, 500, 502, 503, 504)

RESPONSE_FIELDS = [
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
]
ANSWER_TYPES = [pa.int32(), pa.string(), pa.int32(), pa.string()]
#: A task passes responses on once their bodies hold so many characters.
HELD_CHARACTERS = 4_000_000


def urllib_transport(request: dict, timeout: float) -> tuple[int, str]:
    """Plain HTTP(S) with the standard library; HTTP error statuses are returned, not raised."""
    import urllib.error
    import urllib.parse
    import urllib.request
    url = request["url"]
    params = request.get("params") or {}
    if params:
        url = f"{url}{'&' if '?' in url else '?'}{urllib.parse.urlencode(params)}"
    req = urllib.request.Request(url, method=(request.get("method") or "GET").upper(),
                                 headers=dict(request.get("headers") or {}))
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")


def fetch(requests: DataFrame, transport: Transport | None = None, retries: int = 3,
          delay_seconds: float = 5.0, timeout: float = 30.0, partitions: int | None = None,
          retry_statuses: tuple[int, ...] = RETRY_STATUSES) -> DataFrame:
    """One response row per request row, with the request's columns kept.

    A request is retried up to ``retries`` more times, ``delay_seconds`` apart
    (doubling), after a connection failure or a status in ``retry_statuses``.
    The last outcome is kept: a status and body, or NULL status and ``error``.
    A task holds few responses at a time, however many requests it makes.
    """
    send = transport or urllib_transport
    schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)
    map_columns = [f.name for f in requests.schema.fields if isinstance(f.dataType, T.MapType)]

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers, held, first = [], 0, 0
            for row in range(batch.num_rows):
                request = batch.slice(row, 1).to_pylist()[0]
                for name in map_columns:
                    value = request.get(name)
                    request[name] = dict(value) if value is not None else None
                status, body, error, tries = None, None, None, 0
                wait = delay_seconds
                while True:
                    tries += 1
                    try:
                        status, body = send(request, timeout)
                        error = None
                        if status not in retry_statuses:
                            break
                    except (OSError, ValueError, HTTPException) as exc:
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    if tries > retries:
                        break
                    time.sleep(wait)
                    wait *= 2
                answers.append((status, body, tries, error))
                held += len(body or "")
                if held >= HELD_CHARACTERS or row + 1 == batch.num_rows:
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*answers), ANSWER_TYPES)]
                    yield pa.RecordBatch.from_arrays(batch.slice(first, len(answers)).columns + columns, names=schema.names)
                    answers, held, first = [], 0, row + 1

    source = requests if partitions is None else requests.repartition(partitions)
    return source.mapInArrow(call, schema)


def request_table(df: DataFrame, keys: list[str]) -> DataFrame:
    """The request columns (and ``keys``) of a table of requests, without anything else."""
    return df.select(*keys, "url", F.coalesce("method", F.lit("GET")).alias("method"),
                     "headers", "params")


def fetch_and_land(requests: DataFrame, path: str, transport: Transport | None = None,
                   **options) -> DataFrame:
    """Fetch every request once, write the responses to ``path`` and read them back.

    Downstream steps (unwrapping, counting) read the landed bodies, so a task
    that Spark re-runs later never calls the endpoint again.
    """
    fetched = fetch(requests, transport, **options)
    fetched.write.mode("overwrite").parquet(path)
    return requests.sparkSession.read.schema(fetched.schema).parquet(path)
