"""Envelopes, delimited files, objects, HTTP fetches and source specs."""

from __future__ import annotations

import codecs
import hashlib
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import pyref
from compare import diff
from tidewater.sources import  http

# Made-up response bodies covering every envelope shape.
BODIES = [
    '[{"id": 1}, {"id": 2}]',
    '{"data": [{"id": 3}], "results": [{"id": 9}]}',
    '{"results": [{"id": 4, "timestamp": 1705315800, "type": "type1"}]}',
    '{"id": 5, "timestamp": "2024-01-15", "type": 7}',
    '{"data": []}',
    '{"data": {"id": 6}}',
    '{"results": null}',
    '{"a": NaN}',
    '{"id": 1, "id": 2}',
    '[{"id": 1}',
    "",
    "null",
    '"ok"',
    '[1, "x", {"id": 2.5}, {"id": 7, "timestamp": 1.5}]',
]


# Made-up delimited files: quoting, CRLF, a short row, an empty line and a trailing row.
CSV_TEXTS = [
    ("a.csv", ",", 'id,timestamp,value,type,is_valid\r\n1,"2024-01-02T01:13:25,7",61.1,type2,true\r\n'
                   '2,,"1,5",type1,\r\n3,x,"say ""hi""",t,true\r\nbroken,row\r\n'),
    ("b.csv", ";", "id;timestamp;value;type;is_valid\n4;t;v;type1;false\n\n5;a;b;c;d;e\n6;t;v;x;y"),
    ("c.csv", "|", "id|timestamp|value|type|is_valid\n"),
    ("d.csv", "\t", "id\ttimestamp\tvalue\ttype\tis_valid\n 7\tt\t1e2\ttype1\tTRUE\n"),
]


def test_http_fetch_retries_and_failures(spark):
    calls = {}

    # A made-up transport: one flaky URL, one that always fails, one that times out.
    def transport(request, timeout):
        url = request["url"]
        calls[url] = calls.get(url, 0) + 1
        if url.endswith("/down"):
            return 503, '{"error": "unavailable"}'
        if url.endswith("/timeout"):
            raise TimeoutError("no answer")
        assert request["headers"]["Authorization"] == "Bearer test-token"
        return 200, '{"data": [{"id": 1}], "q": "%s"}' % request["params"].get("limit")

    rows = [(1, "https://example.invalid/ok", "GET", {"Authorization": "Bearer test-token"},
             {"limit": "5"}),
            (2, "https://example.invalid/down", "GET", {"Authorization": "Bearer test-token"}, {}),
            (3, "https://example.invalid/timeout", None, None, {})]
    df = spark.createDataFrame(rows, "fetch_id long, url string, method string, "
                                     "headers map<string,string>, params map<string,string>")
    out = {r.fetch_id: r for r in http.fetch(http.request_table(df, ["fetch_id"]), transport,
                                             retries=2, delay_seconds=0.0).collect()}
    assert out[1].status_code == 200 and out[1].attempts == 1 and '"q": "5"' in out[1].body
    assert out[2].status_code == 503 and out[2].attempts == 3
    assert out[3].status_code is None and out[3].attempts == 3 and "TimeoutError" in out[3].error


def test_a_task_holds_few_responses(spark):
    # A made-up transport whose long bodies begin with the pages that its process holds.
    def transport(request, timeout):
        with open("/proc/self/statm") as held:
            return 200, held.read().split()[1].ljust(4_000_000)

    requests = spark.range(60).select(F.col("id").alias("fetch_id"), F.lit("https://example.invalid").alias("url"))
    got = http.fetch(requests, transport, partitions=1).select("fetch_id", F.substring("body", 1, 20), F.length("body")).collect()
    assert sorted((r[0], r[2]) for r in got) == [(i, 4_000_000) for i in range(60)]
    pages = [int(r[1]) for r in got]
    assert (max(pages) - min(pages)) * os.sysconf("SC_PAGE_SIZE") < 100_000_000
