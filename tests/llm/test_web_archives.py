"""Records written to archives and read back, with repeated payloads stored once."""

from __future__ import annotations

import gzip
import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from orderpulse.llm import web_archives as W


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up ARC file."""
    about = b"%d 0 Test\n\n" % version
    extra = b"200 - - 0 - " if version == 2 else b""
    parts = [b"filedesc://x 0.0.0.0 20260201000000 text/plain " + extra + b"%d\n" % len(about), about]
    for url, body in records:
        block = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + body
        parts += [url.encode() + b" 192.0.2.1 202602011200 text/html " + extra + b"%d\n" % len(block), block, b"\n"]
    return b"".join(parts)


def test_archives_come_back_whole(spark):
    long, short = "é\r\n\r\nWARC/1.0\r\n".encode() * 100, b"short"
    bodies = [long, short, b"", long, short, b"x" * 1000, b"x" * 999, b"x" * 999, long]
    pages = [(f"http://example.com/{i}", body) for i, body in enumerate(bodies)]
    files = [("a", arc(1, pages[:4])), ("b", gzip.compress(arc(2, pages[4:]))), ("empty", b""), ("null", None)]
    records = W.read_arc(spark.createDataFrame(files, "path string, content binary"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    W.write_warc(W.with_revisits(records, F.col("url")), path)
    back = {int(r.url[-1]): r for r in W.read_warc(spark, path).collect()}
    assert sorted(back) == list(range(len(bodies)))
    assert len({r.record_id for r in back.values()}) == len(bodies)
    for i, body in enumerate(bodies):
        # The last of the long equal payloads holds it for the others.
        revisit = body == long and i != 8
        assert back[i].record_type == ("revisit" if revisit else "response")
        assert back[i].refers_to == (back[8].record_id if revisit else None)
        assert back[i].payload == (b"" if revisit else body)
        assert back[i].payload_digest == hashlib.sha1(body).hexdigest()
        assert back[i].captured == "2026-02-01T12:00:00Z"


def test_cut_archives_are_refused():
    whole = arc(1, [("http://example.com/", b"body")])
    with pytest.raises(ValueError, match="ends early"):
        list(W.arc_records("cut", whole[:-4]))
