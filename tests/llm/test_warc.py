"""Archives round trip, revisits, damaged files and odd rows."""

import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plateview.llm import jobs, warc
from plateview.session import scratch_path

SCHEMA = "page_id long, url string, html string, payload_digest string"


def round_trip(spark, rows):
    pages = spark.createDataFrame([(*r, "old") for r in rows], SCHEMA)
    pages = pages.withColumn("html", F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    folder = scratch_path(spark, "test-archives")
    assert warc.write_archives(warc.mark_revisits(pages, "page_id", "html"), folder, "page_id", "url", "html") == len(rows)
    return sorted(warc.read_archives(spark, folder).collect(), key=lambda r: (r.record_id or "", r.record_type))


def test_payloads_and_revisits(spark):
    long = "<p>é</p>" * 40
    rows = [(7, "http://a/", long), (3, "http://b/\r\nX: 1", long), (5, None, "short"), (6, "c", "short"), (9, "d", None), (None, "e", "x\r\n\r\ny")]
    out = {r.record_id: r for r in round_trip(spark, rows)}
    assert all(r.problem is None for r in out.values())
    assert (out["7"].record_type, out["7"].refers_to, out["7"].payload) == ("revisit", "3", None)
    assert out["7"].payload_bytes == len(long.encode())
    assert out["7"].payload_digest == hashlib.sha256(long.encode()).hexdigest()
    assert bytes(out["3"].payload).decode() == long and "\n" not in out["3"].url
    assert out["5"].record_type == out["6"].record_type == "response"
    assert bytes(out["9"].payload) == b"" and bytes(out[None].payload) == b"x\r\n\r\ny"


def test_repeated_rows_have_one_response(spark):
    out = round_trip(spark, [(1, "a", "z" * 100)] * 3)
    assert [r.record_type for r in out] == ["response", "revisit", "revisit"]


def test_many_archives_and_an_empty_table(spark, monkeypatch):
    assert round_trip(spark, [(i, "u", f"{i}" * 300) for i in range(200)])[0].problem is None
    packed = list(warc.archives([b"a" * 50] * 3))
    assert len(packed) == 1 and list(warc.frames(memoryview(packed[0]))) == [b"a" * 50] * 3
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 10)
    assert len(list(warc.archives([b"a" * 50] * 3))) == 3


def test_damage_is_reported():
    good = warc.record("1", "u", b"text", "0", None, "2020-01-01T00:00:00Z")
    packed = next(warc.archives([good]))
    with pytest.raises(ValueError, match="cut off"):
        list(warc.frames(memoryview(packed[:-3])))
    for bad in (good[:-5], good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_job_on_odd_tables(spark, odd):
    pages = jobs.read(spark, odd, "pages")
    out = jobs.archive_pages(spark, odd)
    assert out.count() == pages.count() and out.where("problem is not null").count() == 0
    assert sorted(str(r[0]) for r in out.select("page_id").collect()) == sorted(str(r[0]) for r in pages.select("page_id").collect())


def test_archives_of_lost_attempts_are_not_read(spark):
    pages = spark.createDataFrame([(i, "u", f"text {i}".encode()) for i in range(20)], "page_id long, url string, html binary")
    folder = scratch_path(spark, "test-archives").removeprefix("file:")
    marked = warc.mark_revisits(pages, "page_id", "html")
    assert warc.write_archives(marked, folder, "page_id", "url", "html") == 20
    # Another attempt of a task had its rows in another order and wrote part of them before it was lost.
    for archive in list(Path(folder).glob("*.warc.zst")):
        archive.with_name("part-000000-000000-lost.warc.zst").write_bytes(archive.read_bytes())
    assert sorted(int(r.record_id) for r in warc.read_archives(spark, folder).collect()) == list(range(20))
