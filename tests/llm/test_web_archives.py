"""Web archives: exact round trips, and recovery around damage that the tests put in on purpose."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from threadscope.llm import jobs, web_archives

SCHEMA = "page_id bigint, url string, html string, payload string"
LONG = "<p>a story</p>" * 200


def page_table(spark, rows):
    return spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)


@pytest.mark.parametrize("compressed", [True, False])
def test_round_trip(spark, tmp_path, compressed):
    rows = [(1, "http://a/1", LONG), (2, "http://a/\r\n2", LONG), (7, None, LONG), (3, "", None), (4, "http://b", ""), (5, "u", "short"),
            (6, "u", "short"), (8, "http://c/é", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 50), (9, "x", "é🙂" * 300_000), (None, "n", LONG)]
    records = web_archives.plan_records(page_table(spark, rows))
    archives = web_archives.write_archives(records, f"{tmp_path}/archives", archive_bytes=5000, compressed=compressed)
    assert archives.agg(F.sum("n_records")).first()[0] == len(rows)
    found = web_archives.read_archives(archives).where("record_type != 'warcinfo' OR problem IS NOT NULL").collect()
    got = {r.record_id: r for r in found}
    assert len(found) == len(rows) and all(r.problem is None for r in found)
    for page_id, url, html in rows:
        row, html = got[str(page_id or "")], (html or "").encode()
        revisit = page_id in (1, 2)
        assert (row.record_type, row.refers_to) == (("revisit", "7") if revisit else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert row.payload is None if revisit else row.payload == html
    assert got["2"].url == "http://a/%0D%0A2" and got["7"].url is None
    listed = web_archives.archives_in(spark, f"{tmp_path}/archives")
    assert listed.count() == archives.count()


def records_of(n, draw):
    out = []
    for i in range(n):
        body = "".join(draw.choices("<p>abc \n", k=draw.randrange(2000)))
        row = {"record_id": str(i), "url": "u", "payload": body.encode(), "payload_bytes": len(body),
               "payload_digest": hashlib.sha1(body.encode()).hexdigest(), "refers_to": None}
        out.append(web_archives.page_record(row, "2020-01-01T00:00:00Z"))
    return out


def stretches(data):
    """What is read from an archive: stretches of bytes and the ids of recovered records."""
    found = list(web_archives.salvage(web_archives.Source(io.BytesIO(data), len(data))))
    assert [at for at, *_ in found] == [0, *[at + length for at, length, *_ in found]][:-1]  # gapless
    assert not found or found[-1][0] + found[-1][1] == len(data)
    return found, {fields["warc-record-id"].strip("<>").rpartition(":")[2] for *_, records in found for fields, _ in records}


@pytest.mark.parametrize("pack", [lambda r: r, gzip.compress])
@pytest.mark.parametrize("read_bytes", [100, 1 << 20])
def test_damage_costs_only_the_records_it_hits(pack, read_bytes, monkeypatch):
    monkeypatch.setattr(web_archives, "READ_BYTES", read_bytes)
    draw = random.Random(11)
    for trial in range(30):
        packed = [pack(r) for r in records_of(12, draw)]
        starts = [sum(map(len, packed[:i])) for i in range(13)]
        data, hit = bytearray(b"".join(packed)), set()
        for _ in range(draw.randrange(4)):
            record = draw.randrange(12)
            at = starts[record + 1] - draw.randrange(1, 9)  # in the checksum, or the end of the block
            if record not in hit:
                data[at] ^= 0x5A
                hit.add(record)
        cut = draw.randrange(starts[11] + 1, starts[12]) if trial % 2 else starts[12]
        hit |= {11} if cut < starts[12] else set()
        found, ids = stretches(bytes(data[:cut]))
        assert ids == {str(i) for i in range(12) if i not in hit}
        quarantined = [(at, at + length) for at, length, problem, _ in found if problem]
        assert all(any(a <= starts[i] < b for a, b in quarantined) for i in hit)


def test_foreign_bytes_are_logged():
    record = records_of(1, random.Random(1))[0]
    for data, gaps in ((b"", []), (b"junk", [(0, 4)]), (b"junk" + record, [(0, 4)]), (record + b"\x1f\x8b\x08 no member " + gzip.compress(record), [(len(record), 14)]),
                       (gzip.compress(b"no record") + record, [(0, len(gzip.compress(b"no record")))]), (gzip.compress(b""), [])):
        assert [(at, length) for at, length, problem, _ in stretches(data)[0] if problem] == gaps


def test_damaged_archive_among_sound_ones(spark, tmp_path):
    pages = page_table(spark, [(i, "u", f"page {i} " * 50) for i in range(200)]).repartition(2)
    archives = web_archives.write_archives(web_archives.plan_records(pages), str(tmp_path))
    path = archives.first().path
    size = os.path.getsize(path)
    with open(path, "r+b") as file:
        file.seek(size // 2)
        file.write(b"\0" * 20)  # made-up damage
    found = web_archives.read_archives(archives, payloads=False)
    bad = found.where("problem IS NOT NULL").collect()
    kept = found.where("record_type = 'response'").count()
    assert {r.path for r in bad} == {path} and sum(r.length for r in bad) < 2000
    assert 197 <= kept < 200


def test_job_and_empty_table(spark, tmp_path):
    page_table(spark, [(1, "a", LONG), (2, "b", LONG), (3, "c", None)]).write.parquet(f"{tmp_path}/some/pages.parquet")
    page_table(spark, []).write.parquet(f"{tmp_path}/none/pages.parquet")
    digest = hashlib.sha1(LONG.encode()).hexdigest()
    assert sorted(map(tuple, jobs.archived_pages(spark, f"{tmp_path}/some").collect())) == [
        (1, len(LONG), digest, "revisit", 2), (2, len(LONG), digest, "response", None), (3, 0, hashlib.sha1(b"").hexdigest(), "response", None)]
    assert jobs.archived_pages(spark, f"{tmp_path}/none").count() == 0
