"""Web archives: round trips through ranges of any size.  All pages here are made up for the tests."""

import gzip
import hashlib
import os
import random

import pytest

from eventide.llm.web_archives import pack_record, read_archives, write_archives


def stored(data):
    """gzip without compression, so that what is inside stays visible."""
    return gzip.compress(data, 0)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("aé<日 \n", k=n))
    long, short = text(900), text(300)
    return [(1, "http://a.org/é \r\nx", long), (2, "http://a.org/2", long), (3, None, long), (4, "", short), (5, "u", short),
            (6, "u", None), (7, "u", ""), (8, "u", "x" * 999), (9, "u", "x" * 999), (10, "u", "x" * 1000), (11, "u", "x" * 1000),
            (12, "u", "".join(map(chr, rng.choices(range(32, 9000), k=400_000)))), (13, "u", "y" * 17_000_000),
            *((i, f"http://b.org/{i}", text(rng.randint(0, 3000))) for i in range(20, 60))]


@pytest.mark.parametrize("range_bytes", [20_000, 100_000, 64_000_000])
def test_archives_round_trip(spark, pages, tmp_path, range_bytes):
    folder = str(tmp_path / "pages")
    write_archives(spark.createDataFrame([(*p, "other") for p in pages], "page_id long, url string, html string, payload string"), folder)
    rows = read_archives(spark, folder, range_bytes).collect()
    got = {int(r.record_id.removeprefix("urn:page:")): r for r in rows}
    assert len(rows) == len(got) == len(pages)
    for page_id, url, html in pages:
        raw, row = (html or "").encode(), got[page_id]
        last = max(i for i, _, other in pages if other == html)
        copy = len(raw) >= 1000 and last != page_id
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:page:{last}") if copy else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert row.payload == (None if copy else raw)
    assert got[1].url == "http://a.org/%C3%A9%20%0D%0Ax" and got[3].url is None
    for name in os.listdir(folder):  # any gzip reader can read the files
        if name.startswith("part-"):
            with gzip.open(os.path.join(folder, name)) as file:
                assert file.read(5) in (b"WARC/", b"")


@pytest.mark.parametrize("range_bytes", [64, 333, 5000, 10**6])
def test_an_archive_inside_an_archive_is_one_record(spark, tmp_path, range_bytes):
    member = lambda i, payload: pack_record(i, f"http://a.org/{i}", payload, hashlib.sha1(payload).hexdigest(), None, "2026-01-01T00:00:00Z")
    inner = b"".join(member(i, b"inner %d" % i) for i in range(100, 112))
    outer = [member(1, b"first"), stored(gzip.decompress(member(2, inner))), member(3, b"last" * 99), stored(b"no archive"), member(4, b"")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(outer) + member(5, b"cut off")[:-20])
    got = {r.record_id: r.payload for r in read_archives(spark, str(tmp_path), range_bytes).collect()}
    assert got == {"urn:page:1": b"first", "urn:page:2": inner, "urn:page:3": b"last" * 99, "urn:page:4": b""}


def test_no_pages_give_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
