import hashlib

import pytest

from churnwise.llm import warc


def test_url_keys_sort_sites_together():
    assert warc.url_key("https://user@M.Example.com:80/a b?q#top") == "com,example,m)/a%20b?q"
    assert warc.url_key(None) == warc.url_key("") == ""
    assert warc.url_key("example.com") == "com,example)/"


def test_records_round_trip():
    for payload in (b"", b"\r\n\r\n" * 3, "é\x00".encode() * 999):
        found = warc.parse(warc.record(-4, "http://a/\r\nX: y", payload, None, "1970-01-01T00:00:00Z"))
        assert found["payload"] == payload and found["page_id"] == -4 and found["record_type"] == "response"
    found = warc.parse(warc.record(None, None, b"abc", 9, "1970-01-01T00:00:00Z"))
    assert (found["page_id"], found["refers_to"], found["payload_bytes"], found["payload"]) == (None, 9, 3, None)


@pytest.fixture(scope="module")
def pages(spark):
    # Invented pages: one payload on many pages, small equal ones, odd addresses and repeated rows.
    rows = [(i, f"http://h{i % 5}.example.com/{i // 2}", ("same " * 40) if i % 3 == 0 else "tiny" if i % 7 == 0 else f"<p>{i}</p>" * 30, 1)
            for i in range(400)]
    rows += [(500, None, None, 1), (501, "http://x y/\n", "", 1), (502, "http://h/é", "é" * 70, 1), (502, "http://h/é", "é" * 70, 1)]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int")


def test_every_page_comes_back_through_the_index(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    rows, frame = pages
    folder = f"file://{tmp_path}/archive"
    index = warc.write_index(warc.write_archives(warc.with_originals(frame), folder), folder)
    found = warc.read_captures(warc.find_captures(frame, index, folder), folder, with_payload=True).collect()
    assert len(found) == len(rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for r in found:
        shared = [k for k, v in html.items() if v == html[r.page_id] and len(v) >= 100]
        first = min(shared, default=r.page_id)
        assert r.refers_to == (first if first != r.page_id else None)
        assert r.record_type == ("revisit" if r.refers_to is not None else "response")
        assert r.payload_bytes == len(html[r.page_id]) and r.payload_digest == hashlib.sha256(html[r.page_id]).hexdigest()
        assert r.payload is None if r.refers_to is not None else bytes(r.payload) == html[r.page_id]
    one = warc.find_captures(frame.where("page_id = 9"), index, folder)
    assert [r.page_id for r in warc.read_captures(one, folder).collect()] == [9]


def test_empty_table(spark, pages, tmp_path):
    empty, folder = pages[1].limit(0), f"file://{tmp_path}/empty"
    index = warc.write_index(warc.write_archives(warc.with_originals(empty), folder), folder)
    assert warc.read_captures(warc.find_captures(empty, index, folder), folder).count() == 0
