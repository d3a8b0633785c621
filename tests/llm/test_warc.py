import base64
import glob
import gzip
import hashlib
import os

from cinerank.llm.warc import (archived_pages, frame_chunks, join_segments, read_archives, split_records, undo_chunks,
                               write_archives)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_pages(spark, rows):
    """Pages made up for the test, with columns whose names could clash."""
    return spark.createDataFrame([(i, u, h, "x", 1, None) for i, u, h in rows],
                                 "page_id long, url string, html string, value string, first int, sha binary")


def test_pages_come_back_whole(spark, tmp_path, rng):
    texts = ["", None, "é" * 500, "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "\r\n\r\n\n\n", "a\rb\nc\r\n", "0\r\n\r\n", "\0 \0",
             "long page " * 40_000] + ["".join(rng.choices("<p>\r\né", k=rng.randrange(900))) for _ in range(80)]
    pages = [(i, f"http://a/{i}\r\nX: y", t) for i, t in enumerate(texts)]
    pages += [(200 + i, None, t) for i, t in enumerate(texts[:12])] + [(300, "u", "x" * 400), (300, "u", "x" * 400)]
    path = str(tmp_path / "archives")
    write_archives(make_pages(spark, pages).repartition(3), path, segment_bytes=256, chunk_bytes=100)
    records = read_archives(spark, path)
    payloads = {}
    for page, _, text in pages:
        payloads[page] = (text or "").encode()
    smallest = {}
    for page in sorted(payloads):
        smallest.setdefault(payloads[page], page)
    expected = []
    for page, _, _ in pages:
        p = payloads[page]
        first = smallest[p]
        expected.append((page, len(p), digest(p), "response" if page == first else "revisit",
                         None if page == first else first, None))
    assert sorted(map(tuple, archived_pages(records).collect()), key=str) == sorted(expected, key=str)
    kept = {(r["record_id"].split(":")[2], bytes(r["payload"])) for r in records.filter("payload is not null").collect()}
    assert kept == {(str(page), payload) for payload, page in smallest.items()}


def test_archives_are_valid_files(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(make_pages(spark, [(1, "u", "abc"), (2, "u", "abc")]).coalesce(1), path)
    [file] = glob.glob(os.path.join(path, "*.gz"))
    with gzip.open(file) as archive:
        data = archive.read()
    records = list(split_records(data[i:i + 7] for i in range(0, len(data), 7)))
    assert [r.fields["warc-type"] for r in records] == ["response", "revisit"]
    assert data.endswith(b"\r\n\r\n") and data.count(b"WARC/1.1\r\n") == 2
    assert records[1].fields["warc-refers-to"] == records[0].fields["warc-record-id"]


def test_damaged_records_are_named(spark, tmp_path):
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <{}>\r\nContent-Length: {}\r\n{}\r\n"
    archive = (head.format("warcinfo", "i", 3, "") + "a:b\r\n\r\n" + "junk between records\r\n"
               + head.format("response", "no-framing", 6, "") + "H\r\n\r\nx\r\n\r\n"
               + head.format("response", "half", 4, "WARC-Segment-Number: 1\r\n") + "H\r\n\r\r\n\r\n"
               + head.format("response", "bad-length", "x", "") + "\r\n\r\n"
               + head.format("response", "cut", 50, "") + "H\r\n\r\nrest")
    with gzip.open(tmp_path / "one.warc.gz", "wb") as file:
        file.write(archive.encode())
    found = {r["record_id"]: (bytes(r["payload"]), r["problem"]) for r in read_archives(spark, str(tmp_path)).collect()}
    assert found == {"<no-framing>": (b"x", None), "<half>": (b"", "segments missing"), "<cut>": (b"rest\n", "cut off")}


def test_framing_and_segments():
    for size in (1, 3, 100):
        assert undo_chunks(frame_chunks(b"some payload", size)) == (b"some payload", None)
    assert undo_chunks(b"3;name=x\r\nabc\r\n0\r\nTrailer: y\r\n\r\n") == (b"abc", None)
    assert undo_chunks(b"3\r\nabc\r\nzz") == (b"abc", "broken chunk")
    part = lambda number, block, total=None: {"record_id": "a", "record_type": "response" if number == 1 else "continuation",
                                              "url": "u", "payload_digest": None, "segment": number, "payload": block,
                                              "total_bytes": total}
    parts = [part(1, b"H\r\n\r\nab"), part(2, b"cd"), part(3, b"e", 12)]
    assert [(r["payload"], r["problem"]) for r in join_segments(iter(parts))] == [(b"abcde", "segments missing")]
    parts[2]["total_bytes"] = 10
    assert [(r["payload"], r["problem"]) for r in join_segments(iter(parts))] == [(b"abcde", None)]
    assert [r["problem"] for r in join_segments(iter(parts[:2]))] == ["segments missing"]


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(make_pages(spark, [(1, "u", "abc")]).limit(0), path)
    assert read_archives(spark, path).count() == 0
