"""Archives written and read back, whole and deliberately damaged for the test."""

import gzip

from sigclass import session
from sigclass.llm import warc


def ids(data: bytes) -> list:
    return [r and r.headers["warc-record-id"] for _, _, r in warc.salvage(data)]


def test_salvage_recovers_records_after_damage():
    records = [warc.record_bytes(f"urn:page:{i}", "http://a.example/", f"<p>{i} WARC/1.1\r\n".encode() * 9) for i in range(4)]
    names = [f"<urn:page:{i}>" for i in range(4)]
    for parts in ([gzip.compress(r) for r in records], records, [records[0], *map(gzip.compress, records[1:])]):
        whole = b"".join(parts)
        assert ids(whole) == names
        start = len(parts[0])
        middle = start + len(parts[1]) // 2
        flipped = whole[:middle] + bytes([whole[middle] ^ 255]) + whole[middle + 1 :]
        assert ids(flipped) == [names[0], None, *names[2:]]
        assert list(warc.salvage(flipped))[1][:2] == (start, len(parts[1]))
        assert ids(whole[:middle] + whole[start + len(parts[1]) :]) == [names[0], None, *names[2:]]
        assert ids(whole[:-9]) == [*names[:3], None]
        assert ids(b"junk" + whole) == [None, *names]
    assert ids(b"") == [] and ids(b"\x1f\x8b\x08") == [None]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    rows = [(i, f"http://a.example/{i}\n", "é" * (i % 7) * 300) for i in range(30)]
    rows += [(3, None, "x"), (3, None, "x"), (None, "", "x"), (None, None, "alone"), (40, "u", None)]
    pages = spark.createDataFrame([(*r, b"1") for r in rows], "page_id long, url string, html string, payload binary")
    folder = session.run_folder(spark, "archives")
    warc.write_archives(pages.repartition(3), folder)
    found = warc.read_archives(spark, folder).collect()
    assert len(found) == len(rows) and {r.status for r in found} == {"record"}
    by_id = {r.record_id: r for r in found if r.record_type == "response"}
    assert len(by_id) == len({h or "" for _, _, h in rows})
    payloads = []
    for r in found:
        origin = by_id[r.refers_to or r.record_id]
        payloads.append(bytes(origin.payload).decode())
        assert r.payload_digest == warc.digest(bytes(origin.payload)) and r.payload_bytes == len(origin.payload)
    assert sorted(payloads) == sorted(h or "" for _, _, h in rows)
    firsts = {bytes(r.payload).decode(): r.record_id.split(":")[2] for r in by_id.values()}
    assert firsts[""] == "0" and firsts["x"] == "3" and firsts["alone"] == ""
    empty = session.run_folder(spark, "archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0
