"""WARC archives: round trip, and salvage of archives deliberately damaged by the test."""

from __future__ import annotations

import gzip
import hashlib
import time

from roadlens.llm import warc

DATE = "2025-01-01T00:00:00Z"


def records(n: int) -> list[bytes]:
    return [warc.warc_record(f"urn:page:{i}", f"http://a/{i}", f"page {i} ".encode() * 50, DATE) for i in range(n)]


def ids(data: bytes) -> list[str]:
    return [r["record_id"][9:] for r in warc.salvage(data) if not r["damaged"]]


def test_damaged_members_are_passed_over():
    members = [gzip.compress(r) for r in records(5)]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 0xFF
    data = members[0] + bytes(broken) + members[2] + b"noise" + members[3] + members[4][:-9]
    assert ids(data) == ["0", "2", "3", "4"]  # the last member lacks its end, but not a byte of its record
    gaps = [(r["start"], r["end"]) for r in warc.salvage(data) if r["damaged"]]
    second = len(members[0]) + len(broken)
    third = second + len(members[2])
    assert gaps == [(len(members[0]), second), (third, third + 5)]
    half = members[4][:len(members[4]) // 2]
    assert [(r["start"], r["end"], r["damaged"]) for r in warc.salvage(half)] == [(0, len(half), True)]


def test_damage_inside_a_member_costs_only_the_records_it_hits():
    parts = records(40)
    wrong = parts[:3] + [parts[3].replace(b"page 3", b"page X", 1)] + parts[4:]
    data = gzip.compress(b"".join(wrong)) + gzip.compress(parts[0])
    assert ids(data) == [str(i) for i in range(40) if i != 3] + ["0"]
    before = len(b"".join(parts[:3]))
    assert [(r["member_start"], r["member_end"]) for r in warc.salvage(data) if r["damaged"]] == [(before, before + len(parts[3]))]

    for level in (0, 9):  # stored records can be seen in the archive's own bytes, and must not come twice
        whole = gzip.compress(b"".join(parts), level)
        cut = ids(whole[:len(whole) // 2])
        assert len(cut) > 10 and cut == [str(i) for i in range(len(cut))]
        corrupt = bytearray(whole)
        corrupt[-8] ^= 0xFF  # the checksum
        assert ids(bytes(corrupt) + gzip.compress(parts[0])) == [str(i) for i in range(40)] + ["0"]
        corrupt = whole[:len(whole) // 2] + b"\xff" * 40 + whole[len(whole) // 2 + 40:]
        found = ids(corrupt + gzip.compress(parts[0]))
        assert len(found) > 10 and found[-1] == "0" and len(set(found[:-1])) == len(found) - 1


def test_plain_records_with_wrong_length_or_content():
    parts = records(4)
    data = parts[0] + parts[1].replace(b"Content-Length: 4", b"Content-Length: 9") + parts[2].replace(b"page 2", b"page X", 1) + parts[3]
    assert ids(data) == ["0", "3"]
    assert ids(b"") == [] and ids(b"nothing here") == []


def test_pages_round_trip(spark, scratch_dir):
    big = "ä" * 700
    rows = [(1, "http://a", big), (2, "http://b", big), (3, None, None), (4, "http://c\r\nX: y", "small"), (5, "d", "small"),
            (None, "e", big), (6, "f", "z" * 300_000), (2, "http://b", big)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    got = warc.read_warc(spark, f"{scratch_dir}/warc").collect()
    assert not any(r.damaged for r in got) and len(got) == len(rows)
    said = sorted((r.record_id[9:], r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in got)
    of = lambda text: (len(text.encode()), hashlib.sha1(text.encode()).hexdigest())
    assert said == sorted([("1", "revisit", "urn:page:2", *of(big)), ("2", "response", None, *of(big)), ("2", "response", None, *of(big)),
                           ("3", "response", None, *of("")), ("4", "response", None, *of("small")), ("5", "response", None, *of("small")),
                           ("", "response", None, *of(big)), ("6", "response", None, *of("z" * 300_000))], key=lambda r: r[:1])


def test_no_pages(spark, scratch_dir):
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert warc.read_warc(spark, f"{scratch_dir}/none").count() == 0


def test_reading_time_grows_with_the_file():
    record = gzip.compress(warc.warc_record("urn:page:1", "http://a.example/", b"x" * 500, "2025-01-01T00:00:00Z"), mtime=0)

    def seconds(copies: int) -> float:
        data, start = record * copies, time.process_time()
        assert sum(not row["damaged"] for row in warc.salvage(data)) == copies
        return time.process_time() - start

    seconds(100)
    # eight times the records; copying the rest of the file for each would take about 64 times as long
    assert seconds(40_000) < 20 * seconds(5_000)
