"""Archived pages read back, whole and in part."""

import hashlib
import re

import pytest

from billfold.llm import warc
from billfold.operators import skew
from billfold.session import run_dir
from billfold.sinks.fs import TargetExistsError

LONG = "<p>é 🙂\r\n\r\nWARC/1.1\r\n</p>" * 60  # holds what ends a record
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (3, None, LONG), (4, "http://a.example/4", "short"),
    (5, "http://a.example/5", "short"), (6, "http://a.example/a b\r\nX: y", None), (7, "http://a.example/7", ""),
    (8, "http://a.example/8", "y" * 3_000_000), (9, "", "z" * 1000), (10, "http://a.example/10", "z" * 1000),
    (11, "http://a.example/11", "w" * 999), (12, "http://a.example/12", "w" * 999), (None, "http://a.example/none", LONG),
    (3, None, LONG),
]


@pytest.fixture(scope="module", params=[(200_000, 10_000), (0, 10_000), (0, 1)])
def folder(spark, request):
    """Archives written with copied pages joined in each way: sent to all, or shuffled with some or most sent."""
    folder = run_dir(spark, "archives")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "COPIED_SENT", request.param[0])
        patch.setattr(skew, "HOT_KEYS", request.param[1])
        write(spark, folder)
    return folder


def write(spark, folder):
    pages = spark.createDataFrame([(*p, "extra", 1) for p in PAGES], "page_id long, url string, html string, digest string, archive int")
    warc.write_archives(pages, folder)


def expected(page: tuple) -> tuple:
    key, url, html = page[0], page[1], (page[2] or "").encode()
    same = [p[0] for p in PAGES if p[0] is not None and (p[2] or "").encode() == html]
    refers = max(same) if key is not None and len(html) >= 1000 and key < max(same) else None
    url = url and url.replace("\r", "%0D").replace("\n", "%0A")
    return (key, url, "response" if refers is None else "revisit", hashlib.sha1(html).hexdigest(), refers, len(html),
            html if refers is None else None)


def test_pages_come_back_whole(spark, folder):
    rows = [tuple(r) for r in warc.read_records(warc.read_index(spark, folder)).collect()]
    rows = [(*r[:-1], None if r[-1] is None else bytes(r[-1])) for r in rows]
    assert sorted(map(repr, rows)) == sorted(repr(expected(p)) for p in PAGES)


def test_a_selection_reads_only_its_records(spark, folder):
    index = warc.read_index(spark, folder)
    found = warc.read_records(index.where("id in (2, 8, 12)")).collect()
    assert {(r.id, r.type) for r in found} == {(2, "revisit"), (8, "response"), (12, "response")}
    assert warc.read_records(index.where("id = 99")).count() == 0


def test_index_places_are_where_records_start(spark, folder):
    for row in warc.read_index(spark, folder).collect():
        with open(row.file.removeprefix("file:"), "rb") as f:
            f.seek(row.offset)
            record = f.read(row.length)
        assert re.match(rb"WARC/1\.1\r\nWARC-Type: (response|revisit)\r\nWARC-Record-ID: <urn:page:%b>\r\n"
                        % (b"" if row.id is None else str(row.id).encode()), record)
        assert record.endswith(b"\r\n\r\n")


@pytest.mark.parametrize(("gap", "most"), [(0, 1), (100, 5000), (1 << 20, 1 << 30)])
def test_ranges_hold_every_record_once(monkeypatch, gap, most):
    import pandas as pd

    monkeypatch.setattr(warc, "GAP_BYTES", gap)
    monkeypatch.setattr(warc, "RANGE_BYTES", most)
    places = pd.DataFrame({"offset": [0, 10, 3000, 3010, 9000], "length": [10, 90, 10, 4000, 1]})
    ranges = list(warc._ranges(places))
    assert pd.concat(ranges).equals(places)
    for part in ranges:
        size = part["offset"].iloc[-1] + part["length"].iloc[-1] - part["offset"].iloc[0]
        assert len(part) == 1 or size <= most


def test_existing_folders_are_refused_and_no_pages_make_no_records(spark, folder):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    with pytest.raises(TargetExistsError):
        warc.write_archives(none, folder)
    other = run_dir(spark, "archives")
    warc.write_archives(none, other)
    assert warc.read_records(warc.read_index(spark, other)).count() == 0
