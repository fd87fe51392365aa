import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from ledgerscope.llm.warc import WarcArchive, coalesce_ranges
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df

SCHEMA = "page_id long, url string, html string"
# Synthetic pages: one payload mimics the start of a WARC record, and one URL embeds a WARC header.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://example.com/a", WARC_LIKE_PAYLOAD),
    (2, "http://example.com/b\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (3, None, None),
    (4, "http://example.com/ü", ""),
    (5, "http://example.com/c", "<p>twice</p>"),
    (5, "http://example.com/c", "<p>twice</p>"),
    (None, "http://example.com/d", "<p>twice</p>"),
    (0, "http://example.com/e", "<p>long</p>" * 300_000),
]


@pytest.fixture
def archive(spark, tmp_path):
    return WarcArchive(spark, str(tmp_path / "an archive"))


@pytest.mark.parametrize(
    ("least", "refers_to"),
    [(0, [2, None, 4, None, None, 5, 5, None]), (13, [2, *[None] * 7])],
)
def test_edge_case_pages_round_trip(spark, archive, least, refers_to):
    archive.write(make_documents_df(spark, PAGES, SCHEMA), min_revisit_bytes=least)
    expected = []
    for (page_id, _, html), original_id in zip(PAGES, refers_to, strict=True):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (page_id, digest, record_type, len(payload), original_id, stored_payload)
        )
    assert_same_rows(archive.read().drop("url").collect(), expected)
    assert_same_rows(
        archive.index().select("page_id", "url").collect(), [p[:2] for p in PAGES]
    )


def test_files_are_valid_warc_and_revisits_reference_responses(
    spark, archive, tmp_path
):
    archive.write(make_documents_df(spark, PAGES, SCHEMA))
    records = []
    for path in tmp_path.rglob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\n")
            records.append(dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(records[-1]["Content-Length"]) :].removeprefix(
                b"\r\n\r\n"
            )
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(records_by_id) == len(records) and len(revisits) == 4
    for revisit in revisits:
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_read_parses_only_selected_records_and_detects_corruption(
    spark, archive, tmp_path
):
    archive.write(
        make_documents_df(spark, [(n, f"u{n}", f"page {n}") for n in range(50)], SCHEMA)
    )
    entry_to_corrupt = archive.index().filter("page_id = 7").first()
    with next(tmp_path.rglob(entry_to_corrupt.file)).open("r+b") as file:
        file.seek(entry_to_corrupt.offset + 20)
        file.write(b"corrupted on purpose")
    even_pages_df = archive.read(archive.index().filter("page_id % 2 = 0")).select(
        "url", "payload"
    )
    assert_same_rows(
        even_pages_df.collect(),
        [(f"u{n}", f"page {n}".encode()) for n in range(0, 50, 2)],
    )
    with pytest.raises(PythonException, match="damaged"):
        archive.read().collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = coalesce_ranges(entries, max_gap=5, max_read=40)
    assert [[e["offset"] for e in group] for group in groups] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def test_empty_input_writes_empty_archive(spark, archive):
    archive.write(make_documents_df(spark, [], SCHEMA))
    assert archive.read().collect() == []
