import base64
import hashlib
import io
import random
from collections import Counter

import pytest
import zstandard

from stockyard.llm import jobs, warc
from stockyard.llm.seekable_zstd import FrameReader, FrameWriter
from stockyard.session import create_local_df
from tests.support import index_by, load_rows, collect_rows

# Synthetic pages. One embeds a fake WARC record in its HTML, and another injects a header through its URL.
PAGES = [
    (1, "http://a.test/1", "<p>same é</p>"),
    (9, "http://a.test/9", "<p>same é</p>"),
    (10, "http://a.test/10", "<p>same é</p>"),
    (None, "http://a.test/none", "<p>same é</p>"),
    (2, None, None),
    (3, "http://a.test/\r\nWARC-Type: revisit", ""),
    (4, "http://a.test/4", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://a.test/5", "long " * 300_000),
    (6, "http://a.test/6", "twice"),
    (6, "http://a.test/6", "twice"),
]


def write(spark, output_dir, pages, **options):
    df = create_local_df(
        spark, pages, "page_id long, url string, html string"
    ).coalesce(1)
    warc.write_archive(
        df.selectExpr("*", "1 AS digest", "2 AS payload"),
        str(output_dir),
        jobs.CAPTURED_AT,
        **options,
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archive")
    write(spark, output_dir, PAGES, frame_bytes=600, bundle_bytes=800)
    return output_dir


def test_records_match_source_pages(spark, data_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in load_rows(data_dir, "pages")
    }
    digests = {
        page_id: base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for page_id, payload in payloads.items()
    }
    actual = index_by(
        jobs.web_archive_records(spark, data_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == {
        page_id: (len(payload), digests[page_id])
        for page_id, payload in payloads.items()
    }


def test_edge_case_pages_round_trip_and_orphan_files_are_ignored(spark, archive):
    (archive / "bundles" / "of-a-lost-executor").write_bytes(b"cut off")
    pages = [
        tuple(row.values())
        for row in collect_rows(warc.read_pages(spark, str(archive)))
    ]
    urls = {2: "about:blank", 3: "http://a.test/%0D%0AWARC-Type:%20revisit"}
    expected = [
        (page_id, urls.get(page_id, url), html or "") for page_id, url, html in PAGES
    ]
    assert sorted(pages, key=str) == sorted(expected, key=str)


def test_revisits_refer_to_largest_page_id_with_same_payload(spark, archive):
    records = collect_rows(
        warc.read_records(spark, str(archive)).filter("record_type = 'revisit'")
    )
    actual = index_by(records, "page_id", "refers_to", "payload_bytes", "payload")
    assert actual == {
        1: (10, 14, None),
        9: (10, 14, None),
        None: (10, 14, None),
        2: (3, 0, None),
        6: (6, 5, None),
    }


def test_revisits_match_brute_force_and_record_ids_are_unique(spark, tmp_path):
    rng = random.Random(0)
    pages = [
        (rng.randrange(60), "http://a.test/", "x" * rng.randrange(12))
        for _ in range(200)
    ]
    records = collect_rows(
        warc.read_records(spark, write(spark, tmp_path, pages, min_revisit_bytes=3))
    )
    expected = []
    for index, (page_id, _, html) in enumerate(pages):
        canonical_id, canonical_index = max(
            (other_id, i) for i, (other_id, _, text) in enumerate(pages) if text == html
        )
        expected.append(
            (
                page_id,
                len(html),
                canonical_id if len(html) >= 3 and index != canonical_index else None,
            )
        )
    assert Counter(
        (row["page_id"], row["payload_bytes"], row["refers_to"]) for row in records
    ) == Counter(expected)
    assert len({row["record_id"] for row in records}) == len(pages) > len(set(pages))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records = warc.read_records(
        spark, write(spark, tmp_path, PAGES[:6], min_revisit_bytes=14)
    )
    assert index_by(records, "page_id", "refers_to") == {
        1: 10,
        9: 10,
        None: 10,
        10: None,
        2: None,
        3: None,
    }


def test_reads_record_by_id(spark, archive):
    index_entries = warc.read_index(spark, str(archive)).filter(
        "record_id LIKE 'urn:page:4:%'"
    )
    assert index_by(
        warc.read_records(spark, str(archive), index_entries), "page_id", "payload"
    ) == {4: PAGES[6][2].encode()}


def test_bundles_are_valid_zstandard_files(archive):
    bundles = [file.read_bytes() for file in archive.glob("bundles/*.warc.zst")]
    contents = [
        zstandard.ZstdDecompressor().stream_reader(b, read_across_frames=True).read()
        for b in bundles
    ]
    assert len(contents) > 1 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents
    )
    assert sum(content.count(b"\r\nWARC-Record-ID: ") for content in contents) == len(
        PAGES
    )


def test_frames_are_read_independently_and_corruption_is_detected():
    writer = FrameWriter(file := io.BytesIO())
    assert [writer.add(content) for content in (b"first", b"second", b"third")] == [
        0,
        1,
        2,
    ]
    writer.finish()
    reader = FrameReader(io.BytesIO(file.getvalue().replace(b"first", b"burst")))
    assert reader.read(2) == b"third"
    with pytest.raises(ValueError, match="checksum"):
        reader.read(0)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert collect_rows(warc.read_records(spark, write(spark, tmp_path, []))) == []
