import base64
import gzip
import hashlib

import pyarrow.parquet as pq
import pytest

from slowfleet.llm.queries import archived_pages
from slowfleet.llm.warc import (
    MAX_GAP_BYTES,
    MAX_READ_BYTES,
    coalesce_ranges,
    read_index,
    read_pages,
    write_archives,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Mimics a record boundary: the end of one WARC record followed by the header of another.
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
PAGES = [
    *[
        (1, "http://a.example/", "<p>é</p>"),
        (9, "http://b.example/ü x", "<p>é</p>"),
        (None, None, "<p>é</p>"),
    ],
    *[
        (2, "http://c.example/", None),
        (3, "", ""),
        (4, "http://d.example/" + FORGED_WARC_HEADER, FORGED_WARC_HEADER),
    ],
    *[
        (5, "http://e.example/", "twice"),
        (5, "http://e.example/", "twice"),
        (0, "http://f.example/", "twice"),
    ],
    (6, "http://g.example/", generate_text(1, 200_000)),
]


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archives(
        with_conflicting_columns(documents(spark, PAGES, PAGES_SCHEMA)),
        str(archive_dir),
        file_bytes=1000,
    )
    return archive_dir


def test_round_trip_of_edge_case_pages(spark, archive):
    response_id_by_revisit = {1: 9, None: 9, 2: 3, 0: 5}
    expected = [
        (
            page_id,
            "revisit" if page_id in response_id_by_revisit else "response",
            response_id_by_revisit.get(page_id),
            text.encode(),
            digest(text),
        )
        for page_id, text in ((page_id, html or "") for page_id, _, html in PAGES)
    ]
    pages_df = read_pages(read_index(spark, str(archive)), str(archive))
    assert collect_sorted_rows(
        pages_df, "page_id", "record_type", "refers_to", "payload", "payload_digest"
    ) == sort_rows(expected)


def test_selected_revisit_resolves_to_response_payload(spark, archive):
    filtered_index_df = read_index(spark, str(archive)).filter(
        "url = 'http://a.example/'"
    )
    assert collect_sorted_rows(
        read_pages(filtered_index_df, str(archive)), "url", "payload"
    ) == [("http://a.example/", "<p>é</p>".encode())]


def test_index_offsets_locate_records_in_standard_gzip_files(spark, archive):
    for entry in read_index(spark, str(archive)).collect():
        content = (archive / entry.file_name).read_bytes()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        header, _, block = gzip.decompress(
            content[entry.offset : entry.offset + entry.length]
        ).partition(b"\r\n\r\n")
        assert f"WARC-Payload-Digest: sha1:{entry.payload_digest}".encode() in header
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert header.count(b"\r\nWARC-Type: ") == 1


def test_coalesces_nearby_byte_ranges():
    distant_offset = 30 + MAX_GAP_BYTES + 1
    ranges = [
        (0, 10),
        (20, 30),
        (distant_offset, distant_offset + 5),
        (distant_offset + 5, distant_offset + MAX_READ_BYTES + 1),
    ]
    assert list(coalesce_ranges(ranges)) == [ranges[:2], ranges[2:3], ranges[3:]]


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    write_archives(
        documents(spark, PAGES[:2], PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=10
    )
    index_df = read_index(spark, str(tmp_path))
    assert (
        collect_sorted_rows(read_pages(index_df, str(tmp_path)), "record_type")
        == [("response",)] * 2
    )
    for path in tmp_path.glob("*.warc.gz"):
        path.write_bytes(path.read_bytes()[:-20] + bytes(20))
    with pytest.raises(Exception, match="decompressing"):
        read_pages(index_df, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    write_archives(documents(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_pages(read_index(spark, str(tmp_path)), str(tmp_path)).collect() == []


def test_query_returns_metadata_for_every_page(spark, data_dir):
    pages = (
        pq.read_table(data_dir / "sf0.01" / "pages.parquet")
        .sort_by("page_id")
        .to_pydict()
    )
    max_id_by_html = dict(zip(pages["html"], pages["page_id"]))
    expected = [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if max_id_by_html[html] == page_id
                else ("revisit", max_id_by_html[html])
            ),
        )
        for page_id, html in zip(pages["page_id"], pages["html"])
    ]
    assert (
        collect_sorted_rows(archived_pages(spark, str(data_dir / "sf0.01"))) == expected
    )
