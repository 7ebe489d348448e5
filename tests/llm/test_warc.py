"""WARC archives round-trip losslessly and conform to the format when parsed without the library."""

import base64
import hashlib
import struct

import pytest
import zstandard

from logtally.llm import jobs
from logtally.llm.warc import ArchiveSettings, read_archives, write_archives
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    stored,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, collect_dicts, make_df

# Synthetic pages; the last two attempt WARC record injection through the payload and the URL.
PAGES = [
    {
        "page_id": i - 2,
        "url": f"https://example.org/{i}" if i else None,
        "html": html,
    }
    for i, html in enumerate(
        [*EDGE_CASE_TEXTS, *["<p>same</p>"] * 30, random_text("long", 200_000)]
    )
] + [
    {
        "page_id": 2**40,
        "url": "",
        "html": "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
    },
    {
        "page_id": 2**41,
        "url": "http://example.org/é x\r\nWARC-Type: revisit",
        "html": "<p>é</p>",
    },
]


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


def expected_listing(rows):
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in rows}
    latest_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if latest_ids[payload] == page_id
                else ("revisit", latest_ids[payload])
            ),
        )
        for page_id, payload in payloads.items()
    ]


def test_round_trip_preserves_payloads(spark, tmp_path):
    archive_dir = str(tmp_path / "with space é")
    write_archives(
        pages(spark, PAGES), archive_dir, ArchiveSettings(min_revisit_bytes=1)
    )
    records = {
        row["page_id"]: row for row in collect_dicts(read_archives(spark, archive_dir))
    }
    assert len(records) == len(PAGES)
    for page in PAGES:
        record = records[page["page_id"]]
        response = (
            record if record["refers_to"] is None else records[record["refers_to"]]
        )
        assert response["payload"] == (page["html"] or "").encode()
    assert sum(row["record_type"] == "revisit" for row in records.values()) == 29
    assert (
        records[2**41]["url"]
        == "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    )
    assert records[-2]["url"] == "urn:page:pages:-2"


def test_each_record_is_one_zstd_frame_after_the_dictionary(
    spark, sample_dir, tmp_path
):
    rows = stored(sample_dir, "pages")
    settings = ArchiveSettings(archive_bytes=150_000)
    index = collect_dicts(
        write_archives(pages(spark, rows).coalesce(1), str(tmp_path), settings)
    )
    assert len({entry["archive"] for entry in index}) > 1
    assert {path.name for path in tmp_path.iterdir()} == {
        entry["archive"] for entry in index
    }

    html_by_id = {row["page_id"]: row["html"] for row in rows}
    size_without_dictionary = 0
    for entry in index:
        content = (tmp_path / entry["archive"]).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
        compressed = content[entry["offset"] :][: entry["length"]]
        frame_params = zstandard.get_frame_parameters(compressed)
        assert magic == 0x184D2A5D and frame_params.has_checksum
        assert frame_params.dict_id == dictionary.dict_id() != 0
        record = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(
            f"\r\n\r\n{html_by_id[entry['page_id']]}\r\n\r\n".encode()
        )
        size_without_dictionary += len(zstandard.compress(record, settings.level))
    assert sum(entry["length"] for entry in index) < 0.8 * size_without_dictionary


def test_reading_truncated_archive_raises(spark, tmp_path):
    write_archives(pages(spark, PAGES[:5]).coalesce(1), str(tmp_path))
    (archive_path,) = tmp_path.iterdir()
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(Exception, match="breaks off"):
        read_archives(spark, str(tmp_path)).collect()


def test_existing_archives_are_never_overwritten(spark, tmp_path):
    (tmp_path / "old.warc.zst").touch()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), str(tmp_path))


@pytest.mark.parametrize("rows", [PAGES, PAGES[:1], PAGES[:4]])
def test_job_on_edge_case_pages(spark, as_if_huge, tmp_path, rows):
    listing_df = jobs.archived_pages(spark, write_tables(tmp_path, pages=rows))
    assert_same_rows(listing_df, expected_listing(rows))


def test_job_on_sample_pages(spark, sample_dir):
    expected = expected_listing(stored(sample_dir, "pages"))
    assert_same_rows(jobs.archived_pages(spark, sample_dir), expected)
