"""Test lossless WARC round trips. The pages, embedded records and corruption are all synthetic."""

import gzip
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from storepulse.llm import queries
from storepulse.llm.warc_format import format_record
from storepulse.llm.warc_reader import (
    find_candidates,
    find_reachable_offsets,
    read_archives,
)
from storepulse.llm.warc_writer import write_archives
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, frame, sort_rows, collect_sorted_rows

EMBEDDED_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": "666"}, b"forged", False
).decode()
HTML = [
    *EDGE_CASE_TEXTS,
    EMBEDDED_RECORD * 40,
    f"\r\n\r\n{EMBEDDED_RECORD}"[:-4],
    *["é" * 50, "x" * 99, generate_text(1)] * 3,
]
URLS = [None, "", "http://example.com/a b\r\nPage-ID: 7", "http://example.com/é?q=1"]
ROWS = [(50 - i, URLS[i % 4], html) for i, html in enumerate(HTML)]


def collect_payloads(records_df):
    return [bytes(row.payload) for row in sorted(records_df.collect())]


def test_edge_case_pages_and_revisits_match_sql(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=ROWS)
    result_df = queries.archived_pages(spark, data_dir)
    assert assert_matches_sql(result_df, queries.ARCHIVED_PAGES_SQL, data_dir) == len(
        ROWS
    )
    assert result_df.filter("record_type = 'revisit'").count() == 4


def test_handles_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [(page_id, "u", generate_text(2)) for page_id in (None, 1, 1, 2, 2)]
    result_df = queries.archived_pages(spark, write_corpus(tmp_path, pages=rows))
    assert collect_sorted_rows(result_df, "page_id", "refers_to") == [
        (None, 1),
        *[(1, None)] * 2,
        *[(2, 1)] * 2,
    ]


@pytest.mark.parametrize("compressed", [False, True])
def test_records_round_trip_with_small_block_size(spark, tmp_path, compressed):
    archive_dir = f"{tmp_path}/odd name%20"
    pages_df = with_conflicting_columns(frame(spark, PAGES_SCHEMA, ROWS)).repartition(2)
    manifest_df = write_archives(
        pages_df, archive_dir, compressed=compressed, least_revisit_bytes=10**9
    )
    assert sum(row.records for row in manifest_df.collect()) == len(ROWS)
    for path in Path(archive_dir).iterdir():
        content = (
            gzip.decompress(path.read_bytes()) if compressed else path.read_bytes()
        )
        assert content.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
        )

    records_df = read_archives(spark, archive_dir, block_bytes=1_009)
    payloads_df = records_df.select(
        F.col("headers")["page-id"].cast("int").alias("id"), "payload"
    )
    assert collect_sorted_rows(payloads_df) == sort_rows(
        (n, (html or "").encode()) for n, _, html in ROWS
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_nested_archive_is_read_as_payload(spark, tmp_path, suffix):
    def encode_record(block):
        record = format_record({"WARC-Type": "resource"}, block, False)
        return zlib.compress(record, 0, wbits=31) if suffix == "warc.gz" else record

    nested_archive = b"".join(encode_record(b"inner %d" % i) for i in range(20))
    blocks = [
        b"first",
        nested_archive,
        nested_archive[:-4],
        b"WARC/1.0\r\nContent-Length: 9999999\r\n\r\n",
        b"last",
    ]
    path = tmp_path / f"nested.{suffix}"
    path.write_bytes(b"".join(map(encode_record, blocks)))

    byte_ranges = [(f"file:{path}", 0, path.stat().st_size)]
    candidates_df = find_candidates(
        frame(spark, "path string, offset bigint, end bigint", byte_ranges)
    )
    assert candidates_df.count() > 40
    assert (
        collect_payloads(read_archives(spark, str(tmp_path), block_bytes=97)) == blocks
    )


@pytest.mark.parametrize("steps", [1, 8])
def test_pointer_jumping_finds_exactly_the_reachable_offsets(spark, steps):
    chain = [("a", 10 * step, 10 * step + 10) for step in range(steps)]
    unreachable = [("a", 3, 5), ("a", 5, 10), ("a", 11, 13), ("b", 10, 20)]
    pointers_df = frame(
        spark, "path string, offset bigint, jump bigint", chain + unreachable
    )
    reachable_df = find_reachable_offsets(
        frame(spark, "path string", ["a", "b"]), pointers_df, steps
    )
    assert collect_sorted_rows(reachable_df) == [
        *(("a", 10 * step) for step in range(steps + 1)),
        ("b", 0),
    ]


def test_parses_headers_from_third_party_writers(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: one\r\n\ttwo\r\nCONTENT-LENGTH:  2\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(header + b"hi\r\n\r\n")
    (tmp_path / "empty.warc").touch()
    (record,) = read_archives(spark, str(tmp_path)).collect()
    assert record.headers == {
        "warc-type": "warcinfo",
        "note": "one two",
        "content-length": "2",
    }
    assert (record.http_headers, record.payload) == (None, b"hi")


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    records = [format_record({}, block, True) for block in (b"whole", b"cut short")]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(records)[:-5])
    assert collect_payloads(read_archives(spark, str(tmp_path), strict=False)) == [
        b"whole"
    ]
    with pytest.raises(
        PythonException, match=f"no whole record at byte {len(records[0])}"
    ):
        read_archives(spark, str(tmp_path)).collect()
