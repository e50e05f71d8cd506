"""Write web pages to WARC archives with payload deduplication."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import utf8_bytes
from storepulse.llm.warc_format import resolve_filesystem, format_record
from storepulse.operators.lookup import lookup
from storepulse.operators.screening import screen
from storepulse.storage.files import HadoopFileSystem
from storepulse.storage.scratch import materialize

PAGE_ID_HEADER = "Page-ID"
# Standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    compressed: bool = True,
    least_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to ``output_dir``, which must have no files.

    Among pages sharing a payload of at least ``least_revisit_bytes``, the one with the smallest id
    is written as a ``response`` and the rest as ``revisit`` records. Duplicate rows produce
    duplicate records. Null html becomes an empty payload, a null or empty URL becomes
    ``about:blank``, and a null id sorts last and gets no ``Page-ID`` header. Returns a manifest
    with the ``path`` and number of ``records`` of each file.

    Each task writes one hidden temporary file and then renames it, so a retried task only
    overwrites its own output. Only payloads that may be duplicates are shuffled.
    """
    hadoop_fs = HadoopFileSystem(pages.sparkSession, output_dir)
    if hadoop_fs.names(output_dir):
        raise FileExistsError(f"{output_dir} already holds files")
    hadoop_fs.make_folder(output_dir)
    output_uri = hadoop_fs.qualified(output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task, record_count = TaskContext.get(), 0
        filename = f"pages-{task.partitionId():06d}.warc" + (
            ".gz" if compressed else ""
        )
        arrow_fs, path = resolve_filesystem(output_uri)
        tmp_path = f"{path}/_draft-{task.taskAttemptId()}"
        with arrow_fs.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for batch in chain([first_batch], batches):
                for page in batch.to_pylist():
                    stream.write(
                        format_record(*_record_parts(page, warc_date), compressed)
                    )
                record_count += len(batch)
        arrow_fs.move(tmp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_uri}/{filename}"], "records": [record_count]}
        )

    records = _with_originals(pages, least_revisit_bytes)
    return materialize(
        records.mapInArrow(write_partition, "path string, records bigint"), "manifest"
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """For pages that share a payload, add the first such page as the ``original`` struct."""
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit(UNKNOWN_URL))
    hashed_pages = (
        pages.select("page_id", url.alias("url"), utf8_bytes("html").alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", _record_id("page_id", "digest", "url"))
    )
    sort_key = F.struct(
        F.col("page_id").isNull().alias("lacks_id"), "page_id", "record_id", "url"
    )
    originals = (
        hashed_pages.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("pages"))
    )
    originals = materialize(
        originals.filter(F.col("pages") > 1).drop("pages"), "originals"
    )
    candidates, unmatched = screen(hashed_pages, originals, "digest")
    return lookup(candidates, originals, ["digest"]).unionByName(
        unmatched, allowMissingColumns=True
    )


def _record_id(*key_columns: str) -> Column:
    """Build a name-based UUID, so that record ids are deterministic across writes."""
    digest = F.sha1(F.concat_ws(" ", *key_columns))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _record_parts(page: dict, warc_date: str) -> tuple[dict[str, str], bytes]:
    original = page["original"]
    is_revisit = original is not None and original["record_id"] != page["record_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = str(page["page_id"])
    http_headers = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not is_revisit:
        return headers, http_headers + page["payload"]
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
        "WARC-Refers-To-Date": warc_date,
    }
    return headers | revisit_headers, http_headers
