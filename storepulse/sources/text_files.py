"""Read plain text log files as the ``(seq, file_name, raw_line)`` rows that log parsers expect.

``file_name`` is the full file path, and the last twelve digits of ``seq`` are the line's starting
byte offset. Together they uniquely identify a line, regardless of how Spark splits the file. The
leading digits are a hash of the path. They only give files an arbitrary but deterministic order to
break timestamp ties, and may collide between files. Lines end with LF or CRLF.
"""

from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_OFFSETS_PER_FILE = 10**12
FILE_NUMBER_LIMIT = 9_000_000
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from the text file at ``path``, or all files under it. Files may be gzipped."""
    return _assign_line_seq(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def stream_text_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from text files arriving under ``path``."""
    reader = spark.readStream.options(**options)
    return _assign_line_seq(reader.text(path, lineSep="\n", recursiveFileLookup=True))


def _assign_line_seq(text_df: DataFrame) -> DataFrame:
    def find_first_offset(uri: str, split_start: int) -> int:
        """Find the byte offset of a split's first line, which Spark does not expose.

        Every split except the first begins after the next line feed.
        """
        if not split_start:
            return 0
        if urlsplit(uri).path.endswith(".bz2"):
            raise ValueError(
                f"{uri} is read in several splits, so it must be unpacked first"
            )
        fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with fs.open_input_file(path) as file:
            offset = split_start
            while (chunk := file.read_at(1 << 16, offset)) and b"\n" not in chunk:
                offset += len(chunk)
            has_bom = file.read_at(len(_BYTE_ORDER_MARK), 0) == _BYTE_ORDER_MARK
        return offset + chunk.find(b"\n") + 1 - has_bom * len(_BYTE_ORDER_MARK)

    @F.arrow_udf("bigint")
    def compute_offsets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # A task reads each split sequentially, so offsets carry over between batches.
        next_offsets = {}
        for splits, lengths in batches:
            splits = splits.dictionary_encode()
            lengths = lengths.to_numpy()
            offsets = np.zeros(len(lengths), np.int64)
            for index, split in enumerate(splits.dictionary.to_pylist()):
                start, uri = split.split(" ", 1)
                mask = splits.indices.to_numpy() == index
                ends = (
                    next_offsets.get(split) or find_first_offset(uri, int(start))
                ) + lengths[mask].cumsum()
                offsets[mask], next_offsets[split] = ends - lengths[mask], ends[-1]
            yield pa.array(offsets)

    path = F.regexp_replace("_metadata.file_path", "^file:/+", "file:///")
    split = F.concat_ws(" ", "_metadata.file_block_start", "_metadata.file_path")
    # Mark the UDF nondeterministic to prevent filter pushdown, since it must see every line.
    offset = compute_offsets.asNondeterministic()(split, F.octet_length("value") + 1)
    offsets_df = text_df.select(
        path.alias("file_name"), offset.alias("offset"), "value"
    )
    file_number = F.pmod(F.xxhash64("file_name"), F.lit(FILE_NUMBER_LIMIT))
    return offsets_df.select(
        (file_number * MAX_OFFSETS_PER_FILE + F.col("offset")).alias("seq"),
        "file_name",
        F.rtrim("value", F.lit("\r")).alias("raw_line"),
    )
