"""Write pages as WARC 1.1 files with one gzip member per record, and scan existing files for record boundaries."""

import gzip
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelfold.llm.batches import map_partitions, map_slices
from pixelfold.sources.files import (
    HadoopFolder,
    resolve_arrow_filesystem,
    normalise_folder_path,
)

GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"

# Maximum record header size. Gzip members are decompressed in chunks to avoid holding a whole record in memory.
HEADER_BYTES = 2**16
INFLATE_STEP = 2**13

# Block size for file reads and writes.
BLOCK_BYTES = 2**23

HEADER_FIELD = re.compile(
    rb"\r\n(warc-record-id|warc-target-uri|content-length):[ \t]*([^\r]*)",
    re.IGNORECASE,
)


def build_page_records(
    pages_df: DataFrame, fetched_at: Column, compression_level: int = 1
) -> DataFrame:
    """Return each page's ``page_id`` and ``member``, a gzipped resource record built from its ``url`` and ``html``.

    The record id is derived from the page, so identical rows produce identical bytes. Null html becomes an empty
    block, a null url becomes ``about:blank`` and a null timestamp becomes the Unix epoch. Whitespace and control
    characters in a url are replaced with ``%20``.
    """
    block = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digest = F.sha2(block, 256)
    id_hash = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url", digest))
    epoch_seconds = F.coalesce(F.unix_seconds(fetched_at), F.lit(0))
    fetched_at_utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=epoch_seconds
    )
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\n"
        "WARC-Block-Digest: sha256:%s\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n"
        "WARC-Target-URI: %s\r\n\r\n",
        F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        digest,
        F.length(block),
        F.coalesce(
            F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank")
        ),
    )
    record = F.concat(header.cast("binary"), block, F.lit(BLANK_LINE))

    def compress(records, page_ids):
        return page_ids, [
            gzip.compress(raw_record, compression_level, mtime=0)
            for raw_record in records.to_pylist()
        ]

    records_df = pages_df.select(record.alias("record"), F.col("page_id").cast("long"))
    return map_slices(records_df, compress, "page_id BIGINT, member BINARY")


def write_archive(records_df: DataFrame, folder: str) -> None:
    """Write each partition's ``member`` bytes, in order, to one ``.warc.gz`` file in a new or empty folder.

    Tasks write directly to the final path, avoiding a rename or copy, and a retried task overwrites its own file.
    The ``_SUCCESS`` marker indicates that the archive is complete.
    """
    archive = HadoopFolder(records_df.sparkSession, folder)
    target = normalise_folder_path(records_df.sparkSession, folder)
    if archive.names():
        raise FileExistsError(f"{folder} is not empty")

    def write_partition(batches):
        members = (
            member
            for batch in batches
            for member in batch["member"].to_pylist()
            if member
        )
        if first_member := next(members, None):
            filesystem, root = resolve_arrow_filesystem(target)
            filesystem.create_dir(root)
            path = f"{root}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=BLOCK_BYTES
            ) as file:
                file.writelines(chain([first_member], members))
            yield [[path]]

    map_partitions(records_df.select("member"), write_partition, "path STRING").count()
    archive.write_text("_SUCCESS", "")


class BlockCachedFile:
    """A file wrapper that supports bytes-like slicing, backed by a two-block LRU cache."""

    def __init__(self, file: pa.NativeFile, block_bytes: int = BLOCK_BYTES):
        self._size, self._step = file.size(), block_bytes
        self._block = lru_cache(2)(lambda start: file.read_at(block_bytes, start))

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        block_offsets = range(start - start % self._step, stop, self._step)
        return b"".join(
            self._block(offset)[max(start - offset, 0) : stop - offset]
            for offset in block_offsets
        )


Content = memoryview | BlockCachedFile


class Span(NamedTuple):
    """A byte range holding one record if ``intact``, or unparseable data between records otherwise."""

    offset: int
    length: int
    intact: bool
    record_id: str | None = None
    target_uri: str | None = None


def _parse_header(prefix: bytes) -> dict[str, str]:
    fields = HEADER_FIELD.findall(prefix.partition(BLANK_LINE)[0])
    return {
        name.decode().lower(): value.decode(errors="replace") for name, value in fields
    }


def _parse_compressed_record(content: Content, offset: int) -> tuple[int, dict] | None:
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    prefix = b""
    end = offset
    try:
        while not decompressor.eof and end < len(content):
            chunk = content[end : end + INFLATE_STEP]
            prefix += decompressor.decompress(chunk)[: HEADER_BYTES - len(prefix)]
            end += len(chunk)
    except zlib.error:
        return None
    return (
        (end - len(decompressor.unused_data), _parse_header(prefix))
        if decompressor.eof
        else None
    )


def _parse_plain_record(content: Content, offset: int) -> tuple[int, dict] | None:
    prefix = bytes(content[offset : offset + HEADER_BYTES])
    fields = _parse_header(prefix)
    length = fields.get("content-length", "").strip()
    if not (
        prefix.startswith(WARC_MAGIC)
        and BLANK_LINE in prefix
        and re.fullmatch("[0-9]{1,18}", length)
    ):
        return None
    end = offset + prefix.index(BLANK_LINE) + int(length) + 2 * len(BLANK_LINE)
    return (end, fields) if content[end - len(BLANK_LINE) : end] == BLANK_LINE else None


def _find(content: Content, magic: bytes, start: int) -> int:
    """Return the offset of the next occurrence of ``magic``, or the file length if there is none."""
    for offset in range(start, len(content), INFLATE_STEP):
        if (
            pos := bytes(content[offset : offset + INFLATE_STEP + len(magic) - 1]).find(
                magic
            )
        ) >= 0:
            return offset + pos
    return len(content)


def scan_records(content: Content, compressed: bool) -> Iterator[Span]:
    """Yield spans covering every byte of a file. After corrupt data, resume at the next record's magic bytes."""
    parse_record, magic = (
        (_parse_compressed_record, GZIP_MAGIC)
        if compressed
        else (_parse_plain_record, WARC_MAGIC)
    )
    offset = 0
    while offset < len(content):
        if record := parse_record(content, offset):
            end, fields = record
            yield Span(
                offset,
                end - offset,
                True,
                fields.get("warc-record-id"),
                fields.get("warc-target-uri"),
            )
        else:
            end = _find(content, magic, offset + 1)
            yield Span(offset, end - offset, False)
        offset = end
