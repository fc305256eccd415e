"""Write web archives (WARC), make monolithic ones seekable, and read them in parallel.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses it once, rewrites each record as a separate gzip member, and
writes a sidecar index of member offsets, which ``read_records`` uses to split it across tasks.

Each task attempt writes uniquely named files, and a manifest table lists the files of successful
attempts. Readers use the manifest, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from tunemart.llm import files, warc_format
from tunemart.llm.batches import map_rows
from tunemart.operators.joins import broadcast_if_small, skewed_join
from tunemart.sinks.folders import Folder
from tunemart.sinks.scratch import materialize, workspace

_MANIFEST_SCHEMA = (
    "source string, path string, index_path string, records long, error string"
)
_RECORD_SCHEMA = """
    path string, offset long, record_id string, record_type string, page_id long, url string,
    refers_to_record string, payload binary, payload_digest string
"""
# Standard profile URI for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed unescaped in a URI, besides letters, digits and "-._~".
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_TASKS = 200_000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 256 << 20,
    level: int = 1,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return each file's ``path``.

    Each file is a single gzip stream with about ``archive_bytes`` of records. The payload is the
    UTF-8 html, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the row with the lowest ``page_id`` becomes a response and the others become revisits of it.
    Null ids sort last, and rows tied for the lowest id are all responses. A null url becomes
    ``about:blank``, and invalid URI characters are percent-encoded. Other columns are ignored, and
    empty input produces no files.
    """
    spark = pages.sparkSession
    payload = make_valid_utf8(coalesce(col("html").cast("string"), lit(""))).cast(
        "binary"
    )
    records = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    # SHA-1 has known collisions, so compare payloads by SHA-256.
    records = records.withColumn("content", unhex(sha2("payload", 256)))
    by_content = records.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    payload_counts = by_content.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    write = partial(
        _write_streams,
        _create_output_folder(pages, folder),
        captured_at,
        archive_bytes,
        level,
    )
    with workspace(spark) as scratch:
        originals = broadcast_if_small(
            scratch.store(payload_counts.filter("copies > 1").drop("copies"))
        )
        with_originals = skewed_join(records, originals, ["content"]).drop("content")
        return materialize(map_rows(with_originals, write, "path string"))


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each gzip archive in the ``path`` column with one member per record, and index it.

    Record bytes and order are preserved, and each task holds one record in memory at a time.
    Returns a manifest with the ``source``, the new ``path``, its ``index_path`` and its number of
    ``records``. An index has one JSON line per record: offset, length, record_id, record_type and
    url.

    For a corrupt archive, the complete records before the corruption are kept and ``error``
    describes the problem. A file that can't be read at all fails the job. Null paths are skipped,
    and duplicate paths are processed once.
    """
    sources = _repartition_per_row(archives.select("path").dropna().distinct())
    rewrite = partial(_rewrite_archives, _create_output_folder(archives, folder), level)
    return materialize(map_rows(sources, rewrite, _MANIFEST_SCHEMA))


def read_records(manifest: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Read all records of a ``normalise_archives`` manifest, in ranges of about ``split_bytes``.

    ``payload_digest`` is computed from the ``payload`` as read. A revisit has no payload, so its
    digest is taken from its header.
    """
    ranges = map_rows(
        manifest,
        partial(_split_into_ranges, split_bytes),
        "path string, bounds array<long>",
    )
    return map_rows(
        _repartition_per_row(materialize(ranges)), _read_ranges, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace each payload with ``payload_bytes``, using the referenced response for revisits.

    ``refers_to`` is that response's ``page_id``. Both are null if it is missing from ``records``.
    """
    with_sizes = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    with_sizes = materialize(with_sizes)
    responses = with_sizes.filter("record_type = 'response'").groupBy("record_id")
    targets = responses.agg(
        F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("n")
    )
    resolved = skewed_join(with_sizes, targets, {"refers_to_record": "record_id"})
    revisits = resolved.filter("refers_to_record IS NOT NULL")
    revisits = revisits.withColumn(
        "payload_bytes", coalesce("payload_bytes", "n")
    ).drop("n")
    return revisits.unionByName(
        with_sizes.filter("refers_to_record IS NULL"), allowMissingColumns=True
    )


def _create_output_folder(df: DataFrame, location: str) -> str:
    folder = Folder(df.sparkSession, location)
    folder.create()
    return folder.location


def _repartition_per_row(df: DataFrame) -> DataFrame:
    """Repartition by row count, since Spark can't tell that a small row is a file or byte range."""
    return df.repartition(min(max(df.count(), 1), _MAX_TASKS))


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _serialise_page(page: dict, captured_at: str) -> bytes:
    payload = page["payload"]
    digest = warc_format.payload_digest(page["payload"])
    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original"], digest) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += f"Content-Length: {len(payload)}\r\n\r\n"
    return warc_format.serialise(
        fields, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _write_streams(
    folder: str, captured_at: str, archive_bytes: int, level: int, pages: Iterator[dict]
) -> Iterator[tuple]:
    for first_page in pages:
        path = f"{folder}/{uuid4().hex}.warc.gz"
        with (
            files.create(path) as file,
            gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
        ):
            bytes_written = 0
            for page in chain([first_page], pages):
                bytes_written += stream.write(_serialise_page(page, captured_at))
                if bytes_written >= archive_bytes:
                    break
        yield (path,)


def _rewrite_archives(
    folder: str, level: int, sources: Iterable[dict]
) -> Iterator[tuple]:
    for source in sources:
        path = f"{folder}/{uuid4().hex}.warc.gz"
        index_path = f"{path}.index.jsonl"
        offset = 0
        n_records = 0
        error = None
        with (
            files.open_file(source["path"]) as file,
            gzip.GzipFile("", "rb", fileobj=file) as stream,
            files.create(path) as target,
            files.create(index_path) as index,
        ):
            try:
                for record in warc_format.parse(stream):
                    length = target.write(
                        zlib.compress(bytes(record), level, _GZIP_WBITS)
                    )
                    index.write(_format_index_line(record, offset, length))
                    offset, n_records = offset + length, n_records + 1
            except (
                warc_format.WarcError,
                gzip.BadGzipFile,
                zlib.error,
                EOFError,
            ) as exc:
                error = str(exc)
        yield source["path"], path, index_path, n_records, error


def _format_index_line(record: warc_format.Record, offset: int, length: int) -> bytes:
    entry = {
        "offset": offset,
        "length": length,
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record.fields.get("warc-type"),
        "url": record.fields.get("warc-target-uri"),
    }
    return f"{json.dumps(entry)}\n".encode()


def _split_into_ranges(split_bytes: int, archives: Iterable[dict]) -> Iterator[tuple]:
    """Yield ranges of consecutive gzip members, each as a path and its member boundary offsets."""
    for archive in archives:
        bounds = [0]
        with io.BufferedReader(files.open_file(archive["index_path"])) as index:
            for entry in map(json.loads, index):
                if bounds[-1] - bounds[0] >= split_bytes:
                    yield archive["path"], bounds
                    bounds = [entry["offset"]]
                bounds.append(entry["offset"] + entry["length"])
        yield archive["path"], bounds


def _read_ranges(ranges: Iterable[dict]) -> Iterator[tuple]:
    for byte_range in ranges:
        with io.BufferedReader(files.open_file(byte_range["path"]), 1 << 20) as file:
            file.seek(byte_range["bounds"][0])
            for start, end in pairwise(byte_range["bounds"]):
                member = zlib.decompress(file.read(end - start), _GZIP_WBITS)
                (record,) = warc_format.parse(io.BytesIO(member))
                yield byte_range["path"], start, *_extract_record_fields(record)


def _extract_record_fields(record: warc_format.Record) -> tuple:
    get_field = record.fields.get
    if get_field("warc-type") == "revisit":
        payload = None
        digest = get_field("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        payload = record.payload
        digest = warc_format.payload_digest(payload)
    page_id = get_field("page-id", "")
    return (
        get_field("warc-record-id"),
        get_field("warc-type"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        get_field("warc-target-uri"),
        get_field("warc-refers-to"),
        payload,
        digest,
    )
