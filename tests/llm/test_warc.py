"""Tests for reading and writing WARC archives, using synthetic pages and corrupt files."""

import gzip
import json
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, records
from tests.support import bag
from tunemart.llm import queries, sql, warc

# Content blocks that a reader would split incorrectly unless it relies only on Content-Length.
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n",
    gzip.compress(b"x"),
    b"y" * 3**13,
]
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: folded\r\n over two lines\r\n"
    b"content-length:  %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    for block in BLOCKS
]


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def normalise_content(spark, folder: Path, content: bytes):
    (folder / "in.warc.gz").write_bytes(content)
    paths = [(str(folder / "in.warc.gz"),)] * 2 + [(None,)]
    return warc.normalise_archives(
        spark.createDataFrame(paths, "path string"), str(folder / "100% new")
    )


def pages(spark, rows):
    pages_df = create_documents_df(spark, rows, "page_id").withColumnRenamed(
        "text", "html"
    )
    url_expr = r"if(page_id % 2 = 0, 'http://example.org/é x\r\nWARC-Type: other', NULL) AS url"
    return corpus.with_clashing_columns(pages_df.selectExpr("*", url_expr))


def round_trip(pages_df, folder: Path, **options):
    archives_df = warc.write_archives(pages_df, str(folder / "streams"), **options)
    return warc.read_records(
        warc.normalise_archives(archives_df, str(folder / "members")), split_bytes=500
    )


def test_each_record_becomes_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    manifest_df = normalise_content(
        spark, tmp_path, gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (archive,) = manifest_df.collect()
    content = to_local_path(archive.path).read_bytes()
    entries = map(
        json.loads, to_local_path(archive.index_path).read_text().splitlines()
    )
    members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
    assert b"".join(members) == content
    assert [zlib.decompress(member, 31) for member in members] == THIRD_PARTY_RECORDS
    assert (archive.records, archive.error) == (4, None)
    records_df = warc.read_records(manifest_df).orderBy("offset")
    assert [row.payload for row in records_df.collect()] == BLOCKS


@pytest.mark.parametrize(
    ("content", "whole"),
    [
        pytest.param(
            gzip.compress(b"".join(THIRD_PARTY_RECORDS))[:-200], 3, id="cut stream"
        ),
        pytest.param(
            gzip.compress(b"".join(THIRD_PARTY_RECORDS)[:-9]), 3, id="cut block"
        ),
        pytest.param(gzip.compress(THIRD_PARTY_RECORDS[0] + b"noise"), 1, id="noise"),
        pytest.param(
            gzip.compress(b"WARC/1.0\nContent-Length: %d\n\n" % 10**30), 0, id="length"
        ),
        pytest.param(b"not gzip", 0, id="plain"),
    ],
)
def test_corrupt_archive_keeps_complete_records_and_reports_error(
    spark, tmp_path, content, whole
):
    (archive,) = normalise_content(spark, tmp_path, content).collect()
    assert archive.error and archive.records == whole
    assert gzip.decompress(to_local_path(archive.path).read_bytes()) == b"".join(
        THIRD_PARTY_RECORDS[:whole]
    )


def test_edge_case_pages_round_trip_across_multiple_archives(spark, tmp_path):
    pages_df = pages(spark, EDGE_CASE_DOCUMENTS)
    results = records(
        round_trip(pages_df, tmp_path, min_revisit_bytes=10**9, archive_bytes=1_500)
    )
    expected = Counter(
        (page_id, (html or "").encode()) for page_id, html in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row["page_id"], row["payload"]) for row in results) == expected
    assert {row["record_type"] for row in results} == {"response"}
    assert len({row["path"] for row in results}) > 3


def test_duplicate_payloads_become_revisits_of_min_page_id_unless_too_small(
    spark, tmp_path
):
    rows = [(5, "same"), (3, "same"), (3, "same"), (None, "same"), (7, "é"), (8, "é")]
    resolved_df = warc.resolve_revisits(
        round_trip(pages(spark, rows), tmp_path, min_revisit_bytes=4)
    )
    assert bag(
        resolved_df.select("page_id", "record_type", "payload_bytes", "refers_to")
    ) == {
        (3, "response", 4, None): 2,
        (5, "revisit", 4, 3): 1,
        (None, "revisit", 4, 3): 1,
        (7, "response", 2, None): 1,
        (8, "response", 2, None): 1,
    }


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.resolve_revisits(round_trip(pages(spark, []), tmp_path)).isEmpty()


def test_job_matches_sql_with_null_and_empty_pages(spark, ordinary, tmp_path):
    html_expr = "CASE page_id % 6 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN 'é' ELSE html END AS html"
    sample_df = queries.table(spark, ordinary, "pages").selectExpr(
        "page_id", "url", html_expr
    )
    sample_df.toPandas().to_parquet(tmp_path / "pages.parquet")
    for name in ("documents.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{ordinary}/{name}")
    expected = corpus.run_sql(str(tmp_path), sql.ARCHIVED_PAGES)
    assert bag(queries.archived_pages(spark, str(tmp_path))) == bag(expected)
