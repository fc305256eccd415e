import hashlib
import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, prose, records
from tunemart.llm import anchors, bwt, queries, suffix_dedup
from tunemart.llm.batches import flatten_to_bytes

COLLECTIONS = st.lists(st.text("ab\x00é", max_size=12), min_size=1, max_size=8)


def brute_force_dedup(rows, length) -> dict:
    """Return the retained bytes and removed spans for each distinct document."""
    seen, results = set(), {}
    for row in corpus.sort_distinct_documents(rows):
        content = (row[1] or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[row] = kept_bytes, corpus.find_true_spans(removal_mask)
    return results


def assert_matches_brute_force(docs_df, rows, length, **options) -> list[dict]:
    results = records(
        suffix_dedup.remove_duplicate_substrings(docs_df, length, **options)
    )
    expected = brute_force_dedup(rows, length)
    assert len(results) == len(rows)
    for row in results:
        assert (row["kept_bytes"], row["removed_spans"]) == expected[
            row["doc_id"], row["text"]
        ]
        assert row["n_bytes"] - row["n_removed"] == len(row["kept_bytes"])
    return results


@settings(deadline=None, max_examples=150, database=None)
@given(texts=COLLECTIONS, block_rows=st.sampled_from([1, 3, 7, 1000]))
def test_bwt_index_matches_naive_suffix_sort(tmp_path_factory, texts, block_rows):
    temp_dir = tmp_path_factory.mktemp("columns")
    strings = [text.encode() for text in texts]
    index = bwt.build(*flatten_to_bytes(pa.array(strings)), str(temp_dir), block_rows)

    suffixes = sorted(
        (s[offset:], n, offset)
        for n, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    assert index.symbols.tolist() == [
        strings[n][offset - 1] + 1 if offset else 0 for _, n, offset in suffixes
    ]
    lcp_lengths = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.common.tolist() == [0, *lcp_lengths]
    assert list(zip(*index.suffixes())) == [
        (n, len(suffix)) for suffix, n, _ in suffixes
    ]
    assert not list(temp_dir.iterdir())


def test_chunks_cover_each_window_once_and_equal_windows_share_an_anchor(monkeypatch):
    monkeypatch.setattr(anchors, "_BLOCK_WINDOWS", 50)
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=size)) for size in (0, 400, 9, 10, 0, 300, 3)]
    chunks = anchors.AnchorChunker(window_bytes=10, anchor_bytes=4).cut(
        *flatten_to_bytes(pa.array(texts))
    )
    positions, anchor_by_window = [], {}
    for doc_index, offset, num_windows, anchor in zip(*vars(chunks).values()):
        chunk_windows = [
            texts[doc_index][start : start + 10]
            for start in range(offset, offset + num_windows)
        ]
        assert len(set(chunk_windows)) == len(chunk_windows)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor
            for window in chunk_windows
        )
        positions += [
            (doc_index, start) for start in range(offset, offset + num_windows)
        ]
    assert positions == [
        (n, start) for n, text in enumerate(texts) for start in range(len(text) - 9)
    ]


@pytest.mark.parametrize(
    ("length", "shard_pieces"), [(1, 8_000), (12, 8_000), (12, 40)]
)
def test_dedup_matches_brute_force_on_two_letter_alphabet(spark, length, shard_pieces):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(150)))) for n in range(30)]
    assert_matches_brute_force(
        create_documents_df(spark, rows), rows, length, shard_pieces=shard_pieces
    )


def test_splitting_a_skewed_anchor_matches_brute_force(spark):
    short_line, long_line = prose(1, 11), prose(2, 22)
    rows = [
        (n, f"{prose(10 + n, 25)}\n{long_line if n % 3 else short_line}\n{n}")
        for n in range(60)
    ]
    assert_matches_brute_force(
        create_documents_df(spark, rows), rows, 100, shard_pieces=40
    )


def test_removes_only_full_windows_within_document_boundaries(spark):
    text = prose(3, 80)
    rows = [(1, text), (2, text[:99]), (3, text[99:198]), (4, f"<{text[50:150]}>")]
    results = assert_matches_brute_force(create_documents_df(spark, rows), rows, 100)
    assert {row["doc_id"]: row["n_removed"] for row in results} == {
        1: 0,
        2: 0,
        3: 0,
        4: 100,
    }


def test_handles_edge_case_documents_and_conflicting_columns(spark):
    docs_df = corpus.with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    corpus.assert_conflicting_columns_preserved(
        assert_matches_brute_force(docs_df, EDGE_CASE_DOCUMENTS, 100)
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(create_documents_df(spark, []), [], 100)


def test_job_matches_brute_force_on_sample_data(spark, ordinary):
    expected = {
        doc_id: (
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in brute_force_dedup(
            corpus.read_sample_documents(ordinary), 100
        ).items()
    }
    results = queries.repeated_bytes_removed(spark, ordinary).collect()
    assert {row.doc_id: row[2:] for row in results} == expected
