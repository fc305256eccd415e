import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, records
from tunemart.llm import packing, queries, tokens
from tunemart.llm.solvers import non_negative_least_squares

CHARACTERS = st.sampled_from("aAsStJ.,' \n\x1c\x85\u030cΣİ1") | st.characters(
    codec="utf-8"
)
HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 7, 500, 10**11]), min_size=1, max_size=24
)


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def brute_force_tokenize(rows, tokenizer_path: str, max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            chunks[doc_id, start, len(chunk), len(ids), chunk.tobytes()] += 1
    return chunks


def validate_and_get_padding_ratio(packed: list[dict], max_length: int) -> float:
    """Assert that sequences are contiguous and fit ``max_length``, and return the padding ratio."""
    seq_lengths = defaultdict(int)
    for chunk in sorted(packed, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == seq_lengths[chunk["sequence_id"]]
        seq_lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= max_length
    )
    return 1 - sum(seq_lengths.values()) / (max_length * len(seq_lengths))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "it's<|endoftext|> a ́b ΟΔΟΣ ΟΔΟΣ. 1234")]
    docs = corpus.with_clashing_columns(create_documents_df(spark, rows))
    chunks = tokens.tokenize_into_chunks(
        docs, get_tokenizer_path(name), end_id=2, max_length=64
    )
    expected = brute_force_tokenize(rows, get_tokenizer_path(name), 64)
    assert Counter(tuple(chunk.values()) for chunk in records(chunks)) == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 500)
    encoder = tokens.CachingEncoder(Path(get_tokenizer_path()).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for text in ["", *(corpus.prose(seed, 200) for seed in range(4))]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).to_pylist() == [expected]


@pytest.fixture(scope="module")
def both_ways():
    tokenizer_json = Path(get_tokenizer_path()).read_text("utf-8")
    return tokens.CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500, database=None)
@given(text=st.text(CHARACTERS))
def test_per_word_encoding_matches_full_text_encoding(both_ways, text):
    encoder, tokenizer = both_ways
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_nnls_solution_satisfies_kkt_conditions():
    row_indices, values = packing.enumerate_exact_fits(40, 3)
    target = np.append(
        0, np.random.default_rng(0).integers(0, 1000, 40) / np.arange(1, 41)
    )
    matrix = np.array(
        [np.bincount(r, v, len(target)) for r, v in zip(row_indices.T, values.T)]
    ).T
    solution = non_negative_least_squares(row_indices, values, target)
    neg_gradient = matrix.T @ (target - matrix @ solution)
    assert (np.arange(41) @ matrix == 40).all()
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-5
        and abs(neg_gradient[solution > 0]).max() < 1e-5
    )


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_packing_plan_covers_length_histogram_exactly(counts):
    packed_counts = Counter()
    for pattern, repeats in packing.plan_packing(np.array([0, *counts]), max_depth=6):
        assert sum(length * count for length, count in pattern.items()) <= len(counts)
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


def test_nnls_finds_exact_packing_where_greedy_fails():
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 2_000, 1_000
    assert packing.plan_packing(histogram, max_depth=3) == [({4: 1, 3: 2}, 1_000)]


def test_packing_skewed_lengths_is_partition_independent_and_preserves_columns(spark):
    lengths = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 9, id % 64 + 1) AS length"
    )
    chunks = corpus.with_clashing_columns(lengths.union(lengths.filter("id < 9")))
    first, second = (records(packing.pack(chunks.repartition(n), 64)) for n in (2, 5))
    assert len(first) == 3_009 and validate_and_get_padding_ratio(first, 64) < 0.01
    assert sorted(map(str, first)) == sorted(map(str, second))
    corpus.assert_conflicting_columns_preserved(first)


@pytest.mark.parametrize("bins", [100, 33])
def test_splits_chunks_only_when_max_padding_requires_it(spark, bins):
    chunks = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 100, 51 + id % 4) AS length"
    )
    unsplit, split = (
        records(packing.pack(chunks, 100, bins, max_padding=limit))
        for limit in (1, 0.01)
    )
    assert len(unsplit) == 900 and validate_and_get_padding_ratio(unsplit, 100) > 0.3
    assert validate_and_get_padding_ratio(split, 100) < 0.012 + (1 / bins - 1 / 100)
    packed_lengths = Counter()
    for part in sorted(split, key=lambda part: part["skipped"]):
        assert part["skipped"] == packed_lengths[part["id"]]
        assert part["id"] % 3 or part["length"] == 100
        packed_lengths[part["id"]] += part["length"]
    assert packed_lengths == dict(chunks.collect())


def test_split_chunks_cover_each_token_once_and_match_manifest_checksums(spark):
    def tokenize(docs):
        return tokens.tokenize_into_chunks(
            docs, get_tokenizer_path(), end_id=2, max_length=64
        )

    text = " ".join("abcdefghijklmnopqrstuvwxyz0123456789")
    rows = [(n, f"{text} {n % 10}") for n in range(40)] + [(None, text), (7, text)] * 9
    docs = create_documents_df(spark, rows)
    unsplit = list(brute_force_tokenize(rows, get_tokenizer_path(), 64).elements())
    ids_by_doc = {
        (doc_id, doc_tokens): ids for doc_id, _, _, doc_tokens, ids in unsplit
    }
    trimmed = packing.trim_pieces(packing.pack(tokenize(docs), 64, max_padding=0))
    manifest = packing.build_manifest(docs, tokenize, 64, max_padding=0)
    for parts in map(
        records, (trimmed.selectExpr("*", "crc32(ids) AS ids_crc32"), manifest)
    ):
        assert (
            len(parts) > len(rows) and validate_and_get_padding_ratio(parts, 64) < 0.03
        )
        remaining = Counter(
            (chunk[0], chunk[3], n) for chunk in unsplit for n in range(chunk[3])
        )
        for part in parts:
            doc_key, start = (part["doc_id"], part["doc_tokens"]), part["start"]
            assert part["ids_crc32"] == zlib.crc32(
                ids_by_doc[doc_key][4 * start :][: 4 * part["length"]]
            )
            remaining.subtract((*doc_key, start + n) for n in range(part["length"]))
        assert not any(remaining.values())


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 1, 2, b"bbbbcccc"), (0, 0, 1, b"aaaa"), (1, 0, 2, b"ddddeeee")]
    packed = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert sorted(packing.assemble_sequences(packed, window=4, pad_id=7).collect()) == [
        (0, 3, [0, 1], b"aaaabbbbcccc\7\0\0\0"),
        (1, 2, [0], b"ddddeeee"),
    ]


@pytest.mark.parametrize("length", ["65", "0", "int(NULL)"])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 64"):
        packing.pack(spark.range(1).selectExpr(f"{length} AS length"), 64)


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(
        queries.token_pieces(create_documents_df(spark, [])), 64
    ).isEmpty()


def test_job_packs_all_sample_tokens_with_low_padding(spark, ordinary):
    packed = records(queries.packed_pieces(spark, ordinary))
    expected = brute_force_tokenize(
        corpus.read_sample_documents(ordinary), get_tokenizer_path(), 4096
    )
    assert sorted(tuple(chunk.values())[:5] for chunk in packed) == sorted(
        (doc_id, start, length, zlib.crc32(ids), doc_tokens)
        for doc_id, start, length, doc_tokens, ids in expected
    )
    assert validate_and_get_padding_ratio(packed, 4096) < 0.01
