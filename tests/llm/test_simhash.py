import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, prose, records
from tests.support import settings
from tunemart.llm import golay, queries, simhash


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, distance=4) -> dict[int, frozenset]:
    """Map each fingerprint to its connected component using pairwise Hamming distances."""
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= distance and components[
            a
        ] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_clusters(rows) -> Counter:
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    components = brute_force_components(value for _, value in fingerprints)
    min_doc_ids = {}
    for doc_id, value in corpus.sort_distinct_documents(fingerprints):
        min_doc_ids.setdefault(components[value], doc_id)
    return Counter(
        (doc_id, value, min_doc_ids[components[value]])
        for doc_id, value in fingerprints
    )


def to_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def test_any_two_words_within_two_bits_share_a_codeword():
    # The code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2**11)
    codewords = golay.find_nearby_codewords(words)
    assert Counter((codewords >= 0).sum(axis=1).tolist()) == {1: 277, 6: 1771}
    for first_bit, second_bit in product(range(23), repeat=2):
        neighbour_codewords = golay.find_nearby_codewords(
            words ^ (1 << first_bit | 1 << second_bit)
        )
        assert (
            (
                (codewords[:, :, None] == neighbour_codewords[:, None, :])
                & (codewords[:, :, None] >= 0)
            )
            .any((1, 2))
            .all()
        )


def test_fingerprints_within_four_bits_share_a_key_and_unrelated_ones_do_not():
    rng = random.Random(0)

    def has_shared_key(*pair: int) -> bool:
        keys, _ = golay.compute_fuzzy_keys(to_int64(pair))
        return len(set(keys.tolist())) < len(keys)

    for _ in range(3_000):
        fingerprint, bits = rng.getrandbits(64), rng.sample(
            range(64), rng.choice([1, 3, 4, 4])
        )
        assert has_shared_key(fingerprint, fingerprint ^ sum(1 << bit for bit in bits))
        assert not has_shared_key(fingerprint, rng.getrandbits(64))


@pytest.mark.parametrize(("distance", "tile_rows"), [(4, 1_024), (4, 8), (2, 1_024)])
def test_dense_clusters_match_brute_force_components(spark, distance, tile_rows):
    rng = random.Random(1)
    centres = [0, rng.getrandbits(64), 2**64 - 1]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), n % 7)) for n in range(400)
    )
    fingerprints = to_int64({rng.choice(centres) ^ mask for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        roots = dict(
            simhash.cluster_fingerprints(fingerprints_df, distance, tile_rows).collect()
        )
    components = brute_force_components(fingerprints.tolist(), distance)
    assert roots == {
        value: min(component)
        for value, component in components.items()
        if value != min(component)
    }


def test_edge_case_documents_match_brute_force(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "One TWO"), (2, "one\n two "), (3, "a b c d e")]
    docs_df = corpus.with_clashing_columns(create_documents_df(spark, rows))
    results = simhash.find_near_duplicates(docs_df).collect()
    assert Counter(
        (doc_id, value % 2**64, cluster_id) for doc_id, value, cluster_id in results
    ) == brute_force_clusters(rows)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 3_000)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (4, prose(2, 50)),
    ]
    docs_df = corpus.with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in records(deduplicated_df)) == [2, 4]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, ordinary):
    expected = brute_force_clusters(corpus.read_sample_documents(ordinary)).elements()
    results = queries.near_duplicate_groups(spark, ordinary).collect()
    assert sorted(results) == sorted(
        (doc_id, f"{value:016x}", cluster_id) for doc_id, value, cluster_id in expected
    )
