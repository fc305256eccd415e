import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import (
    as_tuples,
    run_sql,
    settings,
)
from tunemart.plans import queries, sql
from tunemart.tables import ARTISTS, SONGS, USERS

NUM_BUCKETS = 4


def read_sort_keys(path, table) -> list[list]:
    """Read each row's sort key from a Parquet file, encoded so that nulls sort first."""
    rows = as_tuples(pq.read_table(path, columns=list(table.sort_by)))
    return [[(value is not None, value) for value in row] for row in rows]


def test_largest_bucket_size_is_at_least_max_key_frequency(spark, odd):
    facts = run_sql(odd, sql.FACTS)
    skew_stats = queries.distribution_key_skew(spark, odd).collect()
    assert len(skew_stats) == 5
    for key_column, row_count, largest_bucket, skew in skew_stats:
        max_key_frequency = max(Counter(facts[key_column].to_pylist()).values())
        assert max_key_frequency <= largest_bucket < row_count == len(facts)
        assert skew == pytest.approx(64 * largest_bucket / row_count)
