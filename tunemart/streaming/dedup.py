"""Deduplicate redelivered rows in a stream."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, however late duplicates arrive. Nulls compare equal.

    The state store holds a SHA-256 digest instead of the full row. Streaming ``dropDuplicates`` has
    no map-side aggregation and would shuffle all duplicates of a row to one task, so each Arrow
    batch is deduplicated first. Only the digests leave the JVM for that step.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(digests: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(digests, digests), np.arange(len(digests)))

    hashed_df = df.withColumn("_digest", _hash_row(df))
    batch_deduplicated_df = hashed_df.filter(
        is_first_in_batch.asNondeterministic()("_digest")
    )
    return batch_deduplicated_df.dropDuplicates(["_digest"]).drop("_digest")


def _hash_row(df: DataFrame) -> Column:
    """Hash a row's values as strings, prefixed by their lengths to keep boundaries unambiguous."""
    # Adding zero normalizes -0.0 to 0.0; they compare equal but cast to different strings.
    string_exprs = [
        f"string(`{name}` + 0)" if dtype == "double" else f"string(`{name}`)"
        for name, dtype in df.dtypes
    ]
    length_exprs = [
        f"string(coalesce(octet_length({expr}), -1))" for expr in string_exprs
    ]
    return F.expr(
        f"unhex(sha2(concat_ws(',', {', '.join(length_exprs + string_exprs)}), 256))"
    )
