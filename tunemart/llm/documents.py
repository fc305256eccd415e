"""Conventions and helpers shared by all operators on document tables (``doc_id``, ``text``).

* Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
* Rows with the same id and text are one document, and each of them gets that document's result.
* Documents are ordered by id, nulls last. Different texts with the same id are ordered by hash.
* Other columns pass through regardless of name, unless a result column of that name replaces them.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from tunemart.operators.joins import broadcast_if_small

# Composite document key for intermediate tables: two non-null numeric columns, in sort order.
DOC_KEY = ("doc_rank", "doc_variant")

_NULL_ID_RANK = 2**63 - 1


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def key_columns() -> dict[str, Column]:
    """Map each ``DOC_KEY`` column name to its expression."""
    rank = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK))
    variant = xxhash64(col("text").cast("string"), col("doc_id").isNull())
    return dict(zip(DOC_KEY, (rank, variant)))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns, ``doc_id`` and sanitized ``text``."""
    keys = (column.alias(name) for name, column in key_columns().items())
    return docs.select(*keys, "doc_id", sanitized_text().alias("text"))


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it doesn't collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to annotations with at most one row per ``DOC_KEY``, then drop the join key."""
    keyed, key_cols = _with_temp_key(docs)
    joined = keyed.join(
        annotations_df.withColumnsRenamed(dict(zip(DOC_KEY, key_cols))), key_cols, how
    )
    return joined.drop(*key_cols)


def select_distinct_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``DOC_KEY`` in ``keys``.

    Duplicates are dropped map-side, and texts are shuffled only once.
    """
    keyed, key_cols = _with_temp_key(docs)
    row_num_col = get_unused_column_name(keyed, "copy")
    ranked = keyed.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_cols).orderBy(key_cols))
    )
    deduped = ranked.filter(col(row_num_col) == 1)
    return deduped.join(
        keys.select(*DOC_KEY).toDF(*key_cols), key_cols, "left_semi"
    ).drop(row_num_col, *key_cols)


def with_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the ``result`` struct to ``df`` as a top-level column."""
    temp_col = get_unused_column_name(df, "result_fields")
    struct_df = df.withColumn(temp_col, result)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def apply_annotations(
    docs: DataFrame, annotations_df: DataFrame, func: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add the struct fields returned by ``func(sanitized text, annotation)`` to ``docs``.

    ``annotations_df`` must have exactly one column besides ``DOC_KEY``. Missing annotations are
    passed as null.
    """
    (value_col,) = (name for name in annotations_df.columns if name not in DOC_KEY)
    temp_col = get_unused_column_name(docs, "finding")
    joined = join_annotations(
        docs, annotations_df.withColumnRenamed(value_col, temp_col)
    )
    return with_fields(joined, func(sanitized_text(), col(temp_col))).drop(temp_col)


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id`` from the 0/1 values in ``label_col``.

    Nulls and other values are ignored. Documents with conflicting labels are treated as unlabelled.
    """
    value = col(label_col).cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & value.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(value).alias("least"), F.max(value).alias("most")
    )
    return label_ranges.filter("least = most").selectExpr("doc_id", "most = 1 AS label")


def join_labels(docs: DataFrame, resolved_labels: DataFrame) -> DataFrame:
    """Inner join to ``resolve_labels`` output, giving ``doc_id``, sanitized ``text`` and ``label``."""
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return texts.join(broadcast_if_small(resolved_labels), "doc_id")


def sample_by_hash(docs: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` rows by hashing id and text, or all rows if there are at most ``size``."""
    return docs.filter(
        pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1))) < size
    )


def collect_feature(sample: DataFrame, limit: int, feature: Column) -> pa.Array:
    """Collect ``feature`` for at most ``limit`` rows to the driver, in a deterministic order."""
    features = sample.select(
        xxhash64("text", "doc_id").alias("order"), feature.alias("feature")
    )
    return features.orderBy("order").limit(limit).toArrow()["feature"].combine_chunks()


def _with_temp_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    key_cols = [get_unused_column_name(docs, name) for name in DOC_KEY]
    return docs.withColumns(dict(zip(key_cols, key_columns().values()))), key_cols
