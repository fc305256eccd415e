"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns or need special quoting.
CONFLICTING_COLUMNS = (
    "doc_rank doc_variant Finding result_fields copy row words start hash shingle label lost "
    "runs content piece size count a.b x`y"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def prose(seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    """Generate a single line of sentences made of random words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(words))


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "x"),
    (9005, "Ünï çödé 𝒜 😀 ΣΑΣ İ 漢字 \x00 é \x1c \x85 " * 9),
    (9006, "a" * 700),
    (9007, prose(9007, 12_000)),
    (9008, prose(9008, 60)),
    (9008, prose(9008, 60)),
    (9009, prose(9009, 60)),
    (9009, prose(9010, 60)),
    (None, prose(9011, 60)),
    (None, prose(9008, 60)),
    (None, None),
    (-5, prose(9012, 60)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    schema = pa.schema([(id_column, pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def create_labels_df(
    spark: SparkSession, label_column: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), (label_column, pa.int32())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(results: Sequence[dict]) -> None:
    assert {row[name] for row in results for name in CONFLICTING_COLUMNS} == {"mine"}


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def sort_distinct_documents(rows: Iterable[Document]) -> list[Document]:
    """Return the distinct documents sorted by ID, with nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0]))


def read_sample_table(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def read_sample_documents(folder: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"]) for row in read_sample_table(folder, "documents")
    ]


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def held_out_f1(
    results: Sequence[dict], folder: str, label_column: str, pos_label: int
) -> float:
    """Compute the F1 score for ``pos_label`` on the labelled, held-out documents."""
    true_labels = {
        row["doc_id"]: row[label_column] for row in read_sample_table(folder, "labels")
    }
    pairs = [
        (row["predicted"] == pos_label, true_labels[row["doc_id"]] == pos_label)
        for row in results
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    return 2 * sum(map(all, pairs)) / sum(map(sum, pairs))


def find_true_spans(flags: Iterable[bool]) -> list[dict]:
    """Return the half-open span of each run of consecutive true values in ``flags``."""
    spans = []
    for index, flag in enumerate(flags):
        if flag and spans and spans[-1]["end"] == index:
            spans[-1]["end"] += 1
        elif flag:
            spans.append({"start": index, "end": index + 1})
    return spans
