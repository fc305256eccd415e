"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. Every stage except
the last preserves its input schema, including any extra columns. Null text is treated as empty,
null IDs sort last, the second stage deduplicates identical rows, and empty input produces empty
output.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tunemart.llm import decontamination, line_dedup, packing, queries, simhash
from tunemart.session import build_session
from tunemart.sinks.folders import Folder
from tunemart.sinks.scratch import create_scratch_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the confirmed examples in ``docs`` and drop toxic documents."""
    return queries.toxicity_model(docs, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, drop documents this empties, and update ``n_chars``."""
    return line_dedup.deduplicate_text(docs, length_column="n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    chunks = queries.token_pieces(docs)
    packed = packing.pack(
        chunks, queries.SEQUENCE_TOKENS, max_padding=queries.MAX_PADDING
    )
    checksummed = packing.trim_pieces(packed).withColumn("ids_crc32", crc32("ids"))
    return checksummed.select(*queries.PIECE_COLUMNS, "ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_lines),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, checkpointing each result to Parquet.

    Results are written under ``output``, which defaults to a shared scratch directory. Completed
    stages are skipped, so an interrupted run resumes when given the same ``output``.
    """
    output = output or create_scratch_folder(spark)
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _run_checkpointed_stage(
            Folder(spark, f"{output}/{name}"), spark, stage, docs, sf_dir
        )
    return docs


def _run_checkpointed_stage(
    folder: Folder, spark: SparkSession, stage: Stage, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Run a stage unless it has already completed, then read its checkpointed output.

    Each attempt writes to its own directory. The ``_DONE`` marker records the successful attempt.
    """
    if not folder.holds("_DONE"):
        attempt_id = uuid4().hex
        stage(spark, docs, sf_dir).write.parquet(f"{folder.location}/{attempt_id}")
        folder.write_text("_DONE", attempt_id)
    return spark.read.parquet(f"{folder.location}/{folder.read_text('_DONE')}")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the folder for the stages' results")
    args = parser.parse_args()
    chunks = run(build_session(), args.tables, args.output)
    chunks.selectExpr(
        "count(DISTINCT sequence_id) AS sequences", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
