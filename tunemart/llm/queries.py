"""Corpus processing jobs, each taking a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Jobs that train a model hold out
one fold of the documents and flag it in the output so that accuracy can be evaluated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from tunemart.llm import (
    compression,
    decontamination,
    language,
    line_dedup,
    packing,
    repetition,
    simhash,
    suffix_dedup,
    tokens,
    toxicity,
    warc,
)
from tunemart.sinks.scratch import workspace

SEQUENCE_TOKENS = 4096
MAX_PADDING = 0.005
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

# (number of folds, index of the held-out fold)
_TOXICITY_FOLD = (5, 0)
_QUALITY_FOLD = _LANGUAGE_FOLD = (4, 2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training on confirmed examples and unlabelled text."""
    docs = table(spark, folder, "documents")
    return _select_predictions(
        toxicity_model(docs, folder).score(docs), _TOXICITY_FOLD, TOXICITY_THRESHOLD
    )


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages across all documents, keeping the first occurrence."""
    deduplicated_df = line_dedup.with_deduplicated_text(
        table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated_df.drop("text").withColumnRenamed("kept_text", "text")


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it."""
    return repetition.apply_repetition_rules(
        table(spark, folder, "documents").select("doc_id", "text")
    ).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality by how well it compresses given high- and low-quality text."""
    docs = table(spark, folder, "documents")
    model = compression.fit(
        docs, table(spark, folder, "labels").filter(~_in_fold(*_QUALITY_FOLD))
    )
    return _select_predictions(model.score(docs), _QUALITY_FOLD, QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences, with a checksum for each piece."""
    docs = table(spark, folder, "documents")
    return packing.build_manifest(
        docs, token_pieces, SEQUENCE_TOKENS, MAX_PADDING
    ).select(*PIECE_COLUMNS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents contaminated by a benchmark item and report how much of the item overlaps."""
    docs = table(spark, folder, "documents")
    benchmark_df = table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark_df)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats and checksums after deduplicating 100-byte substrings."""
    return suffix_dedup.remove_duplicate_substrings(
        table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and the share of every detected language."""
    docs = table(spark, folder, "documents")
    is_held_out = _in_fold(*_LANGUAGE_FOLD)
    predictions_df = language.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read the records back."""
    with workspace(spark) as scratch:
        archives = warc.write_archives(table(spark, folder, "pages"), scratch.folder())
        records_df = warc.resolve_revisits(
            warc.read_records(warc.normalise_archives(archives, scratch.folder()))
        )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``folder``, except held-out labels."""
    labels_df = table(docs.sparkSession, folder, "labels")
    return toxicity.fit(docs, labels_df.filter(~_in_fold(*_TOXICITY_FOLD)))


def token_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenise documents into pieces that fit a sequence. The folder defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.tokenize_into_chunks(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string; null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(*fold).alias("held_out"), "score", predicted
    )
