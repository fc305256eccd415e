"""End-to-end tests for the five-stage pipeline. The toxic term and all other text are synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    create_labels_df,
    prose,
    records,
)

PASSAGE = prose(1_001, 63)
ITEM = prose(1_002, 30)
LONG = prose(1_003, 4_000)
CLEAN_DOCUMENTS = [(n, prose(n, 80)) for n in range(200)]
TOXIC_DOCUMENTS = [(n, f"{prose(n, 80)} zorgle") for n in range(200, 260)]
INJECTED_DOCUMENTS = [
    (300, LONG),
    (301, LONG),
    (302, f"{LONG} more"),
    (303, f"{prose(303, 200)}\n{PASSAGE}"),
    (304, f"{PASSAGE}\n{prose(304, 200)}"),
    (305, f"{prose(305, 200)} {ITEM}"),
]


def write_tables(spark, tables_dir: Path, rows) -> str:
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    labels = [(n, int(n >= 200)) for n in range(0, 260, 2)]
    tables = {
        "documents": corpus.with_clashing_columns(docs),
        "labels": create_labels_df(spark, "toxic", labels),
        "benchmark": create_documents_df(spark, [(1, ITEM)], "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    tables_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS,
    )
    output_dir = str(tmp_path / "output")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name in stage_names]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tables_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    packed = records(corpus_pipeline.run(spark, tables_dir, output_dir))

    stage_dfs = [spark.read.parquet(f"{tables_dir}/documents.parquet")]
    for name in stage_names[:-1]:
        stage_dfs.append(
            spark.read.parquet(f"{output_dir}/{name}", recursiveFileLookup=True)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    stage_docs = [{row["doc_id"]: row for row in records(df)} for df in stage_dfs]
    assert [
        before.keys() - after.keys()
        for before, after in zip(stage_docs, stage_docs[1:])
    ] == [
        dict(TOXIC_DOCUMENTS).keys(),
        {301, 302, 9002, 9003},
        set(),
        {305},
    ]
    for doc_id, text in [
        *CLEAN_DOCUMENTS,
        INJECTED_DOCUMENTS[3],
        (304, prose(304, 200)),
    ]:
        assert (stage_docs[-1][doc_id]["text"], stage_docs[-1][doc_id]["n_chars"]) == (
            text,
            len(text),
        )
    assert {chunk["doc_id"] for chunk in packed} == stage_docs[-1].keys()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
