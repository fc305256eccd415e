"""End-to-end tests for the corpus jobs, covering the CLI and query plans."""

import pyarrow.parquet as pq
import pytest

from tests.support import get_final_plan
from tunemart.llm import queries
from tunemart.llm.__main__ import main


def test_job_runs_from_command_line(spark, ordinary, tmp_path):
    main(["repetition_verdicts", ordinary, str(tmp_path / "verdicts")])
    n_documents = pq.read_metadata(f"{ordinary}/documents.parquet").num_rows
    assert len(pq.read_table(tmp_path / "verdicts")) == n_documents


@pytest.mark.parametrize(
    "job",
    [queries.repetition_verdicts, queries.quality_scores, queries.document_languages],
)
def test_scores_texts_in_single_pass_without_shuffle(spark, ordinary, job):
    plan = get_final_plan(job(spark, ordinary))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_invalid_utf8_decodes_to_replacement_characters(spark, tmp_path):
    # The 0xFF byte is deliberately invalid UTF-8.
    corrupt_docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    corrupt_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        queries.repeated_lines_removed(spark, str(tmp_path)).first().text == "a\ufffdb"
    )
