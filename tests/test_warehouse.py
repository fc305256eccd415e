from dataclasses import replace
from pathlib import Path

import pytest
from tunemart.session import default_settings
from tunemart.sinks.folders import Folder
from tunemart.sinks.scratch import materialize, workspace
from tunemart.tables import Table

NUMBERS_TABLE = Table("numbers", "id bigint")
BATCHED_TABLE = replace(NUMBERS_TABLE, name="batches", batched=True)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_workspace_keeps_only_latest_iteration_and_cleans_up_on_exit(spark):
    with workspace(spark) as scratch:
        df, files = spark.range(1, numPartitions=1), []
        for _ in range(3):
            df = scratch.advance(df.selectExpr("id + 1 AS id"))
            files += [Path(file.removeprefix("file:")) for file in df.inputFiles()]
        assert ids(df) == [3] and [file.exists() for file in files] == [
            False,
            False,
            True,
        ]
    assert not files[-1].exists()


def test_discard_rejects_folder_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()


def test_overlapping_default_settings_are_unset_when_last_context_exits(spark):
    conf_key = "spark.sql.parquet.outputTimestampType"
    defaults = {
        conf_key: "TIMESTAMP_MILLIS",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    first_context = default_settings(spark, defaults)
    second_context = default_settings(spark, defaults)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert [spark.conf.get(setting) for setting in defaults] == [
            "TIMESTAMP_MILLIS",
            "UTC",
        ]
    assert spark.conf.get(conf_key, None) is None
