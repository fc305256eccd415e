"""End-to-end CLI tests, from JSON files to reports, on synthetic input with one malformed line."""

import json
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START_MILLIS,
    as_tuples,
    to_log_line,
    make_play_event,
    write_files,
)
from tunemart.__main__ import main
from tunemart.jobs import JOBS, get_job_description
from tunemart.settings import Settings

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def command(spark, tmp_path):
    """Yield a warehouse CLI runner for a small input batch; keyword arguments override settings."""
    song = {"song_id": "S1", "title": "Rain", "artist_id": "A1", "artist_name": "Ana"}
    files = {
        "logs/2024/10/a.json": to_log_line(make_play_event(level="free"))
        + "\n{cut off",
        "songs/A/B/a.json": json.dumps(song),
        "paths.json": (REPO_ROOT / "examples/log_paths.json").read_text(),
    }
    write_files(tmp_path, files)
    input_paths = {
        "log_data": "logs",
        "log_jsonpaths": "paths.json",
        "song_data": "songs",
    }
    defaults = {
        key: str(tmp_path / name)
        for key, name in (input_paths | {"warehouse": "star"}).items()
    }

    def run_command(name: str, *args: str, toml: str = "", **overrides) -> int:
        lines = [
            f"{key} = {json.dumps(value)}"
            for key, value in (defaults | overrides).items()
        ]
        write_files(tmp_path, {"settings.toml": "\n".join([*lines, toml])})
        return main([name, str(tmp_path / "settings.toml"), *args])

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_load_check_append_and_query_warehouse(command, tmp_path, caplog):
    assert [command("reset"), command("load"), command("check", "--fail")] == [0, 0, 0]
    assert "all 10 checks passed" in caplog.text

    duplicate_event = make_play_event(level="free")
    new_event = make_play_event(level="paid", ts=START_MILLIS + 1)
    write_files(
        tmp_path,
        {
            "logs/2024/11/b.json": f"{to_log_line(duplicate_event)}\n{to_log_line(new_event)}"
        },
    )
    assert [command("append"), command("check"), command("check", "--fail")] == [
        0,
        0,
        1,
    ]
    assert "check 'id uniqueness' on songplays found 1 violations" in caplog.text

    statement = """SELECT name, users.level, weekday, count(*) AS plays FROM songplays
                   JOIN artists USING (artist_id) JOIN users USING (user_id)
                   JOIN time USING (start_time) GROUP BY ALL"""
    assert command("sql", statement, "--output", str(tmp_path / "answer")) == 0
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"name": "Ana", "level": "paid", "weekday": "1", "plays": 3}
    ]

    assert (
        main(["job", "top_songs", str(tmp_path / "star"), f"--output={tmp_path}/chart"])
        == 0
    )
    assert pq.read_table(tmp_path / "chart")["plays"].to_pylist() == [2]


def run_query(command, tmp_path, statement: str) -> list[tuple]:
    output_dir = tmp_path / uuid4().hex
    assert command("sql", statement, "--output", str(output_dir)) == 0
    return sorted(as_tuples(pq.read_table(output_dir)), key=repr)


def test_load_supports_multi_record_song_files(command, tmp_path):
    concatenated_json = '{"song_id": "}{"}{"year": "x"}\n {\n"song_id": "S3"}\n'
    write_files(
        tmp_path,
        {"songs/B/many.json": concatenated_json, "songs/bad.json": '{}{"a": NaN}'},
    )
    rejects_query = "SELECT line_no, reason FROM staging_songs_rejects"
    assert command("load") == 0
    assert run_query(command, tmp_path, rejects_query) == [(1, "malformed")] * 2
    assert command("load", multi_record_songs=True) == 0
    assert run_query(command, tmp_path, rejects_query) == [
        (1, "malformed"),
        (2, "bad_number"),
    ]
    assert run_query(command, tmp_path, "SELECT song_id FROM songs") == [
        ("S1",),
        ("S3",),
        ("}{",),
    ]


def test_append_to_z_ordered_warehouse_supports_schema_evolution(command, tmp_path):
    layout = {"buckets": 2, "interleaved": True}
    assert command("load", **layout) == 0
    line = json.dumps({"page": "NextSong", "ts": 1, "client": {"build": "7"}})
    write_files(tmp_path, {"logs/b.json": line})
    field = '{ name = "build", type = "int", path = "$.client.build" }'
    assert command("append", toml=f"extra_log_fields = [{field}]", **layout) == 0
    assert run_query(command, tmp_path, "SELECT build FROM staging_events") == [
        (7,),
        (None,),
    ]
    assert run_query(command, tmp_path, "SELECT count(*) FROM songplays") == [(2,)]
    data_files = [*tmp_path.glob("star/song*/*.parquet")]
    assert data_files and all(
        "z_value" in pq.read_schema(file).names for file in data_files
    )


def test_report_duplicates_withdraw_file_and_erase_user(command, tmp_path, capsys):
    write_files(
        tmp_path, {"logs/again.json": to_log_line(make_play_event(level="paid"))}
    )
    assert [command("load"), command("violations")] == [0, 0]
    assert "level|" in capsys.readouterr().out
    assert command("withdraw", f"file:{tmp_path}/logs/again.json") == 0
    assert run_query(command, tmp_path, "SELECT level FROM songplays") == [("free",)]
    assert command("erase", "1", "2") == 0
    assert run_query(command, tmp_path, "SELECT count(*) FROM songplays") == [(0,)]


def test_rejected_input_is_counted_and_fails_a_strict_run(command, capsys, caplog):
    assert command("validate") == 0
    assert "|events|malformed|    1|" in capsys.readouterr().out
    assert command("run", strict=True) == 1
    assert "a.json, line 2: malformed" in caplog.text


def test_example_settings_are_valid():
    assert (
        Settings.from_file(str(REPO_ROOT / "examples/warehouse.toml")).database
        == "music"
    )


def test_help_and_docs_describe_every_job(capsys, monkeypatch):
    monkeypatch.setenv("COLUMNS", "200")
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    for listing in (capsys.readouterr().out, (REPO_ROOT / "docs/jobs.md").read_text()):
        assert all(
            name in listing and get_job_description(job) in listing
            for name, job in JOBS.items()
        )
