"""Tests for the CLI and the shared working directory used by jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    START_TS,
    make_edge_case_payments,
    write_stream_file,
    make_payment,
    write_rows,
)
from tillwatch import cli, runtime


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: tillwatch {command}" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, tmp_path, capsys):
    source_path = write_rows(
        tmp_path / "card_txns.parquet", make_edge_case_payments(100)
    )
    cli.main(
        [
            "build-table",
            f"--transactions={source_path}",
            f"--output={tmp_path}",
            "--max-entities=2",
        ]
    )
    assert "n_tracked_users=2," in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/features").filter("is_new_user = 1").count()
        > 30
    )


def test_options_are_passed_to_config_objects(spark, tmp_path, capsys):
    write_stream_file(
        tmp_path / "source",
        [make_payment(1, START_TS), make_payment(2, START_TS + 1, lat=40.1)],
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("source", "output", "checkpoint")
    ]
    cli.main(["stream-alerts", *path_args, "--jump-km=10"])
    assert "[geo_impossible]" in capsys.readouterr().out


def test_query_command_writes_output(spark, tmp_path):
    write_rows(tmp_path / "card_txns.parquet", make_edge_case_payments(100))
    cli.main(
        [
            "query",
            "--name",
            "operations.ingest_stats",
            "--data-dir",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/operations.ingest_stats").first()["n_events"]
        == 100
    )


def test_temp_path_is_under_session_checkpoint_dir(spark):
    assert runtime.new_temp_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_without_shared_dir_falls_back_to_temp_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == [shared_dir] and Path(shared_dir).is_dir()
