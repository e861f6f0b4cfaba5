"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from adloom import cli
from adloom.catalog import jobs
from adloom.plans.exports.jobs import log_level_export
from adloom.sources.tables import Table
from tests.support import collect_sorted_values


def test_every_job_is_listed_with_a_summary(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == sorted(jobs())
    assert all(line.endswith(".") for line in lines[1::2])


def test_export_request_is_parsed_from_json_options():
    request = {
        "layout": {"columns": ["cost"], "renames": {"cost": "spend"}},
        "scope": {"accounts": [7], "start_date": "2025-08-01"},
        "destination": {"kind": "folder", "target": {"path": "/client"}},
    }
    converted = cli.convert_options(log_level_export, {"request": request})["request"]
    assert (converted.scope.accounts, converted.scope.start_date) == (
        (7,),
        date(2025, 8, 1),
    )
    assert (converted.layout.renames, converted.destination.target) == (
        {"cost": "spend"},
        Table("/client"),
    )


def test_job_runs_with_options_from_file_and_command_line(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    (tmp_path / "options.json").write_text(json.dumps({"caps": [1, 2]}))
    arguments = [
        "run",
        "frequency_cap_savings",
        "--source",
        awkward,
        "--options",
        f"{tmp_path}/options.json",
    ]
    cli.main([*arguments, "--set", "caps=7", "--result", f"{tmp_path}/result"])
    assert set(
        collect_sorted_values(spark.read.parquet(f"{tmp_path}/result"), "cap")
    ) == {7}


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["nothing"], "there is no job"),
        (["delivery_gaps", "--set", "colour=red"], "has no option colour"),
        (["delivery_gaps", "--set", "as_of=soon"], "soon"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--source", "anywhere"])
    assert complaint in capsys.readouterr().err
