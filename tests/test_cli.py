import json
from datetime import date
from pathlib import Path

import pytest

from holdfast import cli
from holdfast.plans.warehouse.star import DIM_NOTIFICATION_TYPE, Warehouse
from tests.support import collect_sorted_tuples, write_sources


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert [name for name in cli.get_jobs() if f"| `{name}` |" not in jobs_doc] == []


def test_cli_options_match_job_parameters():
    options = cli.build_parser().parse_args(
        [
            "inactivity_spells",
            "--data-dir",
            "d",
            "--as-of",
            "2025-02-03",
            "--idle-days",
            "5",
        ]
    )
    assert (options.data_dir, options.as_of, options.idle_days) == (
        "d",
        date(2025, 2, 3),
        5,
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["gold_load", "--data-dir", "d"])


@pytest.mark.parametrize(
    "load", ["gold_load", "simple_load", "catch_up_load", "tiered_load"]
)
def test_load_jobs_support_merge_spellings_flag(spark, tmp_path, monkeypatch, load):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    notifications = [
        {"notification_type": spelling} for spelling in ("tip", "tip", "Tip ")
    ]
    input_dir = write_sources(tmp_path / "in", notifications=notifications)
    warehouse_dir = str(tmp_path / "star")
    options = ["--data-dir", input_dir, "--output", warehouse_dir, "--merge-spellings"]
    if load == "tiered_load":
        options += [
            "--cold-output",
            str(tmp_path / "cold"),
            "--first-live-month",
            "202506",
        ]
    cli.main([load, *options])
    types_df = Warehouse(spark, warehouse_dir)[DIM_NOTIFICATION_TYPE].read()
    assert collect_sorted_tuples(types_df, "notification_type") == [("tip",)]


def test_runs_job_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    input_dir = write_sources(tmp_path / "in", users=[{}, {}])
    path_args = [
        "--data-dir",
        input_dir,
        "--output",
        str(tmp_path / "out"),
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["reload_users", *path_args, "--format", "json"])
    saved_json = "".join(
        part.read_text() for part in (tmp_path / "result").glob("*.json")
    )
    assert json.loads(saved_json) == {
        "outcome": "appended",
        "rows_before": 0,
        "rows_after": 2,
    }
