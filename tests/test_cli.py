from __future__ import annotations

from datetime import date

from lapledger import cli
from lapledger.jobs import JOBS
from lapledger.sources.csv_files import read_csv
from tests.support import to_multiset


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(job.__doc__ and name in help_text for name, job in JOBS.items())


def test_job_parameters_are_parsed_as_typed_options():
    parse = cli.build_parser().parse_args
    assert parse(["avg_start_by_track", "in", "--since", "2020-02-03"]).since == date(
        2020, 2, 3
    )
    assert parse(["search_drivers", "in", "--numbers", "1", "2"]).numbers == ["1", "2"]
    assert parse(["race_roster", "in", "--race-id", "7"]).race_id == 7
    assert parse(["merge_teams", "in"]).out_dir is None


def test_job_prints_rows_and_failed_validation_sets_exit_code(
    spark, data_dirs, out_dir, capsys
):
    assert cli.main(["team_points", data_dirs["small"], "--show", "3"]) == 0
    assert "team_name" in capsys.readouterr().out
    args = [
        "validate_warehouse",
        data_dirs["odd"],
        "--out-dir",
        out_dir,
        "--stop-on-failure",
    ]
    assert cli.main(args) == 1


def test_saves_full_report_as_parquet_and_csv(spark, data_dirs, out_dir):
    base_args = ["finish_positions", data_dirs["odd"], "--save-to"]
    assert cli.main([*base_args, f"{out_dir}/parquet"]) == 0
    assert cli.main([*base_args, f"{out_dir}/csv", "--save-as", "csv"]) == 0
    report = JOBS["finish_positions"](spark, data_dirs["odd"])
    assert to_multiset(spark.read.parquet(f"{out_dir}/parquet")) == to_multiset(report)
    assert to_multiset(read_csv(spark, f"{out_dir}/csv", report.schema)) == to_multiset(
        report
    )
