from datetime import date, timedelta

import pytest

from cardtape import cli
from cardtape.jobs import FOLDER_JOBS, JOBS
from tests.support import add_rows, at, collect_rows, tick


def test_every_job_is_listed_in_help_and_documented():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in (JOBS | FOLDER_JOBS).items()
    )


def test_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    options = parse(
        ["archive_old_ticks", "data", "--keep", "7d", "--as-of", "2024-11-01 06:00"]
    )
    assert (options.keep, options.as_of) == (timedelta(days=7), at("2024-11-01 06:00"))
    options = parse(["matched_card_index", "data", "--base-day", "2024-10-01"])
    assert options.base_day == date(2024, 10, 1)
    with pytest.raises(SystemExit):
        parse(["archive_old_ticks", "data", "--keep", "soon"])


def test_folder_job_requires_job_specific_arguments():
    parse = cli.build_parser().parse_args
    period_args = ["--since", "2024-10-01", "--until", "2024-10-02"]
    options = parse(["fetch_card_prices", "out", "--card", "ada", *period_args])
    assert (options.out_dir, options.card, options.since) == (
        "out",
        "ada",
        at("2024-10-01"),
    )
    with pytest.raises(SystemExit):
        parse(["fetch_card_prices", "out", *period_args])
    options = parse(
        ["serve_stored_reports", "data", "--run-times", "2024-11-01, 2024-11-02 06:00"]
    )
    assert options.run_times == [at("2024-11-01"), at("2024-11-02 06:00")]


def test_job_prints_and_saves_result(spark, tmp_path, capsys):
    data_dir = add_rows(tmp_path, "price_ticks", [tick("2024-10-01", 750)])
    cli.main(["daily_fodder_price", data_dir, "--save", str(tmp_path / "result")])
    assert "750.0" in capsys.readouterr().out
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (date(2024, 10, 1), 750, 1, 1)
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table price_ticks"):
        cli.main(["capture_gaps", str(tmp_path)])
