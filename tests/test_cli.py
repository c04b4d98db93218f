"""Test that the CLI passes typed options to a job and saves or prints its result."""

from datetime import date

import pytest

from pricewright import cli
from pricewright.catalog import discover_jobs
from pricewright.sources.tables import read_stored_table
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import day, utc_datetime, series, write_tables


def test_options_are_parsed_as_job_parameter_types():
    options = "--assets A B --listing-days A=2024-01-03 --as-of 2024-05-01T02:00 --last-year 2024"
    parsed = cli.build_parser(discover_jobs()).parse_args(
        ["stock_annual_returns", "in", *options.split()]
    )
    assert parsed.assets == ["A", "B"]
    assert parsed.listing_days == {"A": date(2024, 1, 3)}
    assert parsed.as_of == utc_datetime("2024-05-01 02:00")
    assert (parsed.first_year, parsed.last_year) == (2020, 2024)


def test_column_mapping_is_parsed_from_key_value_pairs():
    options = ["foreign_lake_takeover", "in", "--columns", "Coin=asset", "Note="]
    assert cli.build_parser(discover_jobs()).parse_args(options).columns == {
        "Coin": "asset",
        "Note": "",
    }


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_result_is_saved_and_printed(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = write_tables(tmp_path, crypto_daily=series("COIN", [100, 104, 108, 200]))
    cli.main(
        [
            "box_periods",
            data_dir,
            "--band-pct=4.5",
            "--min-days=2",
            f"--save-to={tmp_path}/t",
        ]
    )
    assert collect_sorted_tuples(read_stored_table(spark, f"{tmp_path}/t")) == [
        ("COIN", day(1), day(3), 3)
    ]
    assert "COIN" in capsys.readouterr().out
