"""End-to-end tests of the CLI commands in typical workflow order."""

from pathlib import Path

import pytest

from fleetcarbon.cli import main
from fleetcarbon.crosscheck import get_reference_sql
from fleetcarbon.dataset import TripData
from fleetcarbon.plans.analysis import REPORT
from fleetcarbon.plans.reissues import replace_reissued_months
from fleetcarbon.streaming.jobs import MONTHLY_TOTALS, stream_monthly_totals
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.tables import write_landing_files, trip, write_tables


@pytest.fixture
def command(spark, warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def landing(small_city, tmp_path):
    return write_landing_files(small_city, tmp_path / "in")


def test_corrections_persist_after_full_rerun(command, landing, small_city, warehouse):
    assert command("run", "--landing", landing) == 0
    assert command("reissue", "yellow", f"{small_city}/yellow_reissues.parquet") == 0
    assert command("revise", f"{small_city}/emission_revisions.parquet") == 0
    assert command("run", "--landing", landing) == 0
    expected_counts = run_duckdb_sql(
        small_city, get_reference_sql(replace_reissued_months)
    )["n_after"].to_pylist()
    assert warehouse.read("yellow_clean").count() == sum(expected_counts)
    assert "revision_id" in warehouse.read("vehicle_emissions").columns


def test_refresh_accepts_externally_written_raw_tables(spark, command, warehouse):
    write_tables(Path(warehouse.root), yellow_trips=[trip(), trip()])
    assert command("refresh") == 0
    assert TripData(spark, warehouse.root).has_stored_trips
    assert warehouse.read(REPORT).count() == 9


def test_streaming_monthly_totals_match_reference_sql(
    command, landing, small_city, warehouse
):
    for args in (
        ["load"],
        ["monitor"],
        ["stream"],
        ["stream", "--keep", "monthly", "close"],
    ):
        assert command(*args, "--landing", landing) == 0
    assert command("close-year") == 0
    assert_same_rows(
        warehouse.read(MONTHLY_TOTALS),
        run_duckdb_sql(small_city, get_reference_sql(stream_monthly_totals)),
    )


def test_named_query_applies_and_validates_options(spark, small_city, capsys):
    assert main(["list"]) == 0
    assert "decade_monthly_totals" in capsys.readouterr().out
    args = ["query", "decade_monthly_totals", "--warehouse", small_city, "--option"]
    assert main([*args, "last_year=2015"]) == 0
    stdout = capsys.readouterr().out
    assert "|2015|" in stdout and "|2016|" not in stdout
    assert main([*args, "colour=red"]) == 1


def test_query_accepts_year_range(spark, small_city, capsys):
    assert (
        main(
            [
                "query",
                "pickup_year",
                "--warehouse",
                small_city,
                "--first-year",
                "2016",
                "--last-year",
                "2016",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "|2016" in stdout and "|2024" not in stdout
    assert TripData(spark, small_city).rules.first_year == 2024


def test_updates_and_backfills_share_a_warehouse(command, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "tables", yellow_trips=[trip(), trip("2023-12-31 23:00:00")]
    )
    update_args = [
        "update",
        "--landing",
        write_landing_files(data_dir, tmp_path / "in"),
    ]
    update_args += ["--yellow-reissues", f"{data_dir}/yellow_reissues.parquet"]
    for args in (
        update_args,
        ["backfill", "--first-year", 2023, "--last-year", 2023],
        update_args,
    ):
        assert command(*args) == 0
    assert warehouse.read("yellow_transformed").count() == 2
    assert warehouse.read(REPORT).filter("grain = 'month'").first().label == "May"


def test_missing_input_returns_error_exit_code(command, tmp_path, caplog):
    assert command("run", "--landing", tmp_path) == 1
    assert "yellow_tripdata_2024-01.parquet" in caplog.text


def test_sql_command_queries_warehouse_tables(spark, awkward, capsys):
    assert (
        main(
            [
                "sql",
                "SELECT max(co2_grams_per_mile) AS g FROM vehicle_emissions",
                "--warehouse",
                awkward,
            ]
        )
        == 0
    )
    assert "|380|" in capsys.readouterr().out
