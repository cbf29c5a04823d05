import pyarrow.parquet as pq
import pytest

from tests.support import run_duckdb_query
from tillhouse import cli
from tillhouse.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_parameters_are_exposed_as_cli_options(awkward_dir, tmp_path):
    options = [
        "--start",
        "1996-01-01",
        "--end",
        "1997-01-01",
        "--columns",
        "o_orderkey,o_custkey",
    ]
    cli.main(
        [
            "orders_date_extract",
            awkward_dir,
            *options,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    expected_sql = (
        "SELECT o_orderkey, o_custkey FROM orders WHERE year(o_orderdate) = 1996"
    )
    assert pq.read_table(tmp_path / "result").equals(
        run_duckdb_query(awkward_dir, expected_sql)
    )


def test_job_writes_tables_to_output_dir(awkward_dir, tmp_path, capsys):
    cli.main(["daily_revenue_report", awkward_dir, "--output-dir", str(tmp_path)])
    assert "revenue_eur" in capsys.readouterr().out
    assert (tmp_path / "daily_revenue" / "_SUCCESS").exists()
