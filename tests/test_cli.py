from os.path import abspath, relpath
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rostermart.cli import main
from rostermart.measures.catalog import MEASURES
from rostermart.plans.catalog import find_jobs, get_job_options, parse_options
from rostermart.streaming.payroll_totals import payroll_totals
from rostermart.warehouse.store import Warehouse
from tests.five_employees import ATTENDANCE, EMPLOYEES, PAYROLL
from tests.support import rows_of, write_extracts


@pytest.fixture
def run(spark, tmp_path_factory):
    """Yield a function that runs a CLI command and returns its output rows."""

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("output") / "rows"
        main([*map(str, args), "--output", str(output_path)])
        return rows_of(pq.read_table(output_path))

    yield run_command
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def extracts(tmp_path):
    return write_extracts(tmp_path / "extracts", EMPLOYEES, PAYROLL, ATTENDANCE)


@pytest.mark.parametrize("written_as", [abspath, relpath])
def test_builds_queries_and_reconciles_warehouse(run, extracts, tmp_path, written_as):
    warehouse_path = written_as(tmp_path / f"hr-mart {written_as.__name__}")
    assert ("fact_headcount_snapshot", 7) in run(
        "build", extracts, warehouse_path, "--snapshot-months", 2
    )
    assert run(
        "sql", warehouse_path, "SELECT sum(terminations) FROM vw_attrition_summary"
    ) == [(1,)]
    measure_rows = run(
        *("measure", warehouse_path, "active_headcount", "total_net_pay.mom_change"),
        *("--by", "department_name", "--where", "year=2024", "month=2", "--total"),
    )
    assert measure_rows == [
        (False, "Risk", 1, 250),
        (False, "Treasury", 2, -500),
        (True, None, 3, -250),
    ]
    reconciliation_rows = run(
        "run", "reconcile_row_counts", extracts, "--warehouse", warehouse_path
    )
    assert ("fact_headcount_snapshot", 7, 0, 0, 0, 0, 7, True) in reconciliation_rows


def test_stream_processes_available_data_and_terminates(spark, extracts, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        pq.read_table(f"{extracts}/stg_payroll.parquet"),
        tmp_path / "inbox" / "1.parquet",
    )
    main(["stream", "payroll_totals", str(tmp_path / "inbox"), str(tmp_path / "mart")])
    assert payroll_totals(Warehouse(spark, str(tmp_path / "mart"))).count() == 4


def test_report_job_rejects_warehouse_option(run, extracts, tmp_path):
    with pytest.raises(SystemExit, match="stores nothing"):
        run("run", "absence_spells", extracts, "--warehouse", tmp_path)


def test_missing_warehouse_raises_instead_of_returning_empty_results(
    run, extracts, tmp_path
):
    missing_path = tmp_path / "nowhere"
    check_args = ["run", "check_primary_keys", extracts, "--warehouse", missing_path]
    for args in (
        ["sql", missing_path, "SELECT 1"],
        ["maintain", missing_path],
        check_args,
    ):
        with pytest.raises(FileNotFoundError, match="no warehouse"):
            run(*args)
    assert not missing_path.exists()


def test_job_accepts_known_options_and_rejects_unknown(run, extracts):
    assert run(
        "run",
        "salary_histogram",
        extracts,
        "--set",
        "as_of=2024-02-10",
        "bins=1",
        "bin_width=70000",
    ) == [
        (0, None, 0, 0),
        (1, 0, 70_000, 2),
        (2, 70_000, None, 2),
    ]
    with pytest.raises(SystemExit, match="no option 'colour'"):
        run("run", "salary_histogram", extracts, "--set", "colour=red")


def test_option_defaults_round_trip_through_parser():
    def format_option(value):
        return (
            ",".join(map(str, value))
            if isinstance(value, tuple)
            else getattr(value, "__name__", str(value))
        )

    for job in find_jobs().values():
        defaults = {
            name: option.default
            for name, option in get_job_options(job).items()
            if option.default is not None
        }
        assert (
            parse_options(
                job, {name: format_option(value) for name, value in defaults.items()}
            )
            == defaults
        )


def test_describe_prints_job_options(capsys):
    main(["describe", "payroll_audit_sample"])
    assert "per_stratum = 25" in capsys.readouterr().out


def test_list_prints_description_for_every_entry(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert {"build_warehouse", "active_headcount", "yoy_change"} <= {
        name for name, _ in entries
    }
    assert all(description.endswith(".") for _, description in entries)


def test_every_job_and_measure_is_documented():
    docs_dir = Path(__file__).parents[1] / "docs"
    for page, names in {"jobs.md": find_jobs(), "data_model.md": MEASURES}.items():
        text = (docs_dir / page).read_text(encoding="utf-8")
        assert [name for name in names if f"| `{name}` |" not in text] == []
