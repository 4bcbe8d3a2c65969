"""Test reports on small synthetic datasets against hand-calculated results."""

import pytest

from rostermart.plans.attendance.absence import absence_disruption_scores
from rostermart.plans.loading.facts import retry_dropped_facts
from rostermart.plans.organisation.careers import promotion_rates
from rostermart.plans.payroll.audits import payroll_cost_bridge
from rostermart.plans.payroll.equity import gender_pay_quartiles, median_pay_gap
from rostermart.plans.quality.loaded_star import (
    check_employee_history,
    snapshot_placement_audit,
)
from rostermart.plans.quality.source_data import delivery_profile
from rostermart.plans.tiles import people_tiles, trend_tiles
from tests.five_employees import ATTENDANCE, EMPLOYEES, PAYROLL, TRANSFER
from tests.support import day, rows_of, write_extracts


def staff(**columns):
    """Build long-serving employee records from parallel lists of column values."""
    rows = (dict(zip(columns, values)) for values in zip(*columns.values()))
    return [
        {**EMPLOYEES[0], "employee_id": f"E{i}", "country": "Chile", **overrides}
        for i, overrides in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def firm(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("firm"), [*EMPLOYEES, TRANSFER], PAYROLL, ATTENDANCE
    )


@pytest.fixture(scope="module")
def shrinking_firm(tmp_path_factory):
    """Write extracts for four employees: one leaves in July 2023, one in January 2024, and pay rises 10% in 2024."""
    payments = [
        {
            **PAYROLL[4],
            "payroll_id": pay_date,
            "pay_date": pay_date,
            "monthly_salary_usd": salary,
        }
        for pay_date, salary in [("2023-05-31", 100), ("2024-05-31", 110)]
    ]
    employees = staff(termination_date=[None, None, "2023-07-10", "2024-01-10"])
    return write_extracts(tmp_path_factory.mktemp("shrinking"), employees, payments)


def test_rolling_windows_include_prior_year(spark, shrinking_firm):
    exits = rows_of(
        people_tiles.rolling_exits_by_category(spark, shrinking_firm),
        "month_end",
        "terminations_12m",
    )
    assert [count for _, count in exits] == [2] * 6 + [1] * 6
    mean_headcount = (5 * 4 + 6 * 3 + 2) / 12
    january, *other_months = rows_of(
        people_tiles.rolling_headcount_by_grade(spark, shrinking_firm)
    )
    assert (january, len(other_months)) == (
        (day("2024-01-31"), "G4", pytest.approx(mean_headcount)),
        11,
    )
    january, *other_months = rows_of(
        people_tiles.rolling_attrition_overall(spark, shrinking_firm)
    )
    assert (january, len(other_months)) == (
        (day("2024-01-31"), pytest.approx(2 / mean_headcount)),
        11,
    )


def test_trend_tiles_cover_exactly_the_reporting_year(spark, shrinking_firm):
    changes = rows_of(
        trend_tiles.headcount_change_month_over_month(spark, shrinking_firm),
        "month_start",
        "mom_change",
    )
    assert changes == [
        (day(f"2024-{month:02}-01"), -1 if month == 1 else 0) for month in range(1, 13)
    ]
    assert [
        row[-1] for row in rows_of(trend_tiles.opening_headcount(spark, shrinking_firm))
    ] == [3, 2, 2, 2]
    growth = rows_of(trend_tiles.yearly_pay_growth(spark, shrinking_firm))
    assert growth == [(day("2024-01-01"), "G4", pytest.approx(0.1))]


def test_median_averages_middle_salaries_for_even_sized_group(spark, tmp_path):
    employees = staff(
        gender=["Male", "Male", "Female", "Female"],
        base_salary_usd=[50_000, 100_000, 60_000, 70_000],
    )
    pay_gap_df = median_pay_gap(spark, write_extracts(tmp_path, employees))
    assert rows_of(pay_gap_df) == [
        ("Chile", 2, 2, 75_000, 65_000, pytest.approx(10 / 75))
    ]


def test_equal_salaries_share_the_lower_quartile(spark, tmp_path):
    employees = staff(
        gender=["Male", "Male", "Female", "Female"], base_salary_usd=[10, 20, 20, 40]
    )
    quartiles_df = gender_pay_quartiles(spark, write_extracts(tmp_path, employees))
    assert rows_of(quartiles_df, "quartile", "gender", "share_of_quartile") == [
        (1, "Male", 1),
        (2, "Female", 0.5),
        (2, "Male", 0.5),
        (4, "Female", 1),
    ]


def test_max_risk_score_is_not_binned_with_out_of_range_values(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path, staff(attrition_risk_score=[-1, 0, 90, 100, 999])
    )
    bins_df = people_tiles.risk_score_histogram(spark, extracts_dir).where(
        "employees > 0"
    )
    assert rows_of(bins_df, "bin_no", "employees") == [(0, 1), (1, 1), (10, 2), (11, 1)]


def test_cost_bridge_reconciles_month_over_month_change(spark, firm):
    february_df = (
        payroll_cost_bridge(spark, firm)
        .where("month_start = '2024-02-01'")
        .drop("month_start")
    )
    # In Risk, E9 is paid only in January, and E3 has a gross amount only in February.
    assert rows_of(february_df) == [
        ("Risk", 1000, 5250, -1000, 0, 0, 5250),
        ("Treasury", 15_500, 0, 0, 0, -500, 15_000),
    ]


def test_placement_audit_flags_department_mismatch_in_pre_transfer_snapshots(
    spark, firm
):
    audit_rows = rows_of(
        snapshot_placement_audit(spark, firm),
        "month_end",
        "in_other_department",
        "in_other_grade",
    )
    assert [row[1:] for row in audit_rows] == [(1, 0)] * 5 + [(0, 0)] * 7


def test_valid_employee_history_passes_all_checks(spark, firm):
    assert set(
        rows_of(
            check_employee_history(spark, firm), "checked_versions", "failed_versions"
        )
    ) == {(6, 0)}


def test_retry_loads_payments_for_late_arriving_employees(spark, firm):
    counts_df = retry_dropped_facts(spark, firm).where(
        "fact_name = 'fact_payroll_monthly'"
    )
    assert rows_of(counts_df, "moment", "lost_employee", "loaded_rows") == [
        ("after", 1, 6),
        ("before", 7, 0),
    ]


def test_delivery_profile_counts_duplicates_corrections_and_late_records(
    spark, tmp_path
):
    redelivered = [PAYROLL[0], PAYROLL[1], PAYROLL[1], {**PAYROLL[2], "pay_date": None}]
    extracts_dir = write_extracts(
        tmp_path,
        payroll=[
            PAYROLL[0],
            *({**row, "load_date": "2024-02-29"} for row in redelivered),
        ],
    )
    assert [row[2:] for row in rows_of(delivery_profile(spark, extracts_dir))] == [
        (1, 0, 1, 0, 0, 0),
        (4, 1, 2, 1, 1, 1),
    ]


def test_absence_disruption_score_matches_bradford_factor(spark, tmp_path):
    records = [
        {**record, "attendance_code": code} for record, code in zip(ATTENDANCE, "AAPAP")
    ]
    assert rows_of(
        absence_disruption_scores(spark, write_extracts(tmp_path, attendance=records))
    ) == [("E1", 2, 3, 12)]


def test_promotion_rates_include_only_full_year_employees(spark, tmp_path):
    before = staff(job_grade=["G4", "G4"], load_date=["2023-12-31"] * 2)
    after = staff(job_grade=["G5", "G3", "G9"], load_date=["2024-06-30"] * 3)
    assert rows_of(
        promotion_rates(spark, write_extracts(tmp_path, before + after))
    ) == [("G4", "Male", 2, 1, 0.5)]
