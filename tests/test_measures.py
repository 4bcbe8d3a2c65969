"""Tests for measures on a small dataset, evaluated against both a loaded warehouse and its raw extracts."""

import pytest
from pyspark.sql import functions as F

from rostermart.measures import attendance, headcount, pay
from rostermart.measures.catalog import MEASURES, find_measure
from rostermart.measures.comparisons import (
    MONTH_OVER_MONTH,
    compare_periods,
    current_period,
    mom_change,
    prior_month,
    prior_period,
    yoy_change,
)
from rostermart.measures.evaluation import (
    aggregate_measure,
    evaluate_measures,
    measure_totals,
    alias_measure,
)
from rostermart.schemas import FACT_PAYROLL
from rostermart.warehouse.build import build
from rostermart.warehouse.store import open_star
from tests.five_employees import ATTENDANCE, EMPLOYEES, PAYROLL, TRANSFER
from tests.support import (
    assert_same_rows,
    configured,
    day,
    executed_plan,
    rows_of,
    write_extracts,
)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    extracts_dir = write_extracts(
        tmp_path_factory.mktemp("extracts"), EMPLOYEES, PAYROLL, ATTENDANCE
    )
    return {
        "extracts": extracts_dir,
        "warehouse": build(spark, extracts_dir, None).root.path,
    }


@pytest.fixture(scope="module", params=["extracts", "warehouse"])
def star(request, spark, folders):
    return open_star(spark, folders[request.param])


def check(df, expected):
    assert_same_rows(rows_of(df), expected, tolerance=1e-6)


def test_monthly_headcount(star):
    measures = [
        headcount.active_headcount,
        headcount.new_hires_mtd,
        headcount.terminations_mtd,
        headcount.net_headcount_change,
        headcount.attrition_rate_pct,
        headcount.avg_tenure_years,
    ]
    check(
        evaluate_measures(
            star, measures, ["month"], {"year": 2024, "month": range(1, 5)}
        ),
        [
            (1, 3, 1, None, 1, None, 2.851142),
            (2, 3, None, 1, -1, 1 / 3, 2.930594),
            (3, 2, None, 1, -1, 1 / 2, 2.105479),
            (4, 2, None, None, None, None, 2.187671),
        ],
    )


def test_rolling_measures_include_dates_outside_date_filter(star):
    measures = [
        headcount.avg_active_headcount_12m,
        headcount.terminations_12m,
        headcount.terminations_ytd,
    ]
    months = [day("2024-03-01"), day("2024-12-01"), day("2025-02-01")]
    check(
        evaluate_measures(star, measures, ["month_start"], {"month_start": months}),
        [
            (months[0], 8 / 3, 2, 2),
            (months[1], 26 / 12, 2, 2),
            (months[2], 2.0, 1, None),
        ],
    )
    check(evaluate_measures(star, measures, keep_blank=True), [(None, None, None)])


def test_monthly_payroll(star):
    measures = [
        pay.total_payroll_cost,
        pay.total_net_pay,
        pay.total_overtime_pay,
        pay.total_deductions,
        pay.avg_payroll_per_employee,
        pay.avg_salary_by_grade,
        pay.overtime_pct,
        pay.salary_variance_pct,
    ]
    check(
        evaluate_measures(star, measures, ["month"]),
        [
            (1, 15_500, 16_000, 500, 4500, 5166.666667, 7750, 0.032258, -0.877632),
            (2, 20_250, 15_750, 250, 4500, 6750, 6375, 0.012346, -0.899342),
        ],
    )


def test_pay_gap_baseline_ignores_gender_filter(star):
    check(
        measure_totals(star, [pay.pay_equity_gap_pct], ["gender"]),
        [
            (False, "Female", 2 / 33),
            (False, "Male", 3 / 22),
            (False, "Non-binary", -13 / 33),
            (True, None, -0.065657),
        ],
    )
    check(
        evaluate_measures(star, [pay.pay_equity_gap_pct], where={"gender": "Male"}),
        [(3 / 22,)],
    )


@pytest.mark.parametrize(
    ("where", "signed"),
    [({"gender": "Male"}, -1), ({"employee_id": "E1"}, -1), ({}, 3)],
)
def test_signed_headcount_is_negative_only_for_all_male_scope(star, where, signed):
    check(
        evaluate_measures(star, [headcount.headcount_signed], where=where), [(signed,)]
    )


def test_attribute_filters_only_related_tables(star):
    measures = [
        pay.total_payroll_cost,
        attendance.total_hours,
        headcount.attrition_count,
    ]
    check(
        evaluate_measures(star, measures, where={"grade_name": "G2", "month": 2}),
        [(5250, None, 5)],
    )
    check(
        evaluate_measures(star, measures, ["grade_name"]),
        [("G2", 5250, 40, 5), ("G4", 30_500, 40, 5)],
    )


def test_filters_accept_nulls_and_predicates(star):
    filters = {
        "exit_reason": [None, "Retirement"],
        "base_salary": lambda salary: salary < 90_000,
    }
    check(evaluate_measures(star, [headcount.employee_count], where=filters), [(3,)])
    check(evaluate_measures(star, [headcount.employee_count], where={"gender": []}), [])


def test_totals_are_recomputed_and_can_hide_ratios(star):
    measures = [headcount.active_headcount, headcount.attrition_rate_pct]
    check(
        measure_totals(
            star,
            measures,
            ["month"],
            {"quarter": 1},
            hide=[headcount.attrition_rate_pct],
        ),
        [
            (False, 1, 3, None),
            (False, 2, 3, 1 / 3),
            (False, 3, 2, 1 / 2),
            (True, None, 3, None),
        ],
    )


def test_transfer_counts_twice_by_version_and_once_by_employee_id(spark, tmp_path):
    star = open_star(spark, write_extracts(tmp_path, [*EMPLOYEES, TRANSFER]))
    check(evaluate_measures(star, [headcount.active_headcount], ["year"]), [(2024, 4)])
    check(
        evaluate_measures(
            star, [headcount.active_headcount], ["year"], identity="employee_id"
        ),
        [(2024, 3)],
    )


def test_custom_measure_supports_period_comparisons(star):
    top_pay = aggregate_measure(
        "top_pay", FACT_PAYROLL, "max(if(gender = 'Male', gross_pay, NULL))", ["gender"]
    )
    check(
        compare_periods(star, top_pay, MONTH_OVER_MONTH),
        [
            (day("2024-01-01"), 8500, None, None, None),
            (day("2024-02-01"), 8000, 8500, -500, -500 / 8500),
            (day("2024-03-01"), None, 8000, -8000, -1),
        ],
    )


def test_prior_year_february_includes_leap_day(star):
    february_df = compare_periods(
        star, pay.total_payroll_cost, [prior_period], where={"month": 2}
    )
    check(february_df, [(day("2025-02-01"), 20_250)])


def test_prior_month_at_year_grain_is_previous_december(star):
    check(
        compare_periods(star, headcount.active_headcount, [prior_month], "year"),
        [(day("2025-01-01"), 2)],
    )


def test_missing_prior_value_can_default_to_zero(star):
    change_measures = [
        yoy_change(pay.total_net_pay),
        mom_change(pay.total_net_pay, missing_prior="zero"),
    ]
    check(
        evaluate_measures(
            star, change_measures, where={"month_start": day("2024-01-01")}
        ),
        [(None, 16_000)],
    )


def test_current_period_matches_base_measure_for_all_measures(spark, folders):
    star = open_star(spark, folders["warehouse"])
    query_args = (["quarter_start", "gender"], {"year": 2024})
    wrapped = [
        alias_measure(name, current_period(measure))
        for name, measure in MEASURES.items()
    ]
    check(
        evaluate_measures(star, wrapped, *query_args),
        rows_of(evaluate_measures(star, list(MEASURES.values()), *query_args)),
    )


def test_comparisons_share_one_pruned_fact_scan(spark, folders):
    star = open_star(spark, folders["warehouse"])
    plan = executed_plan(
        compare_periods(
            star, headcount.active_headcount, where={"year": 2024, "quarter": 2}
        )
    )
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and "is_active" in line
    )
    assert (
        "IN (202304,202305,202306,202403,202404,202405,202406)]"
        in scan.partition("PartitionFilters")[2]
    )
    assert "employee_sk" not in scan


def test_date_filter_is_pushed_down_to_extract_scan(spark, folders):
    star = open_star(spark, folders["extracts"])
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            evaluate_measures(star, [pay.total_net_pay], where={"month_key": 202402})
        )
    assert (
        "GreaterThanOrEqual(pay_date,2024-02-01), LessThanOrEqual(pay_date,2024-02-29)"
        in plan
    )


def test_distinct_version_and_employee_counts_avoid_expand(star):
    counts_df = evaluate_measures(
        star, [headcount.active_headcount, headcount.active_employees], ["year"]
    )
    assert "Expand" not in executed_plan(counts_df)
    check(counts_df, [(2024, 3, 3)])


def test_windowed_measure_can_be_evaluated_for_each_day_of_period(star):
    max_ytd = alias_measure(
        "most",
        lambda scope: scope.across("full_date", headcount.terminations_ytd, F.max),
    )
    check(
        evaluate_measures(star, [max_ytd], ["month"], {"year": 2024, "quarter": 1}),
        [(2, 1), (3, 2)],
    )


@pytest.mark.parametrize(
    "mistake",
    [
        lambda star: find_measure("head_count"),
        lambda star: find_measure("active_headcount.last_week"),
        lambda star: evaluate_measures(
            star, [headcount.active_headcount], ["shoe_size"]
        ),
        lambda star: evaluate_measures(star, [attendance.total_hours], ["grade_name"]),
        lambda star: evaluate_measures(star, [pay.total_net_pay, pay.total_net_pay]),
        lambda star: evaluate_measures(
            star, [pay.employees_paid], identity="manager_id"
        ),
        lambda star: compare_periods(star, pay.total_net_pay, grain="fortnight"),
    ],
)
def test_invalid_arguments_raise_value_error(spark, folders, mistake):
    with pytest.raises(ValueError):
        mistake(open_star(spark, folders["extracts"]))
