"""Compare quantiles, sketches, samples and models with exact or brute-force results."""

import math
import random
from collections import Counter
from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from rostermart.operators.clustering import cluster
from rostermart.operators.distribution import exact_quantiles, add_preceding_aggregate
from rostermart.operators.regression import (
    compute_cell_moments,
    compute_mean_residuals,
    solve_normal_equations,
)
from rostermart.plans.payroll.audits import payroll_audit_sample
from rostermart.plans.payroll.equity import adjusted_pay_gap
from rostermart.plans.payroll.estimates import (
    PERCENTILES,
    approx_distinct_employees,
    approx_pay_percentiles,
)
from rostermart.plans.plain_sql import with_shared_ctes
from rostermart.plans.predictions.exit_model import attrition_prediction
from rostermart.plans.predictions.working_patterns import (
    SHARE_FEATURE_CODES,
    attendance_segments,
)
from tests.support import assert_same_rows, make_df, rows_of, run_sql, write_extracts


@pytest.fixture(params=["ordinary", "messy"])
def data_dir(request, data_root, messy_dir):
    return str(data_root / "sf0.01") if request.param == "ordinary" else messy_dir


def run_exact_query(data_dir, query):
    return run_sql(data_dir, with_shared_ctes(query))


def test_exact_quantiles_match_sorted_reference(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([7, rng.randrange(-9000, 9000)]) for _ in range(size)]
        for size in (1, 2, 4, 5, 999)
    }
    df = make_df(
        spark,
        "size int, value int",
        [(size, value) for size, values in groups.items() for value in values],
    )
    quantiles = {"low": Fraction(1, 10), "high": Fraction(3, 4), "top": Fraction(1)}
    assert rows_of(exact_quantiles(df, ["size"], "value", quantiles)) == [
        (
            size,
            size,
            *(sorted(values)[math.ceil(q * size) - 1] for q in quantiles.values()),
        )
        for size, values in groups.items()
    ]


def test_running_max_carries_across_blocks(spark):
    values = random.Random(4).sample(range(100), 40)
    df = make_df(
        spark,
        "team int, place int, value int",
        [(1, i, value) for i, value in enumerate(values)],
    )
    max_df = add_preceding_aggregate(
        df, ["team"], "place", "value", "best", F.max, greatest, block_width=3
    )
    assert rows_of(max_df, "place", "best") == [
        (i, max(values[:i], default=None)) for i in range(40)
    ]


def test_approx_distinct_counts_are_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    expected = run_exact_query(
        data_dir,
        """SELECT month_start, department, count(*), count(DISTINCT employee_id)
           FROM (SELECT *, date_trunc('month', pay_date)::DATE AS month_start FROM stg_payroll)
           WHERE employee_id IS NOT NULL AND department IS NOT NULL AND year(pay_date) BETWEEN 2015 AND 2030
           GROUP BY CUBE (month_start, department)""",
    )
    for estimated, exact in zip(
        rows_of(approx_distinct_employees(spark, data_dir)),
        rows_of(expected),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert abs(estimated[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT year(pay_date), job_grade, list(gross::DOUBLE ORDER BY gross) FROM payments
           WHERE gross IS NOT NULL AND job_grade IS NOT NULL AND year(pay_date) BETWEEN 2015 AND 2030 GROUP BY ALL""",
    )
    for row, (*keys, amounts) in zip(
        rows_of(approx_pay_percentiles(spark, data_dir)), rows_of(expected), strict=True
    ):
        assert list(row[:3]) == [*keys, len(amounts)]
        for percentile, estimate in zip(PERCENTILES, row[3:], strict=True):
            min_rank = max(math.floor((percentile / 100 - 0.005) * len(amounts)), 1)
            max_rank = min(
                math.ceil((percentile / 100 + 0.005) * len(amounts)) + 1, len(amounts)
            )
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_audit_sample_draws_expected_number_of_distinct_payments_per_stratum(
    spark, data_dir
):
    population = run_exact_query(
        data_dir,
        """SELECT payroll_id, month_start, department, employee_id, net_pay_usd,
                  count(*) OVER (PARTITION BY month_start, department) AS size, size / least(size, 25)
           FROM payments WHERE year(pay_date) = 2024""",
    )
    population, sample = rows_of(population), rows_of(
        payroll_audit_sample(spark, data_dir)
    )
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[1:3] for row in sample) == {
        row[1:3]: min(row[5], 25) for row in population
    }


def test_audit_sample_depends_on_seed_but_not_row_order(spark, tmp_path):
    payments = [
        {
            "payroll_id": f"P{n:04d}",
            "pay_date": date(2024, 1 + n % 12, 1),
            "load_date": "2025-01-01",
        }
        for n in range(6000)
    ]
    ordered_dir = write_extracts(tmp_path / "forwards", payroll=payments)
    reversed_dir = write_extracts(tmp_path / "backwards", payroll=payments[::-1] * 2)
    sample = rows_of(payroll_audit_sample(spark, ordered_dir))
    assert sample == rows_of(payroll_audit_sample(spark, reversed_dir))
    assert (
        len(
            set(sample) & set(rows_of(payroll_audit_sample(spark, ordered_dir, seed=2)))
        )
        < len(sample) / 5
    )
    assert 2600 < np.mean([int(row[0][1:]) for row in sample]) < 3400


def test_adjusted_pay_gap_matches_dense_least_squares_fit(spark, data_dir):
    staff = run_exact_query(
        data_dir,
        """SELECT gender, job_grade, department, region_name, DATE '2024-12-31' - hire_date AS tenure,
                  ln(base_salary_usd) AS pay
           FROM staff WHERE base_salary_usd > 0""",
    ).to_pandas()
    design = (
        pd.get_dummies(staff.drop(columns=["gender", "pay"]), dummy_na=True)
        .assign(constant=1)
        .to_numpy(float)
    )
    staff["residual"] = (
        staff.pay - design @ np.linalg.lstsq(design, staff.pay, rcond=None)[0]
    )
    staff["lead"] = staff.pay - staff.pay.mean()
    expected = [
        (
            None if pd.isna(gender) else gender,
            len(grp),
            math.exp(grp.lead.mean()),
            math.exp(grp.residual.mean()),
        )
        for gender, grp in staff.sort_values("gender", na_position="first").groupby(
            "gender", dropna=False, sort=False
        )
    ]
    assert_same_rows(rows_of(adjusted_pay_gap(spark, data_dir)), expected)


def test_residuals_with_collinear_terms_match_dense_fit(spark):
    rng = random.Random(8)
    # Each team belongs to one unit, so the unit terms are collinear with the team terms.
    teams = [rng.choice([None, *range(30)]) for _ in range(400)]
    employees = [
        (
            rng.choice("ab"),
            team,
            team and team % 3,
            rng.randrange(9000),
            rng.gauss(11, 1),
        )
        for team in teams
    ]
    df = make_df(
        spark, "side string, team int, unit int, tenure int, pay double", employees
    )
    moments_df = compute_cell_moments(df, ["team", "unit", "side"], "tenure", "pay")
    pdf = df.toArrow().to_pandas()
    design = pd.get_dummies(
        pdf[["team", "tenure"]], columns=["team"], dummy_na=True
    ).to_numpy(float)
    pdf["residual"] = pdf.pay - design @ np.linalg.lstsq(design, pdf.pay, rcond=None)[0]
    expected = [
        (side, len(grp), grp.pay.mean(), grp.residual.mean())
        for side, grp in pdf.groupby("side")
    ]
    assert_same_rows(
        rows_of(compute_mean_residuals(moments_df, ["team", "unit"], "side")), expected
    )


def test_solver_raises_when_stalled(spark):
    inconsistent = [
        ("a", "a", 1.0, 1.0),
        ("a", "b", 1.0, None),
        ("b", "a", 1.0, None),
        ("b", "b", 1.0, -1.0),
    ]
    with pytest.raises(ArithmeticError, match="stalled"):
        solve_normal_equations(
            make_df(
                spark,
                "term string, other string, weight double, target double",
                inconsistent,
            )
        )


def test_employees_are_assigned_to_nearest_centroid(spark, data_dir):
    segments = attendance_segments(spark, data_dir)
    shares_sql = ", ".join(
        f"count(*) FILTER (attendance_code = '{code}') / count(*)"
        for code in SHARE_FEATURE_CODES.values()
    )
    expected = run_exact_query(
        data_dir,
        f"""SELECT employee_id, {shares_sql} FROM attendance_records
            WHERE employee_id IS NOT NULL AND year(attendance_date) = 2024 GROUP BY 1 HAVING count(*) >= 20""",
    )
    assert_same_rows(rows_of(segments.drop("segment")), rows_of(expected))

    pdf = segments.toArrow().to_pandas()
    centroids = pdf.groupby("segment")[list(SHARE_FEATURE_CODES)].mean()
    distances = (
        (pdf[list(SHARE_FEATURE_CODES)].to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.98


@pytest.mark.parametrize(
    "points", [[], [0.5], [0.0, 0.0, 1.0], [0.0] * 500 + [0.001, 0.002, 1.0]], ids=len
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, points):
    assignments = set(
        rows_of(
            cluster(
                make_df(spark, "x double", [(x,) for x in points]), ["x"], 4, 1, "group"
            )
        )
    )
    assert (
        len(assignments) == len({label for _, label in assignments}) == len(set(points))
    )


def test_clusters_are_independent_of_partitioning(spark):
    rng = random.Random(6)
    points = make_df(
        spark, "x double, y double", [(rng.random(), rng.random()) for _ in range(300)]
    )
    baseline, repartitioned = (
        rows_of(cluster(points.repartition(n), ["x", "y"], 4, 1, "group"))
        for n in (1, 7)
    )
    assert baseline == repartitioned


def auc(scores, labels):
    """Return the ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_attrition_prediction_generalizes_to_holdout_year_without_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")

    def build_latest_sql(as_of):
        return f"""(FROM employee_rows WHERE load_date <= '{as_of}'
                    QUALIFY load_date = max(load_date) OVER (PARTITION BY employee_id))"""

    def build_active_sql(as_of):
        return f"(FROM {build_latest_sql(as_of)} WHERE hire_date <= '{as_of}' AND termination_date IS NULL)"

    risk = "if(attrition_risk_score BETWEEN 0 AND 100, attrition_risk_score, 50)"
    baseline = run_exact_query(
        data_dir,
        f"SELECT employee_id, {risk} AS risk FROM {build_active_sql('2023-12-31')}",
    ).to_pandas()
    ((training_rate,),) = rows_of(
        run_exact_query(
            data_dir,
            f"""SELECT count(*) FILTER (year(later.termination_date) = 2023) / count(*)
                FROM {build_active_sql('2023-01-01')} JOIN {build_latest_sql('2023-12-31')} later USING (employee_id)""",
        )
    )
    full_df = attrition_prediction(spark, data_dir)
    scored = (
        full_df.toArrow()
        .to_pandas()
        .merge(baseline, how="outer", validate="one_to_one")
    )
    assert len(scored) == len(baseline) and scored.exit_probability.between(0, 1).all()
    assert (
        auc(scored.exit_probability, scored.left_in_2024)
        >= auc(scored.risk, scored.left_in_2024) - 0.02
    )
    assert abs(scored.exit_probability.mean() - training_rate) <= 0.03

    training_data = run_exact_query(
        data_dir, "FROM stg_employee_master WHERE load_date <= '2023-12-31'"
    )
    pq.write_table(training_data, tmp_path / "stg_employee_master.parquet")
    no_holdout_df = attrition_prediction(spark, str(tmp_path))
    assert_same_rows(
        rows_of(no_holdout_df.drop("left_in_2024")),
        rows_of(full_df.drop("left_in_2024")),
        tolerance=1e-6,
    )


def test_attrition_prediction_handles_empty_training_set(spark, tmp_path):
    employees = [
        {"employee_id": "E1", "hire_date": "2023-06-01", "load_date": "2023-06-01"}
    ]
    ((_, probability, has_left),) = rows_of(
        attrition_prediction(spark, write_extracts(tmp_path, employees))
    )
    assert 0 <= probability <= 1 and not has_left


def test_saving_model_preserves_earlier_models(spark, tmp_path):
    extracts_dir = write_extracts(tmp_path / "extracts")
    for _ in range(2):
        attrition_prediction(spark, extracts_dir, model_dir=str(tmp_path / "models"))
    assert len(list((tmp_path / "models").glob("exits-2023-*"))) == 2
