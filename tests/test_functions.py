from datetime import date

import pytest
from pyspark.sql.functions import col

from rostermart.functions.arithmetic import null_safe_subtract, safe_divide
from rostermart.functions.dates import date_key, date_from_key, month_ends
from rostermart.functions.people import (
    age_band,
    attrition_category,
    attrition_category_sort,
    grade_level,
)
from tests.support import day, make_df


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate an expression over the `value` column and return a mapping of each input to its result."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values)).select(
        "place", expression
    )
    return dict(zip(values, (row[1] for row in sorted(df.collect()))))


def test_grade_level_parses_only_integers(spark):
    levels = {"G4": 4, "G10": 10, "GG1G2": 12, " G-3 ": -3, "G+7": 7}
    levels |= dict.fromkeys(
        ["G", "GX", "g3", "G1.0", "G 1 2", "G1\n", "G٣", "G99999999999", "", None]
    )
    assert (
        evaluate_expression(spark, "string", list(levels), grade_level("value"))
        == levels
    )


def test_age_band_changes_on_birthday(spark):
    bands = {
        "2000-02-29": "25-34",
        "2000-03-01": "<25",
        "1990-03-01": "25-34",
        "1990-02-28": "35-44",
        "1960-03-01": "55-64",
        "1960-02-28": "65+",
        "2030-01-01": "<25",
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "date", list(bands), age_band("value", date(2025, 2, 28))
        )
        == bands
    )


def test_termination_reasons_map_to_ordered_attrition_categories(spark):
    sort_keys = {
        "Relocation": 1,
        "Mutual Agreement": 2,
        "Retirement": 3,
        "Contract End": 4,
    }
    sort_keys |= dict.fromkeys(["relocation", "Voluntary", "", None])
    assert (
        evaluate_expression(
            spark,
            "string",
            list(sort_keys),
            attrition_category_sort(attrition_category("value")),
        )
        == sort_keys
    )


def test_attrition_categories_can_be_overridden(spark):
    category = attrition_category("value", {"Agreed": ["Mutual Agreement"]})
    expected = {"Mutual Agreement": "Agreed", "Redundancy": None}
    assert evaluate_expression(spark, "string", list(expected), category) == expected


def test_date_keys_round_trip(spark):
    keys = {
        day("1899-12-30"): 18991230,
        day("2024-02-29"): 20240229,
        day("9999-12-31"): 99991231,
        None: None,
    }
    assert evaluate_expression(spark, "date", list(keys), date_key("value")) == keys
    assert evaluate_expression(
        spark, "date", list(keys), date_from_key(date_key("value"))
    ) == {d: d for d in keys}


def test_month_ends_handle_year_boundaries_and_leap_days():
    assert month_ends(date(2023, 12, 15), 3) == [
        day("2023-12-31"),
        day("2024-01-31"),
        day("2024-02-29"),
    ]
    with pytest.raises(ValueError):
        month_ends(date(2024, 1, 1), 0)


def test_safe_arithmetic_handles_nulls_and_division_by_zero(spark):
    pairs = make_df(
        spark, "a int, b int", [(6, 4), (6, None), (None, 4), (None, None), (6, 0)]
    )
    results = pairs.select(
        null_safe_subtract(col("a"), col("b")), safe_divide("a", "b")
    ).collect()
    assert results == [(2, 1.5), (6, None), (-4, None), (None, None), (6, None)]
