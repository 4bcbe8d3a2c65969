"""Tests for the CSV readers. All input lines are synthetic, and many are deliberately malformed."""

import gzip
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from rostermart.schemas import (
    DATE,
    EMPLOYEE_FEED,
    HOURS,
    INT,
    PAYROLL_FEED,
    TEXT,
    Feed,
    Field,
)
from rostermart.sources.csv_files import parse_lines, read_lines, read_staging_csv
from rostermart.sources.extracts import Extracts
from tests.support import configured, day, make_df, rows_of, write_csv

FEED = Feed(
    "notes",
    (
        Field("note", TEXT, 5),
        Field("due", DATE),
        Field("hours", HOURS),
        Field("score", INT),
    ),
    "notes",
)

ACCEPTED_LINES = {
    "a,2024-02-29,1.5,-7": ("a", day("2024-02-29"), Decimal("1.50"), -7),
    ",,,": (None, None, None, None),
    '"",  ,"  ",': (None, None, None, None),
    ' a       ,"2024-01-01 ",8 ,007': (" a", day("2024-01-01"), Decimal("8.00"), 7),
    '"a,""b"  ,,1.005,': ('a,"b', None, Decimal("1.01"), None),
    '"""",,-1.005,': ('"', None, Decimal("-1.01"), None),
    "#\\é😀\t,,999.994,2147483647": ("#\\é😀\t", None, Decimal("999.99"), 2147483647),
    f"b,,{'0' * 50}1.00{'4' * 50},": ("b", None, Decimal("1.00"), None),
}

REJECTED_LINES = {
    "skipped": ["", "    "],
    "bad_shape": [
        "a,,",
        "a,,,,",
        '"a,,,',
        'a"b,,,',
        '"a"b,,,',
        ' "a",,,',
        '"' + "x" * 50_000 + ",,,",
    ],
    "bad_value": [
        "note,due,hours,score",
        "toolong,2025-02-30,,",
        *(
            f"a,{due},,"
            for due in (
                "31/01/2025",
                "2025-1-31",
                " 2025-01-31",
                "2025-01-31T00",
                "0000-01-01",
            )
        ),
        *(
            f"a,,{hours},"
            for hours in (
                "N/A",
                "$1.00",
                "+1",
                "1.",
                ".5",
                "1e2",
                " 1",
                "999.995",
                "9" * 50,
            )
        ),
        *(f"a,,,{score}" for score in ("1.0", "2147483648")),
    ],
    "too_long": ["sixsix,,,", '"' + 'x""' * 20_000 + '",,,'],
}


def parsed(spark, lines):
    lines_df = make_df(
        spark,
        "file_name string, line_no int, line_text string",
        (("f", 2, line) for line in lines),
    )
    return {row.line_text: row for row in parse_lines(lines_df, FEED).collect()}


def test_accepted_lines_are_parsed_to_typed_values(spark):
    actual = {
        line: tuple(row)[3:] for line, row in parsed(spark, ACCEPTED_LINES).items()
    }
    assert actual == {
        line: ("accepted", *values) for line, values in ACCEPTED_LINES.items()
    }


@pytest.mark.parametrize("outcome", REJECTED_LINES)
def test_rejected_lines_get_first_matching_outcome(spark, outcome):
    outcomes = {
        line[:40]: row.outcome
        for line, row in parsed(spark, REJECTED_LINES[outcome]).items()
    }
    assert outcomes == {line[:40]: outcome for line in REJECTED_LINES[outcome]}


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    files = {
        "notes_1.csv": [f"line {n}" if n % 7 else "" for n in range(1, 900)],
        "notes_2.csv": ["one", "two"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    files["notes_3.csv.gz"] = ["packed", "lines"]
    (tmp_path / "notes_3.csv.gz").write_bytes(gzip.compress(b"packed\nlines\n"))
    (tmp_path / "payroll_1.csv").write_text("another feed")

    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = rows_of(read_lines(spark, str(tmp_path), FEED))
    assert actual == [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]


def test_missing_feed_is_empty_but_missing_directory_raises(spark, tmp_path):
    assert read_lines(spark, str(tmp_path), PAYROLL_FEED).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "nowhere"), PAYROLL_FEED)


def test_both_readers_round_trip_exported_extract(spark, data_root, tmp_path):
    employees = Extracts(spark, str(data_root / "sf0.001")).employees.replace("", None)
    write_csv(
        tmp_path / "employee_1.csv", EMPLOYEE_FEED, employees.toArrow().to_pylist()
    )
    parsed_df = parse_lines(
        read_lines(spark, str(tmp_path), EMPLOYEE_FEED), EMPLOYEE_FEED
    )
    assert rows_of(
        parsed_df.where(col("outcome") == "accepted"), *EMPLOYEE_FEED.columns
    ) == rows_of(employees)
    assert rows_of(read_staging_csv(spark, str(tmp_path), EMPLOYEE_FEED)) == rows_of(
        employees
    )


def test_read_staging_csv_fails_on_malformed_line(spark, tmp_path):
    write_csv(tmp_path / "notes.csv", FEED, [], ["a,2025-02-30,,"])
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_staging_csv(spark, str(tmp_path), FEED).collect()
