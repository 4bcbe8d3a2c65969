"""Generate a small HR dataset that is far dirtier than real data. All people and values are synthetic.

Values are sampled from short lists of edge cases, so that nulls, empty strings, duplicates, corrections,
ties, cycles in the manager hierarchy and boundary dates all occur, including in combination.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rostermart.schemas import ATTENDANCE_FEED, EMPLOYEE_FEED, PAYROLL_FEED
from tests.support import csv_line, day, write_extracts

IDS = ["", "é1", "Z9", *(f"E{number:02d}" for number in range(70))]
DEPARTMENTS = [
    "Risk",
    "Risk",
    "Treasury",
    "Treasury",
    "risk",
    " Risk",
    "",
    None,
    'A "very" long name, with a comma',
]
GRADES = [
    "G3",
    "G3",
    "G4",
    "G5",
    "G10",
    "g3",
    "GX",
    "G",
    " G+7",
    "G99999999999",
    "",
    None,
]
REASONS = [
    None,
    None,
    "",
    "Resignation",
    "resignation",
    "Redundancy",
    "Retirement",
    "Contract End",
    "Other",
]
EXTRACT_DATES = [
    "2023-01-01",
    "2023-06-30",
    "2023-12-31",
    "2024-02-29",
    "2024-06-30",
    "2024-07-01",
    "2024-12-31",
]
BOUNDARY_DATES = [
    None,
    "1899-12-31",
    "1900-01-01",
    "2014-12-31",
    "2015-01-01",
    "2023-02-28",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-06-30",
    "2024-10-01",
    "2024-12-01",
    "2024-12-31",
    "2025-01-01",
    "2030-12-31",
    "2031-01-01",
]
AMOUNTS = [
    None,
    "0.00",
    "-1200.50",
    "999.99",
    "1000.00",
    "1000.00",
    "4000.00",
    "4000.01",
    "90000.00",
]


def write_dirty_dataset(output_dir: Path, seed: int) -> str:
    """Write the four extract tables and the raw CSV line tables, and return the output directory."""
    draw = random.Random(seed)
    holidays = [
        {
            "holiday_date": holiday_date,
            "is_holiday_us": draw.choice([True, False, None]),
            "holiday_name": holiday_date[:4],
        }
        for holiday_date in BOUNDARY_DATES[1:]
    ]
    generators = {
        EMPLOYEE_FEED: _employees,
        PAYROLL_FEED: _generate_payroll,
        ATTENDANCE_FEED: _generate_attendance,
    }
    write_extracts(
        output_dir,
        *(_add_duplicates(draw, generate(draw)) for generate in generators.values()),
        _add_duplicates(draw, holidays),
    )
    for feed, generate in generators.items():
        csv_records = [
            {
                **record,
                **draw.choice(
                    [
                        {},
                        {},
                        {},
                        {"employee_id": "NEW"},
                        {"department": "Audit", "job_grade": "G1"},
                    ]
                ),
            }
            for record in draw.sample(generate(draw), 60)
        ]
        _write_csv_delivery(draw, output_dir, feed, _add_duplicates(draw, csv_records))
    return str(output_dir)


def _random_date(draw: random.Random, start_date: str = "2023-01-01", days: int = 731):
    return (
        draw.choice(BOUNDARY_DATES)
        if draw.random() < 0.3
        else day(start_date) + timedelta(days=draw.randrange(days))
    )


def _add_duplicates(draw: random.Random, records: list[dict]) -> list[dict]:
    with_duplicates = [
        record for record in records for _ in range(draw.choice([1, 1, 1, 1, 2, 3]))
    ]
    draw.shuffle(with_duplicates)
    return with_duplicates


def _random_employee(draw: random.Random) -> dict:
    return {
        "first_name": draw.choice(["Ana", "Bo", None]),
        "last_name": draw.choice(["Öst", "O'Neil", ""]),
        "full_name": draw.choice(
            [
                None,
                " ",
                "Ana Öst",
                " ANA ÖST ",
                "ana öst",
                *(f"Name {n}" for n in range(9)),
            ]
        ),
        "email": draw.choice(
            [
                None,
                "",
                "A@staff.example ",
                *(f"{n}@staff.example" for n in ["a", *range(99)]),
            ]
        ),
        "phone": draw.choice(["+999 0", f"+999 {draw.randrange(1, 60)}"]),
        "gender": draw.choice(
            ["Male", "Male", "Female", "Female", "Female", "male", "", None]
        ),
        "ethnicity": draw.choice(["Group Oak", "Group Elm", None]),
        "date_of_birth": draw.choice(
            [None, "2000-02-29", "2000-03-01", "1960-02-28", "1980-12-31", "2031-01-01"]
        ),
        "hire_date": _random_date(draw, "2020-01-01", 1850),
        "termination_date": _random_date(draw) if draw.random() < 0.35 else None,
        "exit_reason": draw.choice(REASONS),
        "employment_type": draw.choice(["Permanent", "Fixed term", None]),
        "department": draw.choice(DEPARTMENTS),
        "job_grade": draw.choice(GRADES),
        "region_name": draw.choice(["North", "South", "", None]),
        "manager_id": draw.choice([None, None, "", "NOBODY", *IDS]),
        "base_salary_usd": draw.choice(
            [*AMOUNTS, "95000.00", "105000.00", "299999.99", "300000.00"]
        ),
        "attrition_risk_score": draw.choice([None, -1, 0, 9, 10, 55, 55, 99, 100, 101]),
    }


def _generate_revisions(
    draw: random.Random, make_record, load_dates: list
) -> list[dict]:
    """Return one revision of a record per load date, resampling a few fields each time."""
    record, revisions = make_record(draw), []
    for load_date in sorted(load_dates):
        record = {
            **record,
            **dict(draw.sample(list(make_record(draw).items()), draw.randrange(4))),
            "load_date": load_date,
        }
        revisions.append(record)
    return revisions


def _employees(draw: random.Random) -> list[dict]:
    return [
        {**revision, "employee_id": employee_id}
        for employee_id in IDS
        for revision in _generate_revisions(
            draw,
            _random_employee,
            draw.sample(EXTRACT_DATES, draw.randint(1, len(EXTRACT_DATES))),
        )
    ]


def _random_payment(draw: random.Random) -> dict:
    return {
        "employee_id": draw.choice([None, "NOBODY", *IDS]),
        "pay_date": _random_date(draw),
        "department": draw.choice(["Nowhere", *DEPARTMENTS]),
        "job_grade": draw.choice(["G0", "G3", "G3", "G4", *GRADES]),
        "monthly_salary_usd": draw.choice(AMOUNTS),
        "overtime_pay_usd": draw.choice([None, "0.00", "0.00", "0.01", "1200.50"]),
        "deductions_usd": draw.choice([None, "0.00", "0.00", "0.01"]),
        "net_pay_usd": draw.choice(AMOUNTS),
        "payroll_status": draw.choice(["Paid", "Held", None]),
    }


def _generate_payroll(draw: random.Random) -> list[dict]:
    return [
        {**revision, "payroll_id": f"P{number}"}
        for number in range(900)
        for revision in _generate_revisions(
            draw, _random_payment, draw.sample(EXTRACT_DATES, draw.choice([1, 1, 2, 3]))
        )
    ]


def _random_attendance_record(draw: random.Random) -> dict:
    return {
        "employee_id": draw.choice([None, "NOBODY", *IDS[:14], *["E00"] * 8]),
        "attendance_date": _random_date(draw, "2024-06-01", 60),
        "attendance_code": draw.choice(
            ["P", "P", "WFH", "HD", "A", "A", "A", "L", "a", " A", None]
        ),
        "hours_worked": draw.choice(
            [None, "-0.01", "0.00", "7.50", "8.00", "24.00", "24.01"]
        ),
        "department": draw.choice(["Nowhere", *DEPARTMENTS]),
    }


def _generate_attendance(draw: random.Random) -> list[dict]:
    mondays = [day("2024-06-03") + timedelta(weeks=week) for week in range(10)]
    return [
        {**revision, "attendance_id": f"A{number}"}
        for number in range(1200)
        for revision in _generate_revisions(
            draw,
            _random_attendance_record,
            draw.sample(mondays, draw.choice([1, 1, 2, 3])),
        )
    ]


def _write_csv_delivery(
    draw: random.Random, output_dir: Path, feed, records: list[dict]
) -> None:
    """Write the records as a table of raw CSV lines from two files, adding deliberately malformed lines."""
    record_lines = [csv_line(feed, record) for record in records]
    malformed_lines = [
        "",
        "   ",
        ",".join(feed.columns),
        record_lines[0] + ",",
        '"' + record_lines[1],
        "x" * 31 + record_lines[2],
        record_lines[3][:-10] + "2025-02-30",
    ]
    lines = record_lines + malformed_lines
    draw.shuffle(lines)
    rows = [
        {
            "line_id": index,
            "file_name": f"{feed.label}_{index % 2}.csv",
            "line_no": index // 2 + 1,
            "line_text": line,
        }
        for index, line in enumerate(lines)
    ]
    schema = pa.schema(
        {
            "line_id": pa.int64(),
            "file_name": pa.utf8(),
            "line_no": pa.int32(),
            "line_text": pa.utf8(),
        }
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        output_dir / f"csv_{feed.label}_lines.parquet",
    )
