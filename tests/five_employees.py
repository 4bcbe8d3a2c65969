"""A synthetic five-employee dataset, small enough to compute expected results by hand."""

_EMPLOYEE_COLUMNS = (
    "employee_id",
    "department",
    "job_grade",
    "gender",
    "hire_date",
    "termination_date",
    "exit_reason",
    "base_salary_usd",
)
EMPLOYEES = [
    dict(zip(_EMPLOYEE_COLUMNS, row), load_date="2024-01-01")
    for row in [
        ("E1", "Treasury", "G4", "Male", "2020-03-15", None, None, 100_000),
        ("E2", "Treasury", "G4", "Female", "2024-01-31", None, None, 80_000),
        (
            "E3",
            "Risk",
            "G2",
            "Female",
            "2019-06-01",
            "2024-03-31",
            "Retirement",
            60_000,
        ),
        (
            "E4",
            "Risk",
            "G2",
            "Non-binary",
            "2024-02-05",
            "2024-02-20",
            "Mutual Agreement",
            40_000,
        ),
        ("E5", "Risk", "GX", "Male", "2025-01-10", None, None, 50_000),
    ]
]

# E1 transfers to Risk on the last day of a month.
TRANSFER = {**EMPLOYEES[0], "department": "Risk", "load_date": "2024-06-30"}

_PAYROLL_COLUMNS = (
    "employee_id",
    "department",
    "job_grade",
    "pay_date",
    "monthly_salary_usd",
    "overtime_pay_usd",
    "deductions_usd",
    "net_pay_usd",
)
PAYROLL = [
    dict(zip(_PAYROLL_COLUMNS, row), payroll_id=f"P{index}", load_date=row[3])
    for index, row in enumerate(
        [
            ("E1", "Treasury", "G4", "2024-01-31", 8000, 500, 2000, 6500),
            ("E2", "Treasury", "G4", "2024-01-31", 7000, 0, 1500, 5500),
            ("E3", "Risk", "G2", "2024-01-31", 5000, None, 1000, 4000),
            ("E9", "Risk", "G2", "2024-01-31", 1000, 0, 0, 1000),
            ("E1", "Treasury", "G4", "2024-02-29", 8000, 0, 2000, 6000),
            ("E2", "Treasury", "G4", "2024-02-29", 7000, 0, 1500, 5500),
            ("E3", "Risk", "G2", "2024-02-29", 5000, 250, 1000, 4250),
        ]
    )
]

ATTENDANCE = [
    {
        "attendance_id": f"A{day}",
        "employee_id": "E1",
        "department": "Treasury",
        "attendance_date": f"2024-01-0{day}",
        "attendance_code": code,
        "hours_worked": 8,
        "load_date": "2024-01-08",
    }
    for day, code in enumerate(["A", "L", "P", "a", None], start=1)
]
