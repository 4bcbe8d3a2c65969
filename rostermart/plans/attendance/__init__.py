"""Time and attendance reports.

Agency staff share one employee ID, which can heavily skew the data. Records are therefore always
pre-aggregated to one row per employee and day, week or month before any per-employee step.
"""
