"""Payroll cost, pay equity and audit reports."""
