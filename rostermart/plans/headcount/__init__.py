"""Headcount, attrition and workforce movement reports."""
