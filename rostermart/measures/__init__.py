"""Measures: named metrics evaluated with a report's grouping, filters and period."""
