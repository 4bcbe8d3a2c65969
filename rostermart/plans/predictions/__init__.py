"""Forecasting and pattern detection jobs."""
