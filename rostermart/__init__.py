"""Workforce analytics on Spark: an HR star schema with its ETL jobs and reports."""
