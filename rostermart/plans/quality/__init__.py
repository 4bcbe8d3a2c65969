"""Data quality jobs for the source data and the loaded warehouse."""
