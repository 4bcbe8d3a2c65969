"""Dry runs of individual load steps, for previewing their output before a real load."""
