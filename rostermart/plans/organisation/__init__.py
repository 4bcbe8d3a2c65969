"""Reports on careers, teams and reporting lines, from the employee extracts."""
