"""Reports and jobs, grouped by business question."""
