"""Column expressions: each takes columns and returns a column, and none triggers a job."""
