"""Column expressions: they build no plan and start no job."""
