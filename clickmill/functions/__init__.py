"""Column expressions. Nothing in this package reads data or starts a job."""
