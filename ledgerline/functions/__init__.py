"""Column expressions shared by the jobs: dates, text and JSON."""
