"""Column expressions shared by the jobs: calendar rules and code parsing."""
