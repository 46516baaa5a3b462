"""Column expressions shared by the jobs: UTC time arithmetic and predicates."""
