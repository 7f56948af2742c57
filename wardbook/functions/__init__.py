"""Column expressions shared by the jobs: national ids, dates and sizing."""
