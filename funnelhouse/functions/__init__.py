"""Column expressions shared by all jobs: money, time, funnel steps, statistics and labels."""
