"""End-to-end jobs: each reads the benchmark's tables from a folder and
returns one report as a DataFrame. Reference SQL beside a job states the same
report for DuckDB over the same tables and is used by the tests."""
