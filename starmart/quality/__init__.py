"""Data quality checks for raw feeds, staging tables and the star schema constraints that Parquet doesn't enforce."""
