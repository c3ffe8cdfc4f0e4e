"""Data quality checks, reconciliation and the resulting verdict for each load."""
