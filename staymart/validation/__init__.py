"""Data quality checks for written marts and the metric registry. Failures are reported, never repaired."""
