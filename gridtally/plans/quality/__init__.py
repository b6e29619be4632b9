"""Data quality checks and repairs for typed readings."""
