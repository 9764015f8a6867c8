"""Data quality and assignment log checks."""
