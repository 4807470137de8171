"""Data quality reports on duplicate, missing, late and invalid data."""
