"""Data quality reports for the landing table and stored models."""
