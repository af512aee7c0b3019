"""Spark SQL expression builders shared by projections, views and SQL functions."""
