"""Declarations of the landing table, the star and the snowflake. Nothing here runs a job."""
