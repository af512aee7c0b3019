"""Tillhouse: a Spark retail sales warehouse, from point-of-sale exports to report marts."""
