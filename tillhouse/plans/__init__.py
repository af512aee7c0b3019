"""Batch jobs that land, model, update and publish sales."""
