"""Sessions, shared scratch space and concurrent jobs."""
