"""Command-line interface: one command per job, with source arguments followed by targets."""
