"""Test data builders and independent reference implementations for verifying results."""
