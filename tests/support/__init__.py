"""Test data builders and naive reference implementations for computing expected results."""
