"""Shared test helpers, synthetic data and pure-Python reference implementations."""
