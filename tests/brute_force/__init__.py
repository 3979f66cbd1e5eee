"""Brute-force Python reference implementations for jobs that cannot be expressed in SQL."""
