"""Naming and tagging policy for jobs in deployment bundles."""
