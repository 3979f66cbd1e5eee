"""Cluster execution helpers: shared temporary storage, parallelism and skew handling."""
