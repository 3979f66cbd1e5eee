"""Batch and streaming pipelines that load flight CSV files into a classified raw table and summarize delays."""
