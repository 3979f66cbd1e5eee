"""Readers and writers for files, directory trees, catalog tables and local DataFrames."""
