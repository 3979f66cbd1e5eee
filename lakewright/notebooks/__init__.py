"""Scan and rewrite notebook sources, stored as one row per file.

Files are split, searched and reassembled with row-level column expressions, so most jobs in this package read the
corpus once and do not shuffle it.
"""
