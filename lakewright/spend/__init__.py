"""Notebook spend monitoring: overspend detection, alert messages and streaming daily totals."""
