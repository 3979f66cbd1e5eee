"""Runtime upgrade planning: breaking changes, upgrade paths and workload migration order."""
