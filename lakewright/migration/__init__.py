"""End-to-end notebook migration, with completeness and correctness scoring."""
