"""Command-line interface: one command per job, plus ``query`` for the predefined queries."""
