"""Cleaning functions for string fields in flight records."""

import re


def normalize_delay_minutes(text: str | None) -> str | None:
    """Normalize a delay to a canonical integer string, or return ``None`` if it is not an integer."""
    match = re.fullmatch(r" *([+-]?)([0-9]+) *", text or "")
    if match is None:
        return None
    digits = match[2].lstrip("0")
    return match[1].lstrip("+") + digits if digits else "0"
