"""Unicode-aware regular expressions, trimming and template rendering."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.logic import let

# Any letter, digit or underscore. U+20000 is already a letter, but Java lookbehinds only operate on full
# code points if the pattern contains a literal character outside the Basic Multilingual Plane.
WORD_CHAR_PATTERN = "[\\p{L}\\p{N}_\U00020000]"
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

_UNICODE_ESCAPES = {
    r"\w": WORD_CHAR_PATTERN,
    r"\d": r"\p{Nd}",
    r"\s": WHITESPACE_PATTERN,
    r"\S": f"[^{WHITESPACE_PATTERN}]",
    r"\h": rf"[{WHITESPACE_PATTERN}&&[^\n]]",
    r"\b": f"(?:(?={WORD_CHAR_PATTERN})(?<!{WORD_CHAR_PATTERN})|(?!{WORD_CHAR_PATTERN})(?<={WORD_CHAR_PATTERN}))",
}
# Before a literal word or an alternation of words, a word boundary needs only one of its four lookarounds.
_BOUNDARY_BEFORE_WORD = re.compile(r"(?<!\\)\\b(?=\w\w|\(\w+(\|\w+)*\)(?![?*{]))")


def unicode_regex(pattern: str, ignore_case: bool = False) -> str:
    r"""Translate ``pattern`` for Spark's regex functions so that ``\w \d \s \S \b`` are Unicode-aware.

    Java's built-in Unicode mode would also treat combining marks as word characters. LF is the only line
    terminator, and ``\h`` matches any whitespace except LF.
    """
    pattern = _BOUNDARY_BEFORE_WORD.sub(r"(?<!\\w)", pattern)
    translated = re.sub(
        r"\\.", lambda match: _UNICODE_ESCAPES.get(match[0], match[0]), pattern
    )
    return ("(?diu)" if ignore_case else "(?d)") + translated


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace from ``text``; Spark's ``trim`` removes only spaces."""
    return F.regexp_extract(text, unicode_regex(r"(?s)\S(?:.*\S)?"), 0)


def render_template(template: Column, variables: Column) -> Column:
    """Substitute a template's ``{name}`` placeholders from a map, then unescape doubled braces.

    Placeholders are substituted in order of appearance, and unknown ones are left as is.
    Values are inserted literally, but later substitutions also apply to previously inserted text.
    """

    def substitute_all(values: Column) -> Column:
        def substitute(text: Column, name: Column) -> Column:
            return F.coalesce(
                F.replace(text, F.concat(F.lit("{"), name, F.lit("}")), values[name]),
                text,
            )

        return F.aggregate(
            F.regexp_extract_all(template, F.lit(r"\{([^{}]+)\}")), template, substitute
        )

    rendered = let(variables, substitute_all)
    return F.replace(
        F.replace(rendered, F.lit("{{"), F.lit("{")), F.lit("}}"), F.lit("}")
    )
