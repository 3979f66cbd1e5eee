"""Fill-in-the-middle (FIM) training data (Bavarian et al., 2022).

Each text is split at two unit boundaries, and the middle segment is moved to the end, with sentinels marking the
segments. The boundaries come from a single full match of ``(unit)*``: the ``regex`` package captures every repetition
of a group, so the group's end offsets give the unit count and both cut offsets without a loop over the text.

All random values are derived from a hash of the document id, so they are independent of partitioning and
deterministic across task retries.
"""

from dataclasses import dataclass
from itertools import product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import any_of, first_match
from lakewright.llm.corpus import sanitize_text

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
DIGITS_PER_DRAW = 8


def _can_overlap(first: str, second: str) -> bool:
    """Return whether ``second`` can start inside ``first``, ignoring an exact match of the two strings."""
    return (first != second and second in first) or any(
        second.startswith(first[i:]) for i in range(1, len(first))
    )


@dataclass(frozen=True)
class InfillingConfig:
    """Split boundaries, sampling rates and sentinels for the FIM transformation.

    ``unit`` is a regex for spans that must not be split; each unmatched character is a unit of its own.
    ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those use suffix-prefix-middle order. The
    ``sentinels`` mark the start of the prefix, suffix and middle. Change ``seed`` for different cuts, e.g. per epoch.
    """

    unit: str = "[A-Za-z]+"
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 1

    def __post_init__(self) -> None:
        if regex.fullmatch(self.unit, ""):
            raise ValueError("A unit has at least one character")
        if len(set(self.sentinels)) != 3 or any(
            _can_overlap(*pair) for pair in product(self.sentinels, repeat=2)
        ):
            raise ValueError(
                "Three different sentinels are needed, none of which can overlap itself or another"
            )

    @property
    def units(self) -> str:
        """A regex that fully matches any text, capturing one repetition of its first group per unit.

        Backtracking is never needed, so ``(*PRUNE)`` disables it; long texts would otherwise exhaust the backtrack stack.
        """
        return f"(?:({self.unit}|(?s:.))(*PRUNE))*"


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM without a shuffle, returning ``(doc_id, n_units, form, prefix_chars, middle_chars, output)`` per row.

    Each cut can fall on any of the ``n_units + 1`` boundaries, so any segment may be empty. A text stays ``plain``,
    with null lengths, if it is null or empty, contains a sentinel, or was not sampled. Rows with the same id get the
    same random values, as do all rows with a null id.
    """
    units_pattern, text = config.units, F.col("text")

    @F.arrow_udf("array<bigint>")
    def cut_offsets_udf(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        rows = zip(texts, first_draws.to_pylist(), second_draws.to_pylist())
        return pa.array(
            [
                compute_cut_offsets(units_pattern, value.as_py(), *draws)
                for value, *draws in rows
            ],
            pa.list_(pa.int64()),
        )

    def draw_int(index: int) -> Column:
        return F.conv(
            F.substring("digest", index * DIGITS_PER_DRAW + 1, DIGITS_PER_DRAW), 16, 10
        ).cast("bigint")

    digest = F.sha2(
        F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    is_plain = (
        (text == "")
        | any_of(map(text.contains, config.sentinels))
        | (draw_int(2) % 100 >= config.percent)
    )
    form = first_match(
        [
            (is_plain, PLAIN),
            (draw_int(3) % 100 < config.suffix_first_percent, SUFFIX_FIRST),
        ],
        PREFIX_FIRST,
    )
    hashed = documents.select(
        "doc_id", sanitize_text().alias("text"), digest.alias("digest")
    )
    with_cuts = hashed.withColumns(
        {"form": form, "cuts": cut_offsets_udf(text, draw_int(0), draw_int(1))}
    )

    start = F.col("cuts")[1]
    end = F.col("cuts")[2]
    is_transformed = F.col("form") != PLAIN
    segments = (
        F.left(text, start),
        F.substr(text, end + 1),
        F.substr(text, start + 1, end - start),
    )
    prefix, suffix, middle = (
        F.concat(F.lit(sentinel), segment)
        for sentinel, segment in zip(config.sentinels, segments)
    )
    output_by_form = {
        PREFIX_FIRST: F.concat(prefix, suffix, middle),
        SUFFIX_FIRST: F.concat(suffix, prefix, middle),
    }
    return with_cuts.select(
        "doc_id",
        F.col("cuts")[0].alias("n_units"),
        "form",
        F.when(is_transformed, start).alias("prefix_chars"),
        F.when(is_transformed, end - start).alias("middle_chars"),
        first_match(
            [
                (F.col("form") == name, output)
                for name, output in output_by_form.items()
            ],
            text,
        ).alias("output"),
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of :func:`fill_in_middle`."""
    prefix_tag, suffix_tag, middle_tag = config.sentinels

    def extract(start_tag: str, end_tag: str | None = None) -> Column:
        start = F.instr(output, start_tag) + len(start_tag)
        return (
            F.substr(output, start, F.instr(output, end_tag) - start)
            if end_tag
            else F.substr(output, start)
        )

    text_by_form = {
        PREFIX_FIRST: F.concat(
            extract(prefix_tag, suffix_tag),
            extract(middle_tag),
            extract(suffix_tag, middle_tag),
        ),
        SUFFIX_FIRST: F.concat(
            extract(prefix_tag, middle_tag),
            extract(middle_tag),
            extract(suffix_tag, prefix_tag),
        ),
    }
    return first_match(
        [(form == name, text) for name, text in text_by_form.items()], output
    )


def compute_cut_offsets(
    units_pattern: str, text: str, first_draw: int, second_draw: int
) -> tuple[int, int, int]:
    """Return the text's unit count and the code point offsets of the two sampled boundaries, in ascending order."""
    unit_ends = regex.fullmatch(units_pattern, text).ends(1)
    lower, upper = sorted(
        draw % (len(unit_ends) + 1) for draw in (first_draw, second_draw)
    )
    return (
        len(unit_ends),
        unit_ends[lower - 1] if lower else 0,
        unit_ends[upper - 1] if upper else 0,
    )
