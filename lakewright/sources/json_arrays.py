"""A splittable reader for files that each hold one JSON array. It extracts the elements without parsing them.

An element ends at a comma that is outside any string and at nesting depth 1. To find those commas, a task has to know
whether its split starts inside a string, and at what depth. The splits of a large file are therefore first summarized
for both cases, and prefix sums over the summaries give each split its parser state and the number of preceding elements.

Corruption is confined to one element as long as its quotes and brackets are balanced. Otherwise the rest of the file
is returned as fragments that are not valid JSON. No data is lost in either case.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.plans.parallelism import task_count
from lakewright.sources.splits import (
    BLOCK_BYTES,
    BYTE_ORDER_MARK,
    MAX_FILE_OFFSET,
    plan_file_splits,
    map_splits,
)

QUOTE, COMMA = b'",'
_DEPTH_DELTAS = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_IS_STRUCTURAL_BYTE = np.array([byte in b'[{]}",' for byte in range(256)])
# Per split: the net change in depth, the minimum depth of any comma, and the number of commas at that depth.
_SPLIT_SUMMARY_SCHEMA = "struct<depth: bigint, lowest: bigint, commas: bigint>"


def read_array_elements(files: DataFrame, has_large_files: bool = True) -> DataFrame:
    """Return ``(root, path, position, json)`` with the raw text of each array element in the listed files.

    Positions are zero-based. A file that holds a single object instead of an array yields that object as its element.
    A file that is truncated before its array closes yields a final element with empty text.
    """
    splits = plan_file_splits(files.select("root", "path", "size"))
    splits_with_state = splits.withColumns(
        {"in_string": F.lit(False), "depth": F.lit(0), "before": F.lit(0)}
    )
    if has_large_files:
        is_whole_file = (F.col("start") == 0) & (F.col("end") == MAX_FILE_OFFSET)
        splits_with_state = splits_with_state.filter(is_whole_file).unionByName(
            _with_parser_state(splits.filter(~is_whole_file))
        )
    elements = map_splits(
        splits_with_state,
        _iter_split_elements,
        "root string, path string, position bigint, json binary",
    )
    return elements.withColumn("json", F.col("json").cast("string"))


@dataclass
class _Scanner:
    """Tracks string state and nesting depth across consecutive blocks."""

    in_string: bool
    depth: int

    @classmethod
    def at_start(cls, block: bytes) -> "_Scanner":
        """Create a scanner for the start of a file. Non-array content is scanned as if it were inside an array."""
        return cls(
            False, int(block.removeprefix(BYTE_ORDER_MARK).lstrip()[:1] not in b"[")
        )

    def commas(self, block: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Advance over ``block`` and return the offset and depth of each comma outside a string."""
        data = np.frombuffer(
            block.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
        )
        offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
        is_quote = data[offsets] == QUOTE
        offsets = offsets[(np.cumsum(is_quote) + self.in_string) % 2 == 0]
        depth_deltas = _DEPTH_DELTAS[data[offsets]]
        is_comma = data[offsets] == COMMA
        depths = self.depth + np.cumsum(depth_deltas)
        self.in_string ^= bool(is_quote.sum() % 2)
        self.depth += int(depth_deltas.sum())
        return offsets[is_comma], depths[is_comma]


def _iter_blocks(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield each block from ``start`` to the end of the file, and whether it belongs to the split.

    Blocks are extended past trailing backslashes, so none starts inside an escape. Split boundaries shift to match.
    """
    if offset := start:
        file.seek(start - 1)
        while file.read(1) == b"\\":
            offset += 1
    while block := file.read(
        min(BLOCK_BYTES, end - offset) if offset < end else BLOCK_BYTES
    ):
        chunks = [block]
        while chunks[-1].endswith(b"\\"):
            chunks.append(file.read(1))
        yield b"".join(chunks), offset < end
        offset += sum(map(len, chunks))


def _with_parser_state(splits: DataFrame) -> DataFrame:
    """Add each split's initial parser state: ``in_string``, ``depth`` and the number of elements ``before`` it."""

    def summarize_split(file: pa.NativeFile, split: dict) -> Iterator[list]:
        scanners = [_Scanner(False, 0), _Scanner(True, 0)]
        min_depths = [2**62] * 2
        comma_counts = [0, 0]
        for block_index, (block, _) in enumerate(
            takewhile(itemgetter(1), _iter_blocks(file, split["start"], split["end"]))
        ):
            if block_index == split["start"] == 0:
                scanners[0] = _Scanner.at_start(block)
            for i, scanner in enumerate(scanners):
                _, depths = scanner.commas(block)
                min_depth = int(depths.min(initial=min_depths[i]))
                comma_counts[i] = comma_counts[i] * (min_depth == min_depths[i]) + int(
                    (depths == min_depth).sum()
                )
                min_depths[i] = min_depth
        summaries = zip(
            (scanner.depth for scanner in scanners), min_depths, comma_counts
        )
        yield [
            [value]
            for value in (*split.values(), int(scanners[0].in_string), *summaries)
        ]

    def sum_preceding(value: Column) -> Column:
        return (
            F.sum(value).over(Window.partitionBy("root", "path").orderBy("start"))
            - value
        )

    schema = f"{splits.schema.toNullable().toDDL()}, flips bigint, if_outside {_SPLIT_SUMMARY_SCHEMA}, if_inside {_SPLIT_SUMMARY_SCHEMA}"
    summary = F.when(F.col("in_string"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    return (
        map_splits(splits, summarize_split, schema)
        .withColumn("in_string", sum_preceding(F.col("flips")) % 2 == 1)
        .withColumn("depth", sum_preceding(summary["depth"]))
        .withColumn(
            "before",
            sum_preceding(
                F.when(
                    F.col("depth") + summary["lowest"] == 1, summary["commas"]
                ).otherwise(0)
            ),
        )
        .select(*splits.columns, "in_string", "depth", "before")
        .repartition(task_count(splits.sparkSession))
    )


def _iter_split_elements(file: pa.NativeFile, split: dict) -> Iterator[list]:
    """Yield batches of the elements whose preceding comma is in the split, plus the first if it starts the file."""
    scanner, position = _Scanner(split["in_string"], split["depth"]), split["before"]
    buffer, owns_element, has_brackets = [], split["start"] == 0, split["start"] > 0

    def get_element_text() -> bytes:
        text = b"".join(buffer).removeprefix(BYTE_ORDER_MARK).strip()
        return text if position else text.removeprefix(b"[").lstrip()

    def to_columns(elements: list[tuple]) -> list:
        return [
            [split["root"]] * len(elements),
            [split["path"]] * len(elements),
            *map(list, zip(*elements)),
        ]

    for block_index, (block, owns_block) in enumerate(
        _iter_blocks(file, split["start"], split["end"])
    ):
        if block_index == split["start"] == 0:
            scanner = _Scanner.at_start(block)
            has_brackets = scanner.depth == 0
        (offsets, depths), element_start, elements = scanner.commas(block), 0, []
        for offset in offsets[depths == 1].tolist():
            if owns_element:
                buffer.append(block[element_start:offset])
                elements.append((position, get_element_text()))
            buffer, owns_element, element_start, position = (
                [],
                owns_block,
                offset + 1,
                position + 1,
            )
        if elements:
            yield to_columns(elements)
        if owns_element:
            buffer.append(block[element_start:])
        elif not owns_block:
            return

    is_closed = get_element_text().endswith(b"]") and not (
        scanner.depth or scanner.in_string
    )
    last_element = get_element_text()[:-1].rstrip() if is_closed else get_element_text()
    if owns_element and (
        trailing_elements := [last_element] * bool(last_element)
        + [b""] * (has_brackets and not is_closed)
    ):
        yield to_columns(list(enumerate(trailing_elements, position)))
