"""Repair conversation structure with minimum-cost edits and record an audit trail of those edits.

1. Each turn is reduced to its role and fault. The text is dropped and joined back only to the repaired turns.
2. The turns are globally sorted and split into *segments* of bounded length. Almost every conversation fits in one
   segment, while a very long one is distributed across many tasks.
3. Each task compresses its segments into one grammar and evaluates a transfer matrix per rule, so subsequences shared
   between conversations are solved once; see :mod:`lakewright.llm.grammars` and :mod:`lakewright.llm.transfers`.
4. For a multi-segment conversation, the product of the segment matrices first determines the state at each boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.collections import lookup_value
from lakewright.functions.logic import first_match
from lakewright.llm import transfers
from lakewright.llm.batches import map_rows, map_slices
from lakewright.llm.corpus import NULL_ID_SENTINEL, id_from_row_key, sanitize_text
from lakewright.llm.grammars import build_re_pair_grammar
from lakewright.llm.scratch import store
from lakewright.llm.transfers import DELETE, INSERT, KEEP, START, EditCosts, Matrix
from lakewright.plans.skew import merge_join

ROLES = {"u": "user", "a": "assistant"}
# A turn's symbol is its role initial (or OTHER_ROLE) followed by its fault code. END_SYMBOL terminates a conversation.
INITIALS, OTHER_ROLE = "sua", "x"
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
NO_FAULT = "-"
END_SYMBOL = ".."
TERMINALS = (
    *map("".join, product(INITIALS + OTHER_ROLE, [NO_FAULT, *FAULTS.values()])),
    END_SYMBOL,
)

TURNS_PER_SEGMENT = 4096
# Size of each slice of segments that shares one grammar. This bounds task memory.
GRAMMAR_BYTES = 1024 * 1024
# Ties on turn and role are broken by a text prefix of this length, then by a digest of the full text.
ORDERING_CHARACTERS = 64
SEGMENT_KEY = ["id_key", "segment"]


@dataclass(frozen=True)
class ConversationRepairs:
    """Materialized edits from :func:`repair_conversations`, available as a report or as the repaired turns."""

    texts: DataFrame
    marked: DataFrame
    segments: DataFrame

    def report(self) -> DataFrame:
        """Return ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for each conversation.

        ``gaps`` counts the turn numbers missing between the first and last turn, and the next three columns count turns
        by fault. ``illegal`` counts role transitions other than system-user, user-assistant and assistant-user.
        ``audit`` lists the first letter of each edit, in order.
        """
        span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
        gaps = (
            F.when(F.count("turn") > 0, (span - F.count("turn")).try_cast("bigint"))
            .otherwise(0)
            .alias("gaps")
        )
        gap_counts = (
            self.marked.select("id_key", "turn").distinct().groupBy("id_key").agg(gaps)
        )
        audit = F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"]
        ).alias("audit")
        sums = (F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost"))
        joined = merge_join(
            gap_counts, self.segments.groupBy("id_key").agg(*sums, audit), "id_key"
        )
        return joined.select(id_from_row_key().alias("conv_id"), *joined.columns[1:])

    def turns(self) -> DataFrame:
        """Return ``(conv_id, position, turn, edit, role, text)`` for each repaired turn, with zero-based positions.

        ``turn`` is the original turn number, or null for an inserted turn. A conversation may have no turns left.
        """
        turn_count = F.size("survivors")
        edit = F.col("survivor.edit")
        segment_offset = (
            F.sum(turn_count).over(Window.partitionBy("id_key").orderBy("segment"))
            - turn_count
        )
        exploded = self.segments.withColumn("first", segment_offset).select(
            "*", F.posexplode("survivors").alias("at", "survivor")
        )
        output_turns = exploded.select(
            "id_key",
            (F.col("first") + F.col("at")).alias("position"),
            edit,
            F.get("rows", F.col("survivor.source")).alias("row"),
            lookup_value(F.col("survivor.initial"), ROLES).alias("new_role"),
        ).select("*", "row.*")
        retained_turns = merge_join(
            output_turns.filter(F.col("edit") != INSERT),
            self.texts.dropDuplicates(["digest"]),
            "digest",
        )
        return retained_turns.unionByName(
            output_turns.filter(F.col("edit") == INSERT).withColumn("text", F.lit(""))
        ).select(
            id_from_row_key().alias("conv_id"),
            "position",
            "turn",
            "edit",
            F.when(F.col("edit") == KEEP, F.col("role"))
            .otherwise(F.col("new_role"))
            .alias("role"),
            "text",
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> ConversationRepairs:
    """Find the minimum-cost edits that make each conversation in ``(conv_id, turn, role, text)`` valid.

    A turn can be kept, relabeled as user or assistant, or deleted, and empty turns can be inserted. Ties on cost are
    broken by the lexicographically smallest audit string. Roles are identified by their first letter.

    Each turn is assigned the first fault that applies. It is *blank* if it contains only ASCII whitespace, and a
    *duplicate* if an earlier turn has the same role and text; both must be deleted. It is *truncated* if its last
    non-whitespace character is not one of ``.!?``.

    Null roles and texts are treated as empty, null turn numbers sort first, and rows with a null ``conv_id`` form one
    conversation. Rows with the same turn number are ordered by role and text, and repeated rows count as duplicates.
    """
    id_key = F.coalesce("conv_id", F.lit(NULL_ID_SENTINEL)).cast("bigint")
    role = sanitize_text("role")
    text = sanitize_text()
    digest = F.unhex(
        F.left(
            F.sha2(F.concat_ws(":", id_key, F.length(role), role, text), 256), F.lit(32)
        )
    )
    keyed_turns = turns.select(id_key, F.col("turn").cast("bigint"), role, text, digest)
    keyed_turns = keyed_turns.toDF("id_key", "turn", "role", "text", "digest")
    ordered_turns = _order_turns(keyed_turns)
    segments = store(_build_segments(ordered_turns, turns_per_segment), "turn-segments")
    boundary_states = store(
        _compute_boundary_states(segments.filter("is_split"), costs), "segment-seams"
    )
    split_segments = merge_join(
        segments.filter("is_split"), boundary_states, SEGMENT_KEY
    )
    all_segments = split_segments.unionByName(
        segments.filter("NOT is_split"), allowMissingColumns=True
    )
    solved_segments = _solve_segments(
        all_segments.fillna(START, ["before", "after"]), costs
    )
    return ConversationRepairs(
        keyed_turns.select("digest", "text"),
        ordered_turns,
        store(solved_segments, "segment-edits"),
    )


def _order_turns(keyed_turns: DataFrame) -> DataFrame:
    """Sort and materialize the turns without text, adding a row-level ``fault`` and an increasing ``place``."""
    trimmed = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    last_char = F.substring(trimmed, -1, 1)
    fault = first_match(
        [(last_char == "", FAULTS["blank"]), (last_char.isin(*".!?"), NO_FAULT)],
        FAULTS["truncated"],
    )
    text_prefix = F.substring("text", 1, ORDERING_CHARACTERS)
    # Salt the sort key with the source partition id so that even identical rows are spread across tasks.
    derived_columns = {
        "fault": fault,
        "opening": text_prefix,
        "origin": F.spark_partition_id(),
    }
    turn_metadata = store(
        keyed_turns.withColumns(derived_columns).drop("text"), "turn-faults"
    )
    ordered = turn_metadata.orderBy(
        "id_key", "turn", "role", "opening", "digest", "origin"
    ).drop("opening", "origin")
    return store(
        ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-turns"
    )


def _build_segments(ordered_turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Group turns by ``SEGMENT_KEY`` into ``symbols``, ``rows`` and counts; ``is_split`` flags multi-segment conversations."""
    first_occurrences = (
        ordered_turns.groupBy("digest")
        .agg(F.min("place").alias("place"))
        .select("place", F.lit(True).alias("is_first"))
    )
    is_duplicate = F.isnull("is_first") & (F.col("fault") != FAULTS["blank"])
    initial = F.substring("role", 1, 1)
    classified_turns = merge_join(
        ordered_turns, first_occurrences, "place", "left"
    ).withColumns(
        {
            "fault": F.when(is_duplicate, FAULTS["duplicate"]).otherwise(
                F.col("fault")
            ),
            "initial": F.when(initial.isin(*INITIALS), initial).otherwise(OTHER_ROLE),
            "segment": F.call_function("div", F.col("place"), F.lit(turns_per_segment)),
        }
    )
    row = F.struct("turn", "role", "digest").alias("row")
    grouped = classified_turns.groupBy(*SEGMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("place", "initial", "fault", row))).alias(
            "turns"
        ),
        *(
            F.count_if(F.col("fault") == code).alias(name)
            for name, code in FAULTS.items()
        ),
    )

    def to_symbol(turn: Column) -> Column:
        return F.concat(turn["initial"], turn["fault"])

    conversation_window = Window.partitionBy("id_key").orderBy("segment")
    previous_initial = F.lag(F.element_at("turns.initial", -1)).over(
        conversation_window
    )
    is_last = F.lead("segment").over(conversation_window).isNull()
    illegal_count = F.regexp_count(
        F.concat_ws("", previous_initial, "turns.initial"), F.lit("(?!su|ua|au).(?=.)")
    )
    return grouped.select(
        *SEGMENT_KEY,
        *FAULTS,
        illegal_count.cast("bigint").alias("illegal"),
        F.col("turns.row").alias("rows"),
        F.concat_ws(
            "", F.transform("turns", to_symbol), F.when(is_last, END_SYMBOL)
        ).alias("symbols"),
        (previous_initial.isNotNull() | ~is_last).alias("is_split"),
    )


def _compute_transfer_matrices(symbols: pa.Array, costs: EditCosts) -> list[Matrix]:
    """Compute each segment's transfer matrix using a single grammar shared by all the segments."""
    *must_delete_faults, truncated_fault = FAULTS.values()
    terminal_matrices = [
        *(
            transfers.turn_matrix(
                role, fault in must_delete_faults, fault == truncated_fault, costs
            )
            for role, fault in TERMINALS[:-1]
        ),
        transfers.closing_matrix(costs),
    ]
    terminal_ids = {terminal: index for index, terminal in enumerate(TERMINALS)}
    encoded = symbols.dictionary_encode()
    distinct_sequences = [
        [terminal_ids[sequence[i : i + 2]] for i in range(0, len(sequence), 2)]
        for sequence in encoded.dictionary.to_pylist()
    ]
    matrices = build_re_pair_grammar(distinct_sequences, len(TERMINALS)).evaluate(
        terminal_matrices, transfers.product
    )
    return [matrices[index] for index in encoded.indices.to_pylist()]


def _compute_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the state ``before`` and ``after`` each segment in the optimal repair of its whole conversation.

    Only each matrix's states and costs are shuffled, because the order of its entries is enough to break ties.
    """

    def summarize_matrices(batch: pa.RecordBatch) -> list:
        matrices = _compute_transfer_matrices(batch["symbols"], costs)
        return [
            batch["id_key"],
            batch["segment"],
            [[[entry[:2] for entry in row] for row in matrix] for matrix in matrices],
        ]

    def build_boundary_matrix(segment: int, summary: list) -> Matrix:
        rows = enumerate(summary)
        return tuple(
            tuple((after, cost, [segment, before, after]) for after, cost in row)
            for before, row in rows
        )

    def resolve_boundaries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for id_key, conversation_rows in groupby(rows, itemgetter(0)):
            conversation_matrix = reduce(
                transfers.product,
                (build_boundary_matrix(*row[1:]) for row in conversation_rows),
            )
            yield from (
                (id_key, *boundary)
                for boundary in transfers.entry(conversation_matrix, START, START)[1]
            )

    schema = "id_key bigint, segment bigint, summary array<array<array<bigint>>>"
    summaries = map_slices(
        segments.select(*SEGMENT_KEY, "symbols"),
        summarize_matrices,
        schema,
        GRAMMAR_BYTES,
    )
    sorted_summaries = summaries.repartition("id_key").sortWithinPartitions(
        *SEGMENT_KEY
    )
    return map_rows(
        sorted_summaries,
        resolve_boundaries,
        "id_key bigint, segment bigint, before int, after int",
    )


def _solve_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add ``cost``, ``audit`` and ``survivors`` to each segment. A survivor's ``source`` is an index into ``rows``."""
    passthrough_schema = segments.select(
        *SEGMENT_KEY, *FAULTS, "illegal", "rows"
    ).schema

    def iter_output_turns(edit_script: str) -> Iterator[tuple]:
        source_index = 0
        for edit, initial in zip(edit_script[::2], edit_script[1::2]):
            if edit != DELETE:
                yield edit, initial, None if edit == INSERT else source_index
            source_index += edit != INSERT

    def solve_batch(batch: pa.RecordBatch) -> list:
        boundary_states = batch["before"].to_pylist(), batch["after"].to_pylist()
        total_costs, leaves = zip(
            *map(
                transfers.entry,
                _compute_transfer_matrices(batch["symbols"], costs),
                *boundary_states,
            )
        )
        edit_scripts = list(map("".join, leaves))
        result_columns = (
            list(total_costs),
            [script[::2] for script in edit_scripts],
            [list(iter_output_turns(script)) for script in edit_scripts],
        )
        return [*(batch[name] for name in passthrough_schema.names), *result_columns]

    result_ddl = "cost bigint, audit string, survivors array<struct<edit: string, initial: string, source: int>>"
    solver_input = segments.select(
        *passthrough_schema.names, "symbols", "before", "after"
    )
    return map_slices(
        solver_input,
        solve_batch,
        f"{passthrough_schema.toNullable().toDDL()}, {result_ddl}",
        GRAMMAR_BYTES,
    )
