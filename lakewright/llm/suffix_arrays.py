"""Task-level steps of repeat detection: split a text into segments and scan a bucket's suffix array.

A *window* is ``min_length`` consecutive bytes of a text. Its *anchor* (minimizer) is the substring with the smallest
hash, so equal windows have the same anchor at the same offset. Adjacent windows usually share an anchor and are grouped
into a *segment*. Segments with the same anchor form a *bucket*, which therefore holds every occurrence of its windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Long texts are scanned for anchors in chunks of this many windows.
WINDOWS_PER_BATCH = 2**16
POSITION_MASK = np.uint64(2**32 - 1)
# Sentinel for the preceding byte at the start of a text, or when occurrences have different preceding bytes.
LEFT_DIVERSE = b""


class Segment(NamedTuple):
    """A run of ``width`` adjacent windows, preceded by the byte ``before``, that occurs ``weight`` times in the corpus.

    ``content`` starts at the first window and extends past the last. ``lead`` is the anchor's offset in ``content``.
    """

    name: bytes
    lead: int
    width: int
    before: bytes
    content: bytes
    weight: int

    def preceding(self, offset: int) -> bytes:
        """Return the byte preceding the window at ``offset``."""
        return self.content[offset - 1 : offset] if offset else self.before

    def mirrored(self, min_length: int) -> "Segment":
        """Return the reversed segment, with ``before`` set to the byte that followed the last window."""
        size = self.width - 1 + min_length
        next_byte = self.content[size : size + 1]
        reversed_content = self.content[:size][::-1]
        lead = size - self.lead - anchor_length(min_length)
        return Segment(
            self.name, lead, self.width, next_byte, reversed_content, self.weight
        )


@dataclass(slots=True)
class Interval:
    """An LCP interval: the suffix array range ``first`` to ``last`` of all suffixes sharing a ``length``-byte prefix.

    ``before`` is their common preceding byte, or ``LEFT_DIVERSE``. ``at_edge`` is true if any suffix starts its
    segment, in which case the repeat cannot be extended further left within the bucket.
    """

    length: int
    first: int
    last: int
    occurrences: int
    before: bytes
    at_edge: bool

    def absorb(self, child: "Interval") -> None:
        """Merge the next child interval into this one."""
        self.last = child.last
        self.occurrences += child.occurrences
        self.at_edge |= child.at_edge
        if self.before != child.before:
            self.before = LEFT_DIVERSE


def anchor_length(min_length: int) -> int:
    """Return about a third of the window length: long enough to be rare, short enough for many windows to share."""
    return 1 << max((min_length // 3).bit_length() - 1, 0)


def find_anchored_segments(text: bytes, min_length: int) -> np.ndarray:
    """Return one column of (anchor hash, start, lead, width) per segment. ``text`` must span at least one window."""
    chunk_starts = range(0, len(text) - min_length + 1, WINDOWS_PER_BATCH)
    return np.hstack(
        [
            _find_chunk_segments(
                text[pos : pos + WINDOWS_PER_BATCH + min_length - 1], pos, min_length
            )
            for pos in chunk_starts
        ]
    )


def _find_chunk_segments(chunk: bytes, offset: int, min_length: int) -> np.ndarray:
    """Find one chunk's segments, computing rolling hashes and sliding minima by doubling each element's span."""
    hashes = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    span = 1
    anchor_len = anchor_length(min_length)
    while span < anchor_len:
        hashes = (
            hashes[:-span] * np.uint64(pow(0x9E3779B97F4A7C15, span, 2**64))
            + hashes[span:]
        )
        span *= 2
    minima = (hashes * np.uint64(0xBF58476D1CE4E5B9) & ~POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    n_candidates = min_length - anchor_len + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    boundaries = np.concatenate(
        [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
    )
    starts = boundaries[:-1]
    anchors = (minima[starts] & POSITION_MASK).view(np.int64)
    return np.array(
        [
            hashes[anchors].view(np.int64),
            offset + starts,
            anchors - starts,
            boundaries[1:] - starts,
        ]
    )


class SuffixArray:
    """Enhanced suffix array for one bucket: sorted suffixes, longest common prefix (LCP) lengths and preceding bytes.

    ``suffixes`` holds ``(bytes, segment index, offset in segment)``. ``shared`` holds each suffix's LCP length with
    the next, or 0 if that is below ``min_length``. Suffixes that cannot start a maximal repeat are omitted.
    """

    def __init__(self, segments: Sequence[Segment], min_length: int):
        self.segments = segments
        distances = _distances_with_left_diversity(segments)
        self.suffixes = sorted(
            (content[lead - distance :], segment_index, lead - distance)
            for segment_index, (_, lead, width, _, content, _) in enumerate(segments)
            for distance in distances
            if 0 <= lead - distance < width
        )
        adjacent_pairs = pairwise(suffix for suffix, _, _ in self.suffixes)
        self.shared = [
            *(
                _common_prefix_length(a, b) if a.startswith(b[:min_length]) else 0
                for a, b in adjacent_pairs
            ),
            0,
        ]

    def repeats(self) -> list[Interval]:
        """Return the repeats that are maximal within the bucket, child intervals first."""
        return [
            interval
            for interval in self._intervals()
            if interval.before == LEFT_DIVERSE or interval.at_edge
        ]

    def openings(
        self, min_length: int
    ) -> Iterator[tuple[bytes, list[tuple[Segment, int, bytes]]]]:
        """Yield each left-maximal repeated window with its occurrences as ``(segment, offset, preceding byte)``."""
        occurrences = []
        for (suffix, segment_index, offset), lcp in zip(self.suffixes, self.shared):
            segment = self.segments[segment_index]
            if occurrences or lcp or segment.weight > 1:
                occurrences.append(
                    (segment, offset, prev_byte := segment.preceding(offset))
                )
                if not lcp:
                    if prev_byte == LEFT_DIVERSE or any(
                        other != prev_byte for _, _, other in occurrences
                    ):
                        yield suffix[:min_length], occurrences
                    occurrences = []

    def prefixes(self) -> Iterator[tuple[Interval, bytes]]:
        """Yield the interval of each distinct prefix of a suffix, repeated or not, with the next byte or ``LEFT_DIVERSE``.

        The array must have been built with a ``min_length`` of 1.
        """
        for interval in self._intervals(min_occurrences=1):
            yield interval, LEFT_DIVERSE
            suffix = self.suffixes[interval.first][0]
            for length in range(
                max(self.shared[interval.first - 1], self.shared[interval.last]) + 1,
                interval.length,
            ):
                yield replace(interval, length=length), suffix[length : length + 1]

    def _intervals(self, min_occurrences: int = 2) -> Iterator[Interval]:
        """Traverse the LCP interval tree bottom-up with a stack (Abouelhoda et al., 2004).

        Each interval is a right-maximal repeat, as is any leaf whose segment has duplicates.
        """
        stack, prev_lcp = [], 0
        for rank, ((suffix, segment_index, offset), next_lcp) in enumerate(
            zip(self.suffixes, self.shared)
        ):
            segment = self.segments[segment_index]
            if prev_lcp or next_lcp or segment.weight >= min_occurrences:
                child = Interval(
                    len(suffix),
                    rank,
                    rank,
                    segment.weight,
                    segment.preceding(offset),
                    offset == 0,
                )
                if segment.weight >= min_occurrences and len(suffix) > max(
                    prev_lcp, next_lcp
                ):
                    yield child
                while stack and stack[-1].length > next_lcp:
                    stack[-1].absorb(child)
                    yield (child := stack.pop())
                if stack and stack[-1].length == next_lcp:
                    stack[-1].absorb(child)
                elif next_lcp:
                    stack.append(
                        Interval(
                            next_lcp,
                            child.first,
                            rank,
                            child.occurrences,
                            child.before,
                            child.at_edge,
                        )
                    )
            prev_lcp = next_lcp


def _distances_with_left_diversity(segments: Sequence[Segment]) -> set[int]:
    """Return the distances from the anchor at which a segment starts or the segments' preceding bytes differ.

    Equal windows are at the same distance from the anchor. At any other distance, every repeat extends to the left.
    """
    leads = {segment.lead for segment in segments}
    if len(segments) == 1:
        return leads
    max_lead = max(leads)
    left_contexts = {
        segment.content[: segment.lead][::-1].ljust(max_lead) for segment in segments
    }
    return leads | {
        distance
        for distance, column in enumerate(zip(*left_contexts))
        if len(set(column)) > 1
    }


def _common_prefix_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )
