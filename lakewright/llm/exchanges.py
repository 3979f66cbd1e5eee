"""Request/response exchange that looks up corpus-wide key counts, using packed messages with a bounded fan-out.

The numbers of senders and key owners both grow with the corpus, so all-to-all messaging would grow quadratically.
Instead, each sender hash-partitions its keys into at most ``max_fan_out`` messages. If there are more owners than that,
a relay receives the messages from a cohort of senders for one range of owners, sums the counts by key, and repartitions
them. Responses return along the same path. A relay handles about as many keys as a sender, and a key present in every
sender does not become a hot key.

Keys, counts and responses are integer arrays with one column per key.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import arrow_schema, splitmix64

MAX_FAN_OUT = 256
# The sum of ``tally`` over all responses equals its sum over all owners.
MESSAGE_SCHEMA = "sender bigint, owner bigint, numbers binary, tally bigint"
# Takes the total counts of an owner's keys and the owner id; returns the owner's responses and its tally.
RequestHandler = Callable[[np.ndarray, int], tuple[np.ndarray, int]]


@dataclass(frozen=True)
class Exchange:
    """A multi-hop exchange between ``senders`` senders and at least ``min_owners`` owners.

    Key arrays have ``key_rows`` rows. Count and response arrays both have ``count_rows`` rows.
    """

    key_rows: int
    count_rows: int
    senders: int
    min_owners: int
    max_fan_out: int = MAX_FAN_OUT

    def __post_init__(self) -> None:
        if self.max_fan_out < 2:
            raise ValueError("The fan-out is at least 2")

    @property
    def hops(self) -> int:
        """Number of times a key is partitioned on the way to its owner."""
        return next(
            hops for hops in count(1) if self.max_fan_out**hops >= self.min_owners
        )

    @property
    def fan_out(self) -> int:
        """Number of partitions the keys are split into at each hop."""
        return next(
            n_partitions
            for n_partitions in count(1)
            if n_partitions**self.hops >= self.min_owners
        )

    @property
    def owners(self) -> int:
        """Total number of owners."""
        return self.fan_out**self.hops

    def requests(
        self,
        sender: int,
        keys: np.ndarray,
        counts: np.ndarray,
        hop: int = 0,
        parent: int = 0,
    ) -> list[tuple]:
        """Build request messages for distinct keys. The first key row is delta-encoded, which is compact if sorted."""
        first_owner = parent * self.fan_out
        return [
            (
                sender,
                first_owner + partition_id,
                pack(
                    [np.diff(keys[0, idx], prepend=0), *keys[1:, idx], *counts[:, idx]]
                ),
                0,
            )
            for partition_id, idx in self._deal(keys, hop)
        ]

    def answers_to(
        self, keys: np.ndarray, messages: pa.Table, hop: int = 0
    ) -> np.ndarray:
        """Decode the responses to one sender's :meth:`requests`, in the order of its keys."""
        responses = np.empty((self.count_rows, keys.shape[1]), np.int64)
        for (_, idx), payload in zip(
            self._deal(keys, hop), messages.sort_by("owner")["numbers"], strict=True
        ):
            responses[:, idx] = unpack(payload.as_py(), self.count_rows)
        return responses

    def answered(
        self, requests: DataFrame, handler: RequestHandler, hop: int = 1
    ) -> DataFrame:
        """Return one response per request, with the same ``sender`` and ``owner``."""
        schema = arrow_schema(MESSAGE_SCHEMA)

        def build_responses(
            incoming: pa.Table,
            key_indices: list[np.ndarray],
            values: np.ndarray,
            tally: int,
        ) -> pa.Table:
            payloads = [pack(values[:, idx]) for idx in key_indices]
            tallies = [tally] + [0] * (len(key_indices) - 1)
            return pa.table(
                [incoming["sender"], incoming["owner"], payloads, tallies], schema
            )

        def handle_requests(incoming: pa.Table) -> pa.Table:
            _, totals, key_indices = self._merged(incoming)
            return build_responses(
                incoming, key_indices, *handler(totals, incoming["owner"][0].as_py())
            )

        def forward_requests(incoming: pa.Table) -> pa.Table:
            keys, totals, _ = self._merged(incoming)
            outgoing = self.requests(
                incoming["cohort"][0].as_py(),
                keys,
                totals,
                hop,
                incoming["owner"][0].as_py(),
            )
            return pa.table(list(zip(*outgoing)), schema)

        def relay_responses(incoming: pa.Table, responses: pa.Table) -> pa.Table:
            keys, _, key_indices = self._merged(incoming)
            return build_responses(
                incoming,
                key_indices,
                self.answers_to(keys, responses, hop),
                sum(responses["tally"].to_pylist()),
            )

        if hop == self.hops:
            return requests.groupBy("owner").applyInArrow(
                handle_requests, MESSAGE_SCHEMA
            )
        cohort = F.pmod(
            F.xxhash64("sender"), max(math.ceil(self.senders / self.fan_out**hop), 1)
        )
        relays = requests.withColumn("cohort", cohort).groupBy("cohort", "owner")
        next_hop_responses = self.answered(
            relays.applyInArrow(forward_requests, MESSAGE_SCHEMA), handler, hop + 1
        )
        by_relay = next_hop_responses.withColumn(
            "above", F.expr(f"owner div {self.fan_out}")
        ).groupBy("sender", "above")
        return relays.cogroup(by_relay).applyInArrow(relay_responses, MESSAGE_SCHEMA)

    def _deal(self, keys: np.ndarray, hop: int) -> list[tuple[int, np.ndarray]]:
        """Hash-partition the keys, returning each non-empty partition's id and key indices, both in ascending order."""
        hashes = reduce(
            lambda acc, row: splitmix64(acc ^ row, hop), keys.astype(np.uint64), 0
        )
        partition_ids = (hashes % self.fan_out).astype(np.min_scalar_type(self.fan_out))
        order = np.argsort(partition_ids, kind="stable")
        partitions = np.split(order, np.flatnonzero(np.diff(partition_ids[order])) + 1)
        return [(int(partition_ids[idx[0]]), idx) for idx in partitions if len(idx)]

    def _merged(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Merge requests into sorted distinct keys, their total counts, and each request's indices into those keys."""
        unpacked = [
            unpack(payload, self.key_rows + self.count_rows)
            for payload in requests["numbers"].to_pylist()
        ]
        keys, counts = np.split(np.hstack(unpacked), [self.key_rows])
        keys[0] = np.concatenate([np.cumsum(deltas) for deltas, *_ in unpacked])
        ranks = _dense_rank(reduce(pair_keys, keys))
        totals = np.stack([np.bincount(ranks, row) for row in counts]).astype(np.int64)
        distinct_keys = np.empty((self.key_rows, totals.shape[1]), np.int64)
        distinct_keys[:, ranks] = keys
        return (
            distinct_keys,
            totals,
            np.split(ranks, np.cumsum([request.shape[1] for request in unpacked])[:-1]),
        )


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two id arrays into collision-free composite keys, using dense ranks if the ids would overflow 63 bits."""
    if (int(first.max()) + 1) * (int(second.max()) + 1) >= 2**63:
        first = _dense_rank(first)
        second = _dense_rank(second)
    return first * (second.max() + 1) + second


def pack(rows: list | np.ndarray) -> bytes:
    """Serialize equal-length integer rows, compressing them by byte plane since most planes are all zeros."""
    planes = np.ascontiguousarray(rows, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, rows: int) -> np.ndarray:
    """Deserialize the output of :func:`pack` into an array with ``rows`` rows."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view("<i8").reshape(rows, -1)


def _dense_rank(values: np.ndarray) -> np.ndarray:
    """Return the index of each value among the sorted distinct values."""
    return np.unique(values, return_inverse=True)[1]
