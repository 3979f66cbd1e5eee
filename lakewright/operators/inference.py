"""Per-row inference with a user-supplied model, with responses cached to avoid paying for repeated calls."""

import math
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.plans.journal import AppendOnlyLog
from lakewright.plans.parallelism import task_count
from lakewright.plans.skew import skew_join
from lakewright.plans.workspace import materialize, new_temp_path
from lakewright.sources.files import scan_parquet

# A model takes a request and returns a text response. It runs on the executors, so it must be picklable.
Model = Callable[[dict[str, Any]], str]

# Approximate upper bound on the number of paid calls that are repeated when a task fails.
CALLS_PER_TASK = 20_000


@dataclass(frozen=True)
class Retries:
    """Retry settings for calls that raise one of the ``transient`` errors within a run.

    Delays use exponential backoff from ``first_delay`` up to ``max_delay`` seconds, with jitter so that tasks do not
    retry at the same time. ``patience`` is a circuit breaker threshold: once that many consecutive rows have exhausted
    their attempts, the task assumes the model is down and disables retries until a call succeeds.
    """

    attempts: int = 3
    first_delay: float = 0.5
    max_delay: float = 30.0
    patience: int = 5
    transient: tuple[type[Exception], ...] = (TimeoutError, ConnectionError)

    def pauses(self) -> list[float]:
        """Return the backoff delay in seconds before each retry."""
        return [
            min(self.first_delay * 2**n, self.max_delay) * random.uniform(0.5, 1)
            for n in range(self.attempts - 1)
        ]


@dataclass(frozen=True)
class Endpoint:
    """A callable model wrapper with a retry policy and a ``label`` that identifies its response cache.

    Change the label whenever the responses would change. An unlabeled model is identified by its pickled bytes, so
    a different function, or the same function with different settings, never shares its cache.
    """

    model: Model
    label: str | None = None
    retries: Retries = Retries()

    def __call__(self, request: dict[str, Any]) -> str:
        return self.model(request)

    @property
    def store_name(self) -> str:
        """The name of this endpoint's response cache directory."""
        identity = (
            cloudpickle.dumps(self.model) if self.label is None else self.label.encode()
        )
        return f"replies-{sha256(identity).hexdigest()[:32]}"


def call_model(
    df: DataFrame,
    model: Model,
    max_concurrent_calls: int,
    calls_per_task: int = CALLS_PER_TASK,
    progress: str | None = None,
    is_usable: Callable[[Column], Column] = F.isnotnull,
) -> DataFrame:
    """Replace the ``request`` struct column with the model's ``reply``, or the ``error`` it raised.

    At most ``max_concurrent_calls`` calls run at once across the cluster. Large inputs are processed in batches
    of bounded-size tasks. Each batch is materialized, so actions on the result never call the model again.

    With a ``progress`` checkpoint directory, responses are also cached across runs, keyed by model and request. A rerun
    calls the model only for rows that are new, changed or failed, or whose cached response ``is_usable`` rejects.
    """
    if max_concurrent_calls < 1:
        raise ValueError("max_concurrent_calls must be at least 1")
    spark = df.sparkSession
    endpoint = model if isinstance(model, Endpoint) else Endpoint(model)
    cache_dir = (
        f"{progress}/{endpoint.store_name}"
        if progress
        else new_temp_path(spark, "replies")
    )
    cache = AppendOnlyLog(spark, cache_dir, "_request_key string, reply string")
    results = []
    pending = df.withColumn(
        "_request_key", F.sha2(F.to_json("request", {"ignoreNullFields": "false"}), 256)
    )
    if not cache.is_new:
        cached = (
            cache.read()
            .filter(is_usable(F.col("reply")))
            .groupBy("_request_key")
            .agg(F.min("reply").alias("reply"))
        )
        salted = pending.withColumn("_source", F.spark_partition_id())
        joined = materialize(
            skew_join(
                salted, cached, ["_request_key"], "left", split_by="_source"
            ).drop("_source")
        )
        results.append(
            joined.filter(F.isnotnull("reply"))
            .drop("request")
            .withColumn("error", F.lit(None))
        )
        pending = joined.filter(F.isnull("reply")).drop("reply")

    num_tasks = min(max_concurrent_calls, task_count(spark))
    infer_partition = partial(
        _run_inference, endpoint, max_concurrent_calls // num_tasks
    )
    schema = (
        StructType(list(pending.drop("request").schema))
        .add("reply", "string")
        .add("error", "string")
    )
    for batch_df in _split_into_batches(
        pending, math.ceil(pending.count() / (num_tasks * calls_per_task))
    ):
        results.append(
            cache.add(
                batch_df.repartition(num_tasks).mapInArrow(infer_partition, schema)
            )[0]
        )
    return reduce(DataFrame.unionByName, results).drop("_request_key")


def _split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` disjoint batches of similar size that can be read independently."""
    if num_batches <= 1:
        return [df]
    staging_dir = new_temp_path(df.sparkSession, "requests")
    batched_df = df.withColumn(
        "wave_number", F.monotonically_increasing_id() % num_batches
    )
    batched_df.write.parquet(staging_dir, partitionBy="wave_number")
    staged_df = scan_parquet(df.sparkSession, staging_dir, batched_df.schema)
    return [
        staged_df.filter(F.col("wave_number") == batch_id).drop("wave_number")
        for batch_id in range(num_batches)
    ]


def _run_inference(
    endpoint: Endpoint, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    caller = _ModelCaller(endpoint)
    with ThreadPoolExecutor(threads) as pool:
        map_fn = pool.map if threads > 1 else map
        for batch in batches:
            results = list(map_fn(caller.outcome, batch["request"].to_pylist()))
            replies = pa.array([reply for reply, _ in results], pa.string())
            errors = pa.array([error for _, error in results], pa.string())
            yield batch.drop_columns("request").append_column(
                "reply", replies
            ).append_column("error", errors)


class _ModelCaller:
    """Per-task model client that handles retries and tracks consecutive failures."""

    def __init__(self, endpoint: Endpoint):
        self.endpoint = endpoint
        self.given_up_in_a_row = 0

    def outcome(self, request: dict[str, Any]) -> tuple[str | None, str | None]:
        """Call the model and return ``(reply, error)``. Both must be valid UTF-8, which rules out lone surrogates."""
        try:
            reply = self._persist(request)
            return (
                (reply.encode().decode(), None)
                if isinstance(reply, str)
                else (None, "The reply is not text")
            )
        except Exception as error:
            return (
                None,
                f"{type(error).__name__}: {error}".encode(
                    errors="backslashreplace"
                ).decode(),
            )

    def _persist(self, request: dict[str, Any]) -> str:
        retry_policy = self.endpoint.retries
        delays = (
            retry_policy.pauses()
            if self.given_up_in_a_row < retry_policy.patience
            else []
        )
        while True:
            try:
                reply = self.endpoint(request)
            except retry_policy.transient:
                if not delays:
                    self.given_up_in_a_row += 1
                    raise
                time.sleep(delays.pop(0))
            else:
                self.given_up_in_a_row = 0
                return reply
