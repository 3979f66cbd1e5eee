"""DataFrame size estimates and broadcast safety checks.

The optimizer's estimates are based on compressed file sizes and ignore exploded arrays, so a table estimated at a
few megabytes can hold many millions of rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Estimates below the broadcast threshold by at least this factor are trusted without counting rows.
SAFETY_FACTOR = 100
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to decide whether to broadcast ``df``. It is far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and tables that ``df`` reads."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def split_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes``: how much of a file one task reads."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def is_small(*dfs: DataFrame) -> bool:
    """Return whether the combined input size is within the broadcast threshold, in which case any plan is cheap."""
    return sum(map(input_bytes, dfs)) <= broadcast_limit(dfs[0].sparkSession)


def is_underestimated(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` despite too many rows or bytes. Only borderline cases are scanned."""
    threshold = broadcast_limit(df.sparkSession)
    if not threshold / SAFETY_FACTOR < estimated_size_bytes(df) <= threshold:
        return False
    row_count, size_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.struct("*").cast("string")))
    ).first()
    return row_count > MAX_BROADCAST_ROWS or (size_bytes or 0) > MAX_BROADCAST_BYTES
