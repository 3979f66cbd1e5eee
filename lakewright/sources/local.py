"""Conversion of small results between Spark and pandas."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_LOCAL_ROWS = 100_000


def to_local(df: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> pd.DataFrame:
    """Collect a small result into a pandas DataFrame. Raises ``ValueError`` if it has more than ``max_rows`` rows.

    Columns are Arrow-backed, so nulls stay distinct from NaN and integer types are preserved.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(
            f"The result has more than {max_rows} rows; aggregate or filter it first"
        )
    return arrow_table.to_pandas(types_mapper=pd.ArrowDtype)


def from_local(
    spark: SparkSession, pandas_df: pd.DataFrame, schema: StructType | str | None = None
) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, dropping the index."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pandas_df, preserve_index=False), schema
    )
