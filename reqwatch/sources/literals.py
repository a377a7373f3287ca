"""Small DataFrames that are built inside the JVM, without starting Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return single_row_df(spark).select(*null_columns).limit(0)
