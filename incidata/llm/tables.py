"""Intermediate tables that survive the loss of executors."""

from pyspark.sql import DataFrame

from incidata.session import scratch_dir


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write `df` once below the shared checkpoint folder, with Parquet's `options`, and read it back.

    Later steps read the files instead of repeating the work, and Spark knows
    the table's true size when it chooses a join.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
