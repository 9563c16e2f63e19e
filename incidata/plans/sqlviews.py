"""Run Spark SQL over DataFrames exposed as temporary views for one job only."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def temp_views(spark: SparkSession, **frames: DataFrame) -> Iterator[dict[str, str]]:
    """Register each DataFrame as a uniquely named temporary view; drop them on exit.

    Yields {given name: view name}, so concurrent jobs in one session never
    see each other's views.  Only views registered here are dropped.
    """
    suffix = uuid.uuid4().hex[:8]
    names = {name: f"{name}_{suffix}" for name in frames}
    try:
        for name, df in frames.items():
            df.createOrReplaceTempView(names[name])
        yield names
    finally:
        for view in names.values():
            spark.catalog.dropTempView(view)


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run `query`, whose {name} placeholders refer to `frames`, and return its rows.

    The result is materialised as a reliable checkpoint before the views are
    dropped, so it stays valid afterwards.
    """
    from incidata.session import reliable_checkpoint

    with temp_views(spark, **frames) as names:
        return reliable_checkpoint(spark.sql(query.format(**names)))
