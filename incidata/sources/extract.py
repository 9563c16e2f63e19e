"""The bulk Parquet extract: eleven nullable text columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidata.schema import EXPORT_HEADER_MAP, INCIDENT_FIELDS


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet extract, projecting its eleven fields as text.

    Casting to string is a no-op for a text column and makes typed copies of
    the extract (dates, integers) acceptable too.
    """
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in INCIDENT_FIELDS])


def normalize_headers(df: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Rename header-style column names to working names; values untouched.

    Headers absent from the input are ignored; columns outside the map keep
    their name.  This is a pure projection (no data movement).
    """
    mapping = EXPORT_HEADER_MAP if mapping is None else mapping
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)
