"""Ordered numbering of DataFrame rows without a single-partition window.

`Window.orderBy(...)` with no partition clause moves every row into one task.
`number_rows` instead range-partitions the rows by the ordering, sorts each
partition, counts rows per partition (a tiny aggregate: one row per
partition) and adds each partition's running offset.  Work and memory stay
spread over all partitions, and the only broadcast is the offset table whose
size is the number of partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidata.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def asc_nulls_last(*names: str) -> list[Column]:
    """Ascending sort orders with nulls last (code-point order for text)."""
    return [F.col(n).asc_nulls_last() for n in names]


def number_rows(df: DataFrame, order_by: list[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add `name` = 1..n following `order_by` (a total order gives unique numbers).

    Ties in `order_by` are numbered in an arbitrary but gap-free way.  The
    sorted rows are checkpointed with their partition ids, so that counting
    and numbering see the same rows in the same places.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by)
    tagged = reliable_checkpoint(
        ranged.sortWithinPartitions(*order_by)
        .withColumn("_np_pid", F.spark_partition_id())
        .withColumn("_np_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_np_pid").agg(F.count(F.lit(1)).alias("_np_n"))
    before = Window.orderBy("_np_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_np_pid", F.coalesce(F.sum("_np_n").over(before), F.lit(0)).alias("_np_off"))
    local_index = F.col("_np_mid") - F.shiftleft(F.col("_np_pid").cast("long"), _ROW_BITS)
    numbered = tagged.join(F.broadcast(offsets), "_np_pid").withColumn(
        name, (F.col("_np_off") + local_index + 1).cast("long")
    )
    return numbered.drop("_np_pid", "_np_mid", "_np_off")
