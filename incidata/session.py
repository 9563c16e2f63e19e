"""Session helpers: where reliable intermediate data may be written."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs that cut lineage or stage intermediate tables write below this
    folder, which every executor can reach.  On a cluster it must be set;
    only a local-mode session (one machine) gets a private folder when it is
    missing.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="incidata-ckpt-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """`df.checkpoint()` (eager, written to the shared checkpoint folder).

    The result no longer depends on its lineage, so a lost executor costs a
    re-read of the checkpoint instead of recomputing the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/incidata-{purpose}-{uuid.uuid4().hex[:12]}"


def recommended_settings(executor_cores: int, executors: int) -> dict[str, str]:
    """Session settings these jobs are designed for on a large cluster.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions (a hot locality) and turns small joins into broadcasts at run
    time; the initial shuffle width is a few waves of all cores so that no
    partition has to spill heavily before adaptive execution can react.
    """
    cores = max(1, executor_cores * executors)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(cores * 3),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
