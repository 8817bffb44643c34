"""Session helpers: the shared scratch folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution re-plans joins from runtime sizes, coalesces small
    # shuffle partitions and splits skewed ones (one shop may hold a large
    # share of all reviews).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target ~256 MB per shuffle partition after coalescing, and per scan
    # split, so tasks fit executor memory at any input size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Timestamps are UTC in every source; the library never depends on this
    # setting for correctness, but it keeps displayed values readable.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "vitrine", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints.

    The folder is the one the cluster names in ``spark.checkpoint.dir`` (or
    one set with ``SparkContext.setCheckpointDir``).  Only a local-mode
    session without that setting gets a fresh temporary folder; a cluster
    session without it is an error, because a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vitrine-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder (HDFS, object "
        "store) so that intermediate tables survive executor loss")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used location under the scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing has been written yet."""
    if path_exists(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)
