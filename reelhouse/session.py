"""Session helpers: a sensible local session and the shared work folder.

Jobs that persist data (raw/staged/published zones, lineage cuts of
iterative algorithms) write under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a
lost executor never takes written data with it.  Only a local session
without that setting (tests, a laptop) gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIR_CONF = "reelhouse.local.workdir"


def build_session(master: str = "local[*]", app_name: str = "reelhouse", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs.

    AQE stays on so joins switch to broadcast from *measured* sizes and
    skewed partitions are split at run time; the session zone is UTC so
    the zone-less timestamps of the tables are never shifted; streaming
    state is kept in RocksDB rather than on the JVM heap.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Streaming state (seen payment ids, open windows) lives in RocksDB,
        # so it can outgrow executor memory.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    local session gets a fresh private folder (and it is registered as the
    checkpoint folder); any other master must name one, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    own = spark.conf.get(_LOCAL_DIR_CONF, None)
    if own:
        return own
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    own = tempfile.mkdtemp(prefix="reelhouse-")
    sc.setCheckpointDir(os.path.join(own, "checkpoints"))
    spark.conf.set(_LOCAL_DIR_CONF, own)
    return own


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/reelhouse/{purpose}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Tables that one run of a job writes to cut lineage or to read a result twice.

    They lie in a new folder under the shared folder, so a lost executor
    costs only the tasks it was running.  ``drop`` removes tables that this
    object wrote once nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = fresh_dir(spark, purpose)
        self.paths: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self.paths)}"
        self.paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, keep: int = 0) -> None:
        """Remove the tables written so far, except the last ``keep``."""
        done = len(self.paths) - keep
        for path in filter(None, self.paths[:done]):
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        self.paths[:done] = [""] * done


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        base = shared_dir(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{base}/reelhouse/checkpoints")
