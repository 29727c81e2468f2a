"""Session helpers: a sensible local session and a shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "tallyho", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the library: UTC, adaptive execution on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and published tables live under it. On a cluster the
    setting must be present; only a local-mode session gets a fresh temporary folder when it is unset.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tallyho-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/tallyho-runs/{label}-{uuid.uuid4().hex[:12]}"


class LatestTable:
    """The table that a loop works on: each new state is written whole, and the one before it is given up.

    Removes only folders it has written itself. Shuffle files of past rounds stay on the executors' disks until Spark
    sees on the driver that nothing refers to them, so a collection is asked for there.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label, self._folder = spark, label, None

    def put(self, df: DataFrame) -> DataFrame:
        """Writes ``df``, which may read the state before it, and reads it back."""
        old, self._folder = self._folder, run_folder(self._spark, self._label)
        self._spark._jvm.System.gc()
        df.write.parquet(self._folder)
        if old is not None:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        return self._spark.read.schema(df.schema).parquet(self._folder)
