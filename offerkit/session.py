"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_local_work_dirs: dict[str, str] = {}


def local_session(cores: int = 8, app: str = "offerkit", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with settings suited to this library (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and written tables.

    Read from ``spark.checkpoint.dir``. When that is unset and the session is
    local, one fresh folder under the system temp directory serves the whole
    application; on a cluster the setting is required, because a machine-local
    folder would not be visible to executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        context = spark.sparkContext
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        app = context.applicationId
        if app not in _local_work_dirs:
            _local_work_dirs[app] = tempfile.mkdtemp(prefix="offerkit-")
        conf = _local_work_dirs[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(conf, "rdd-checkpoints"))
    return conf


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the work folder for one run of one job."""
    return os.path.join(work_dir(spark), purpose, uuid.uuid4().hex)


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints (used by iterative MLlib fits to cut lineage) at the
    shared work folder when the session names one; otherwise leave them off."""
    if spark.sparkContext.getCheckpointDir() is not None:
        return
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(os.path.join(conf, "rdd-checkpoints"))


def cache_memory(spark: SparkSession) -> int:
    """Bytes that the application's processes have for cached data, in all."""
    sizes = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    total = 0
    while sizes.hasNext():
        total += sizes.next()._1()
    return total


def saved(spark: SparkSession, df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new table in the work folder and read it back.

    Cuts lineage with files every executor can reach, so a lost executor costs
    no more than its running tasks and costly steps run once.
    """
    path = fresh_dir(spark, purpose)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Each row of ``df`` as ``row``, with its own ``key`` (a long), written to the work folder.

    Keys tell rows apart that share an id or have none, and stay the same however
    often the result is read.
    """
    return saved(spark, df.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "rows", "zstd")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names (local, HDFS, object store)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


class Scratch:
    """Tables needed only until later ones are written: leaving the ``with`` block deletes them.

    Spark keeps what a query shuffled until the driver's JVM has collected the query. That
    can take longer than a whole job of many steps, so each step asks for a collection.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.path, self.tables = spark, fresh_dir(spark, purpose), 0
        spark._jvm.System.gc()

    def saved(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a table of this block and read it back."""
        self.tables += 1
        path = os.path.join(self.path, str(self.tables))
        df.write.option("compression", "zstd").parquet(path)
        self.spark._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.spark._jvm.System.gc()
