"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import swipeworks

# Functions that run in Python workers travel with the job, so executors need
# no copy of this package.
cloudpickle.register_pickle_by_value(swipeworks)

# Settings every job relies on.  Jobs cast to TIMESTAMP_NTZ explicitly
# (wall-clock values without a zone); AQE re-plans joins and splits skewed
# shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "swipeworks", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or return) a session with the library's defaults.

    In local mode the driver JVM runs every task, so its heap is the only
    memory setting that matters; it applies only when this call starts the
    JVM.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Without the setting a
    session in one local process gets a fresh temporary folder; any other
    session is refused, because its executors could not read such a folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile
        root = tempfile.mkdtemp(prefix="swipeworks-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under this session's folder in the shared checkpoint root.

    The session's folder is removed when its JVM ends.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/swipeworks-{spark.sparkContext.applicationId}"
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
        fs.deleteOnExit(hpath)
    return f"{folder}/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it from there.

    The plan above runs once, its lineage is cut, and the files survive the
    loss of an executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system (the default one without a scheme)."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its Hadoop file system."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
