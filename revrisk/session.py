"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: ANSI SQL, UTC, adaptive execution with skew
# splitting (hot sellers and products), and Arrow for the pandas paths.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "revrisk") -> SparkSession:
    """A local session for tests and single-machine runs.

    On a cluster, build the session with the cluster's own settings and call
    :func:`ensure_checkpoint_dir` instead.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder; only when none is set and the
    session is local, create a fresh one under the system temp folder.

    On a cluster executors would each write to their own disk, so a missing
    setting is an error there."""
    current = checkpoint_dir(spark)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="revrisk-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for intermediate tables."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for saved models, logs and outputs of ``name``.

    Uses ``spark.revrisk.workDir`` when set, else a folder under the shared
    checkpoint folder, so every executor and later run sees the same files.
    """
    base = spark.conf.get("spark.revrisk.workDir", None) or (ensure_checkpoint_dir(spark).rstrip("/") + "/revrisk-work")
    return f"{base.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def run_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """A new folder for one run's outputs, under a stable folder per job and
    input, so that runs sort by time and none replaces another."""
    import datetime
    import uuid

    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark, name)}/{dataset_key(data_dir)}/{stamp}-{uuid.uuid4().hex[:8]}"


def dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, to keep per-dataset state
    (models, stream checkpoints) apart."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Path and reader options for streaming from ``path``.

    A folder of arriving files is read as is. A single file is named by a
    one-alternative glob (``{name}``), since the stream source takes a plain
    path as its base folder; the file's folder becomes the base path.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        parent = hadoop_path.getParent().toString()
        return f"{parent}/{{{hadoop_path.getName()}}}", {"basePath": parent}
    return path, {}
