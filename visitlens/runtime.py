"""Session settings and shared working folders.

Jobs that must cut lineage (ordered indexes, fold models, streaming state)
write into the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh private folder,
which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every session of this library should carry.  UTC is not required
#: for correctness (calendar fields are computed from epoch arithmetic), but it
#: keeps displayed timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "visitlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local") and "spark.driver.memory" not in conf:
            # In local mode the driver JVM runs every task.
            conf = {**conf, "spark.driver.memory": "12g"}
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, shared by all executors.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    A local-mode session without one gets a new private folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="visitlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself (``shared_dir`` adds a folder per
    application); outputs meant to outlive one application go here."""
    current = shared_dir(spark).rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else current.rsplit("/", 1)[0]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    path = f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes a job's result as a Parquet table in a fresh folder and reads it back."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint into the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hadoop_path(spark: SparkSession, path: str):
    """(Path, FileSystem) of a path, through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_signature(spark: SparkSession, path: str) -> list:
    """(file, size, modification time) of every file below a path, on any file
    system that the session can read; empty if there is none."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    files, out = fs.listFiles(p, True), []
    while files.hasNext():
        file = files.next()
        out.append([file.getPath().toString(), file.getLen(), file.getModificationTime()])
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_once(spark: SparkSession, final: str, write) -> bool:
    """Writes a folder at most once: ``write(staging)`` fills a hidden staging
    folder beside ``final``, which is then renamed into place.  If ``final``
    already exists (an earlier attempt finished it) nothing is replaced and the
    staging copy made here is removed.  Returns whether this call wrote it."""
    parent, name = final.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
    final_path, fs = hadoop_path(spark, final)
    if fs.exists(final_path):
        return False
    write(staging)
    staging_path, _ = hadoop_path(spark, staging)
    fs.mkdirs(final_path.getParent())
    if fs.rename(staging_path, final_path):
        return True
    if fs.exists(staging_path):
        fs.delete(staging_path, True)
    if not fs.exists(final_path):
        raise RuntimeError(f"could not write {final}")
    return False
