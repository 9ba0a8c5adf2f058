"""Session helpers: building a session, locating shared work storage."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, ANSI on."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, model files and keyed tables.

    Uses the cluster's ``spark.checkpoint.dir``. A session on one machine may
    go without: it gets a fresh local folder. On a cluster that would scatter
    files over the executors' own disks, so there the setting is required.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="quarry-work-")
        sc.setCheckpointDir(base)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path for results that the session needs no longer than it lives.

    All of them lie in one folder per application, which is removed when the
    application's JVM ends.
    """
    folder = f"{work_dir(spark)}/scratch-{spark.sparkContext.applicationId}"
    fs, path = file_system(spark, folder)
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as its type."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """A digest of the table's files, their sizes and times: it changes when the data does."""
    fs, path = file_system(spark, os.path.join(root, f"{name}.parquet"))
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def table(spark: SparkSession, root: str, name: str):
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def load_or_fit(spark: SparkSession, path: str, load, fit):
    """Load the model saved at ``path``, or fit, save and publish it.

    The model is written to a fresh sibling folder and renamed into place,
    so readers never see a half-written model; if another job published one
    first, the rename fails and its model is used instead.
    """
    try:
        return load(path)
    except Exception:
        pass
    model = fit()
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    model.save(staging)
    jvm = spark.sparkContext._jvm
    src, dst = jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(path)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Renaming onto an existing folder would nest ours inside it, so check first.
    if fs.exists(dst) or not fs.rename(src, dst):
        # Another job published first: remove our own staging copy, use theirs.
        fs.delete(src, True)
        return load(path)
    return model
