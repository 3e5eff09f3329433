"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int | None = 8, app: str = "factorylens", extra: dict | None = None
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    With ``master=None`` the master comes from the launcher (``spark-submit``
    on a cluster); with ``shuffle_partitions=None`` the cluster's setting stays.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    conf = dict(BASE_CONF)
    if master and master.startswith("local"):
        # In local mode every task runs inside the driver's JVM.
        conf["spark.driver.memory"] = "12g"
    for k, v in {**conf, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Executors and the driver must all reach this folder, so on a cluster the
    setting is required.  Only a session whose tasks run inside the driver
    (``local[...]``) gets a fresh local folder when the setting is absent.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        d = tempfile.mkdtemp(prefix="factorylens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for a table this run writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def store_path(spark: SparkSession, name: str) -> str:
    """Where a job keeps a table from one run to the next: below the folder that ``spark.factorylens.store.dir`` names.

    Without that setting the job writes a table of its own, as ``scratch_path`` places it.
    """
    folder = spark.conf.get("spark.factorylens.store.dir", None)
    return f"{folder.rstrip('/')}/{name}" if folder else scratch_path(spark, name)


# Intermediate tables this process has written, for release_scratch.
_written: dict[str, DataFrame] = {}


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and return the stored table.

    Used where one intermediate result feeds several branches of a plan, so
    the upstream work runs once, lost executors cost only a re-read, and the
    lineage is cut there.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    _written[path] = df.sparkSession.read.schema(df.schema).parquet(path)
    return _written[path]


def release_scratch(spark: SparkSession, *tables: DataFrame) -> None:
    """Delete ``tables``, or else all intermediate tables, that ``materialize`` wrote in this process.

    Call it when nothing reads them any more: a job has stored or shown its
    result, or a later step no longer needs the tables of an earlier one.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    for name in [p for p, df in _written.items() if not tables or any(df is t for t in tables)]:
        path = jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(conf).delete(path, True)
        del _written[name]


def filesystem_of(location: str):
    """The pyarrow filesystem and path for a folder or file location (plain path, ``file:`` or other URI)."""
    from pyarrow import fs as pafs

    if location.startswith("file:"):
        location = "/" + location[len("file:"):].lstrip("/")
    if "://" not in location:
        return pafs.LocalFileSystem(), os.path.abspath(location)
    return pafs.FileSystem.from_uri(location)
