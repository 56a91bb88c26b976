"""Building a Spark session and finding the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "tillroll", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` unset so spark-submit decides; locally pass
    ``local[N]``.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streams keep their state on disk, not in the executors' heap.
        .config("spark.sql.streaming.stateStore.providerClass", STATE_ON_DISK)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, registered for ``checkpoint()``.

    Jobs keep their intermediate tables and streaming checkpoints below it. On a
    cluster it must name storage that the driver and all executors share, so a
    missing setting is an error there; in local mode, where all run in one
    process, a fresh temporary folder takes its place.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or getattr(spark, "_tillroll_checkpoint_base", None)
    if not base:
        if not re.match(r"local(\[[^,\]]*(,[^\]]*)?\])?$", sc.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        base = tempfile.mkdtemp(prefix="tillroll-checkpoint-")
        spark._tillroll_checkpoint_base = base
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def ship_package(spark: SparkSession) -> None:
    """Make ``tillroll`` importable in Python workers that run ``mapInPandas`` code.

    When the package is installed on every node this does nothing useful but
    no harm; otherwise the package is zipped once per Spark context and added
    with ``addPyFile``, the standard way to ship Python code to executors.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tillroll_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tillroll-pyfiles-"), "tillroll.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    sc._tillroll_shipped = True
