"""Session settings and the shared output folder used by jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.pipewright.outputDir"


def build_session(master: str = "local[*]", app: str = "pipewright",
                  shuffle_partitions: int | None = None, driver_memory: str = "8g",
                  **extra: str) -> SparkSession:
    """A session with the settings the library relies on.

    UTC session time zone (timestamps are NTZ), AQE with partition coalescing
    and skew-join splitting, Arrow for pandas exchange, and no web UI.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a local scratch folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="pipewright-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Shared folder for bundles and written tables.

    ``spark.pipewright.outputDir`` when set, otherwise a folder beside the
    checkpoint directory so every executor can reach it.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/pipewright-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never shared between runs."""
    path = f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"
    if ":/" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers, once per application.

    Vectorised UDFs refer to helpers of this package; shipping it with
    ``addPyFile`` means workers never depend on how the driver was started.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    import pipewright
    root = os.path.dirname(os.path.abspath(pipewright.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="pipewright-lib-"), "pipewright.zip")
    with zipfile.ZipFile(path, "w") as z:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
