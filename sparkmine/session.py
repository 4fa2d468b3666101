"""Session helpers: checkpoint folder, lineage cuts and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and restartable jobs keep their
    state below it, so it must be a folder every executor can reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh
        # folder of its own stands in for the cluster's checkpoint folder.
        root = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running iterative jobs"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint instead of replaying every earlier round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def materialize(df: DataFrame, path: str, *metrics) -> tuple[DataFrame, dict]:
    """Writes ``df`` as Parquet at ``path`` and reads it back, with aggregate ``metrics``.

    The metrics (aliased aggregate columns) are observed during the same write,
    so one Spark job both cuts the lineage and measures the data.
    """
    from pyspark.sql import Observation

    values: dict = {}
    if metrics:
        obs = Observation()
        df.observe(obs, *metrics).write.mode("overwrite").parquet(path)
        values = obs.get
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), values


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a scratch folder this job created itself (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def ship_by_value(module) -> None:
    """Pickles the functions of ``module`` by value when they run in Python workers.

    Task code defined in this package then travels with the closure, so
    executors need no copy of the package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
