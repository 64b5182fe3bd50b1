"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC rendering, AQE (partition coalescing and
# skew-join splitting) and Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library defaults, overridable through ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, allow_local: bool | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming state there.  On a cluster the setting
    must point at shared storage.  Only when the setting is unset and a local
    folder is safe (``allow_local``; by default, when the master is ``local``,
    where driver and executors share one machine) does this create a fresh
    local folder and record it in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if allow_local is None:
        allow_local = spark.sparkContext.master.startswith("local")
    if not allow_local:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Pandas UDFs, Python data sources and grouped-map functions defined here are
    pickled by reference, so executors must be able to import ``tidemark``.
    Where it is installed on the cluster's Python path this is a no-op in
    effect; otherwise the package is zipped once and added with ``addPyFile``.
    """
    import os
    import shutil

    import tidemark
    from pyspark import cloudpickle

    # Functions and classes of this package travel by value, so Python processes
    # that plan data sources or run tasks need not import it.
    cloudpickle.register_pickle_by_value(tidemark)
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tidemark-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "tidemark"), "zip", os.path.dirname(pkg), "tidemark")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
