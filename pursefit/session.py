"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes and splits skewed join partitions; the
# session time zone fixes how UTC instants print.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "pursefit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``checkpoint()`` usable: the shared folder the cluster names, if any.

    Only a local master, whose executors share the machine, gets a temporary
    folder when none is named; a cluster without the setting is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="pursefit-ckpt-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share, for checkpoints and staged output."""
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/pursefit-runs/{job}-{uuid.uuid4().hex[:12]}"
