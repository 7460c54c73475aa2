"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import shutil
import sysconfig
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every churn job relies on: AQE for runtime re-planning and skew
# splitting, UTC so month arithmetic never shifts, and Arrow for the few
# pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "churnwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the defaults above; used by scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, unless they find it by themselves.

    They do where it is installed with pip or its folder is on ``PYTHONPATH``.
    """
    source, app = Path(__file__).resolve().parent, spark.sparkContext.applicationId
    known = [sysconfig.get_paths()["purelib"], *os.environ.get("PYTHONPATH", "").split(os.pathsep)]
    if app in _SHIPPED or any(path and Path(path).resolve() == source.parent for path in known):
        return
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='churnwise-')}/churnwise", "zip", source.parent, source.name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and other files that only this job needs.

    Read from ``spark.checkpoint.dir``.  Only a local session without the
    setting gets a fresh temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="churnwise-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


OUTPUT_SETTING = "spark.churnwise.output.dir"


def output_dir(spark: SparkSession) -> str:
    """Lasting home of published tables, models, extracts and logs, the same for every job.

    Named by ``spark.churnwise.output.dir``; without it, a folder in Spark's
    warehouse, which a cluster's jobs share.
    """
    path = spark.conf.get(OUTPUT_SETTING, None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/churnwise"
    return path.rstrip("/")


def stored_for_fitting(df, rows_per_task: int = 50_000):
    """``df`` checkpointed in as few partitions as its rows need.

    Boosting runs several small jobs per round, so empty tasks would cost more
    than the work on a small table; a large one keeps all its partitions.
    """
    stored = materialise(df)
    return stored.coalesce(max(1, -(-stored.count() // rows_per_task)))


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where one result feeds many branches of later plans (fitted
    statistics, model fits), so the upstream plan runs once and a lost
    executor recomputes from the checkpoint, not from the raw tables.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
