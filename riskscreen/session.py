"""Session settings and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "riskscreen", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and UTC time; extra settings override."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A local session without one gets a private folder; a cluster session must
    name a shared one, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="riskscreen-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """The rows of df written to the shared checkpoint folder and read back, cutting lineage.

    Used where one intermediate result feeds several branches of a plan, so the
    scans and shuffles below it run once, and a lost executor re-reads stored
    data instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/riskscreen/{job}/{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, step: Callable, items: Iterable) -> list:
    """step of every item, in order, with their Spark jobs running at the same time.

    Fits consist of many short jobs that leave cores idle; other fits can use those.
    """
    items = list(items)
    if not items:
        return []
    # every thread needs its own wrapped function, as each takes over the caller's job settings
    steps = [inheritable_thread_target(spark)(lambda i=i: step(i)) for i in items]
    with ThreadPool(len(items)) as pool:
        return pool.map(lambda run: run(), steps, chunksize=1)


def env_or(name: str, default: str) -> str:
    return os.environ.get(name, default)
