"""Session helpers: a sensible local session and the shared storage folder.

Everything the library writes (saved tables, keyed stores, models, stream
progress) lives under one shared folder. On a cluster that folder is the one
named by ``spark.checkpoint.dir``, so every executor and a restarted driver
see the same files. ``quarry.store.dir`` overrides it.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STORE_CONF = "quarry.store.dir"
#: Independent jobs that are submitted at a time; each holds its own rows in memory.
AT_ONCE = 6


def build_session(master: str = "local[*]", app: str = "quarry", partitions: int = 8) -> SparkSession:
    """A session with AQE on, UTC time and the UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stores, tables and models.

    Order of lookup: ``quarry.store.dir``, then ``spark.checkpoint.dir``.
    """
    value = spark.conf.get(STORE_CONF, None)
    if value:
        return value.rstrip("/")
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return posixpath.join(value.rstrip("/"), "quarry")
    if spark.sparkContext.master.startswith("local"):
        # a single-machine session has no cluster folder: use a fresh local one for this session
        local = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set(STORE_CONF, local)
        return local
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or quarry.store.dir) to a folder all executors can reach"
    )


def store_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return posixpath.join(shared_dir(spark), *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared folder if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(store_path(spark, "_checkpoints"))


def fresh_name(prefix: str) -> str:
    """A unique folder name for one write."""
    return f"{prefix}{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, work: Callable[[Any], Any], items: Iterable) -> list:
    """``work`` on each item, several at a time, so that small independent jobs share the cluster instead of queueing.

    Results come in the order of the items. The first error is raised once the running jobs have ended; jobs not yet
    started are then left out.
    """
    shared_dir(spark)  # a local session settles on its folder before the jobs ask for it
    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:
        jobs = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
        try:
            return [job.result() for job in jobs]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
