"""Session helpers: building a session for scripts and tests, and shared work folders.

Jobs that stage intermediate tables or cut lineage write into the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Work folders handed out by this process and not yet removed.
_made: list[str] = []


def build_session(app_name: str = "worldtone", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with adaptive execution and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor shares")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="worldtone-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    _made.append(f"{root}/{label}-{uuid.uuid4().hex}")
    return _made[-1]


@contextmanager
def work_dirs_removed(spark: SparkSession) -> Iterator[None]:
    """Run a job whose results are written elsewhere, then remove the work folders that it made."""
    start = len(_made)
    try:
        yield
    finally:
        for made in _made[start:]:
            path = spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        del _made[start:]
