"""Session settings and the shared folder for intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD_BYTES = 8000


def build_session(master: str | None = None, app_name: str = "flockrank", **conf) -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update({k: str(v) for k, v in conf.items()})
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def compile_wide_rows(spark: SparkSession) -> None:
    """Keep the methods that Spark generates short enough for the JVM to compile.

    HotSpot interprets methods above 8000 bytes of code, several times slower.
    Spark fuses the steps of a stage into one method of up to 65535 bytes, which
    steps over dozens of columns exceed; with this limit it splits their code.
    """
    if int(spark.conf.get(METHOD_LIMIT_CONF)) > COMPILED_METHOD_BYTES:
        spark.conf.set(METHOD_LIMIT_CONF, str(COMPILED_METHOD_BYTES))


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold for one step and are put back after it."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; it
    is only filled in here for a local-mode session that left it unset.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage the executors can reach"
            )
        root = tempfile.mkdtemp(prefix="flockrank-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os`` calls."""
    return path[len("file:"):] if path.startswith("file:") else path
