"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import InheritableThread
from pyspark.sql import SparkSession

# Settings that matter for this workload at any scale: adaptive execution
# re-plans joins from runtime sizes, splits skewed join partitions (hot
# reactions, templates and compounds) and merges small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "chemtab",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings.

    On a cluster, leave ``master`` unset and let ``spark-submit`` choose it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh folder of its
    own; a cluster session without it is an error, since executors could not
    all see a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    # spark.checkpoint.dir is a core setting that a running session cannot
    # change; the context's checkpoint folder is the one place to record it.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chemtab-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent driver-side steps (each submitting Spark jobs) at the same time.

    Spark runs the jobs of different driver threads side by side, so one
    step's small or skewed stages no longer leave the cluster idle while the
    others wait.  Threads inherit the session's local properties.  Returns
    the steps' results in order; the first failure is raised after all
    steps have finished.
    """
    results: list[Any] = [None] * len(steps)
    errors: list[BaseException | None] = [None] * len(steps)

    def runner(i: int, step: Callable[[], Any]) -> None:
        try:
            results[i] = step()
        except BaseException as exc:  # re-raised in the calling thread below
            errors[i] = exc

    threads = [InheritableThread(target=runner, args=(i, step)) for i, step in enumerate(steps)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    for exc in errors:
        if exc is not None:
            raise exc
    return results
