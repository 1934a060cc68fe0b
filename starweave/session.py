"""Session helpers: table paths and the shared work folder."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it. A local
    session without the setting gets a private folder so that tests run; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="starweave-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for job ``name`` in the shared folder.

    With ``fresh`` the folder gets a unique suffix, so a run never reads or
    replaces what another run wrote.
    """
    base = f"{shared_dir(spark)}/starweave/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def local_table(spark: SparkSession, columns: dict[str, str], rows: list) -> DataFrame:
    """A table of rows that the driver already holds, such as a list of files.

    The rows become part of the plan; a table made from a plain list would
    start Python workers in every job that uses it.
    """
    schema = ", ".join(f"{name}: {kind}" for name, kind in columns.items())
    text = json.dumps([dict(zip(columns, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


@contextmanager
def setting(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Give a session option another value for the time of a ``with`` block."""
    before = spark.conf.get(option, None)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, before)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list many paths in a few tasks for each core.

    By default it starts a task for every path, up to 10,000, which takes far
    longer than the listing itself. A value that the session has is kept.
    """
    option = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(option, None) is None:
        spark.conf.set(option, str(4 * spark.sparkContext.defaultParallelism))


def run_concurrently(tasks: list, max_workers: int | None = None) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent
    jobs from driver threads; results come back in task order and the first
    failure is raised. Spark schedules the jobs' tasks side by side, so small
    independent writes share the cluster instead of queueing."""
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
