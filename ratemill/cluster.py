"""Cluster utilities for shared storage, reliable checkpoints and shipping the package to executors."""

import ctypes
import io
import logging
import math
import re
import sys
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratemill.sources import files

# At or above this many rows per core, the input splits already keep every core busy.
SELF_SPLITTING_ROWS = 500_000
# Minimum rows per group split to justify the overhead of extra calls and partial results.
MIN_PIECE_ROWS = 4_096
# Partition even tiny tables, so that small runs merge partial results the same way large ones do.
MIN_TASKS = 2
CHECKPOINT_CLEANER = "spark.cleaner.referenceTracking.cleanCheckpoints"

log = logging.getLogger("ratemill")
_validated_contexts: WeakSet = WeakSet()
_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()
# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratemill-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ratemill/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc not in _validated_contexts:
        _validated_contexts.add(sc)
        if sc.getConf().get(CHECKPOINT_CLEANER, "false").lower() != "true":
            log.warning(
                "checkpoints will stay in %s, because %s is not set",
                checkpoint_dir,
                CHECKPOINT_CLEANER,
            )
    return df.checkpoint()


def spread(
    df: DataFrame,
    n_rows: int,
    rows_per_task: int,
    group_col: str | None = None,
    n_groups: int = 1,
) -> DataFrame:
    """Repartition a small table across cores before CPU-heavy work. Large ungrouped tables are not shuffled.

    If the table has ``n_groups`` groups of similar size, numbered in ``group_col``, each group is split only as
    much as needed to use the cores, and each partition is sorted by group. Groups are often copies of one input,
    which leaves too few input splits, so a large grouped table is shuffled into partitions of bounded size.
    If there are only a few large groups, each is distributed across all partitions, so that no core is idle when
    only a subset of the groups is processed.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(MIN_TASKS, min(n_cores, math.ceil(n_rows / rows_per_task)))
    n_splits = max(1, n_partitions // n_groups)
    if n_rows >= n_cores * SELF_SPLITTING_ROWS:
        if n_groups == 1:
            return df
        n_splits = math.ceil(n_rows / n_groups / SELF_SPLITTING_ROWS)
        n_partitions = min(
            n_groups * n_splits, 2 * math.ceil(n_rows / SELF_SPLITTING_ROWS)
        )
    full_wave_tasks = n_cores * math.ceil(n_rows / (n_cores * SELF_SPLITTING_ROWS))
    if 1 < n_groups <= full_wave_tasks and n_rows >= n_groups * full_wave_tasks * max(
        MIN_PIECE_ROWS, rows_per_task
    ):
        n_partitions = n_splits = full_wave_tasks
    assigned_df = df.selectExpr(
        "*",
        f"int({group_col or 0} * {n_splits} + pmod(xxhash64(*), {n_splits})) AS _task",
    )
    df = assigned_df.repartitionById(n_partitions, "_task").drop("_task")
    return df.sortWithinPartitions(group_col) if n_groups > 1 else df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive has already been distributed with --py-files.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            path = f"{make_unique_path(spark, 'library')}.zip"
            files.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(sc)


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Workers are reused across tasks, and the allocators would otherwise hold each worker at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
