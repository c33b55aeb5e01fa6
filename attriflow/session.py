"""Where jobs keep their outputs and checkpoints.

Outputs and checkpoints go under the shared folder the session names in
``spark.checkpoint.dir``. The setting is only filled in when the session leaves it unset
on one machine (local runs and tests), and then with a folder under the session's
warehouse directory. On a cluster it has to be set.

Jobs write intermediate results there as stages. Those of a function marked with
:func:`removes_stages` live as long as its call.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "_attriflow_checkpoints"
# The stages written since the innermost running function that removes its own began.
_stages: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("stages", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, making sure the SparkContext uses it too."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + _FALLBACK_SUBDIR
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{shared_root(spark)}/attriflow/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet into a fresh folder under the shared checkpoint root
    and return it read back.

    This cuts the lineage like a reliable checkpoint, but computes the plan only once (an
    unpersisted ``checkpoint`` computes it twice: once to count and once to save) and
    keeps the data columnar, so later reads prune columns and push filters down. The
    folder is only ever read afterwards; nothing else writes there. It goes when the function
    marked with :func:`removes_stages` that it was written in returns; without one it stays.
    """
    path = new_workspace(df.sparkSession, job)
    if (stages := _stages.get()) is not None:
        stages.append((df.sparkSession, path))
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _remove(stages: list[tuple[SparkSession, str]]) -> None:
    for spark, path in stages:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def removes_stages(job: Callable) -> Callable:
    """Remove the stages that ``job`` writes once it has returned or failed.

    If it returns a DataFrame and has written stages, the result is written as well, since it may
    depend on them, and returned read back. That result is a stage of the calling function,
    or stays if no caller removes its stages. Other outputs of the job are left alone.
    """

    @functools.wraps(job)
    def run(*args, **kwargs):
        own: list[tuple[SparkSession, str]] = []
        outside = _stages.set(own)
        try:
            result = job(*args, **kwargs)
            if own and isinstance(result, DataFrame):
                result = materialize(result, job.__name__)
                last = own.pop()
                if isinstance(outside.old_value, list):
                    outside.old_value.append(last)
            return result
        finally:
            _stages.reset(outside)
            _remove(own)

    return run


def in_parallel(function: Callable, items: Iterable, workers: int) -> list:
    """``function`` of each item, ``workers`` at a time. Stages written there belong to the caller."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [run.result() for run in [pool.submit(copy_context().run, function, item) for item in items]]
