"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidyreel.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_workspaces: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must be accessible to every executor.

    It must be configured except in local mode, which falls back to the system temp folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    return f"{_scope.get() or _get_workspace(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created in this context on exit, so that it does not accumulate."""
    with Folder(spark, _get_workspace(spark)).working_folder("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch storage to truncate lineage and tolerate executor loss.

    Unlike an RDD checkpoint, this allows column pruning downstream and gives the optimizer
    accurate size statistics for choosing broadcast joins.
    """
    return materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


def stores_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an iterative operator to materialize its result and delete its intermediate data."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = new_scratch_path(rows.sparkSession, "result")
        with scratch_scope(rows.sparkSession):
            return materialize_to_parquet(operator(rows, *args, **kwargs), result_path)

    return wrapper


def _get_workspace(spark: SparkSession) -> str:
    root = get_scratch_root(spark)
    if root not in _workspaces:
        _workspaces[root] = Folder(spark, root).add_temporary_folder("tidyreel")
    return _workspaces[root]
