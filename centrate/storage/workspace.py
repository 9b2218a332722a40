"""Scratch space and default output folders, in the shared folder that ``spark.checkpoint.dir`` names."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from centrate.storage import files

log = logging.getLogger(__name__)

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="centrate-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, label: str, lasting: bool = False
) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` exits.

    If no scope is active or ``lasting`` is true, the folder is deleted when the application ends.
    """
    scope = _scope.get()
    if lasting or scope is None:
        return files.create_temporary_folder(spark, _scratch_prefix(spark, label))
    return scope.enter_context(scoped_temp_folder(spark, label))


def scoped_temp_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a shared folder that is deleted on exit. Intended for large files read only once."""
    return files.temporary_folder(spark, _scratch_prefix(spark, label))


def resolve_output_folder(
    spark: SparkSession, requested_folder: str | None, job_name: str
) -> str:
    """Log and return a job's output folder, defaulting to a unique path that is not cleaned up."""
    folder = (
        requested_folder
        or f"{get_shared_root(spark)}/centrate-output/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the ``with`` block or decorated job."""
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a folder from ``create_scratch_folder`` and read it back to avoid recomputation.

    Unlike a cache, the table survives executor loss, and later scans read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label, lasting)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _scratch_prefix(spark: SparkSession, label: str) -> str:
    return f"{get_shared_root(spark)}/centrate-scratch/{label}"
