"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import is_local
from shelfline.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in the checkpoint directory, deleted on scope exit or, if unscoped, on application exit."""
    folder = _shared_folder(spark) / f"shelfline-{uuid.uuid4().hex}"
    folder.create()
    if (scope := _SCOPE.get()) is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders this thread creates within a block, such as a micro-batch, and delete them on exit."""
    created_folders = []
    token = _SCOPE.set(created_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    Uses Parquet rather than a plain checkpoint so that downstream steps can prune columns, get row counts
    from the file footers and plan joins using the actual data size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across the writes in a block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
