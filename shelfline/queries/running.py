"""Helpers that run jobs on the tables in a data directory and write output to a scratch directory."""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.session import get_shuffle_partitions
from shelfline.sources.dataset import load, get_table_paths
from shelfline.sources.folders import Folder
from shelfline.sources.scratch import create_scratch_folder
from shelfline.sources.tables import make_ordered_writer
from shelfline.streaming.runtime import CATCH_UP, LiveJob, Pace

REPLAY_BATCHES = 3


def run_job(
    job: Callable, spark: SparkSession, data_dir: str, *input_tables: str, **options
) -> dict[str, DataFrame]:
    """Run a batch job on the named tables and return its output tables."""
    return job(
        spark,
        *get_table_paths(data_dir, *input_tables),
        create_scratch_folder(spark),
        **options
    )


def run_stream(
    start_job: Callable,
    spark: SparkSession,
    data_dir: str,
    *input_tables: str,
    **options
) -> LiveJob:
    """Run a streaming job until it has processed the named tables, then return the stopped job."""
    job = start_job(
        spark,
        *get_table_paths(data_dir, *input_tables),
        create_scratch_folder(spark),
        pace=CATCH_UP,
        **options
    )
    job.finish()
    return job


def prepare_log_replay(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[str, Pace]:
    """Rewrite a table as a log sorted by ``seq``, since its source files are unordered.

    Return the log path and a trigger config that replays it in a few micro-batches.
    """
    files_per_batch = math.ceil(get_shuffle_partitions(spark) / REPLAY_BATCHES)
    log_dir = Folder(spark, create_scratch_folder(spark)) / table_name
    make_ordered_writer("seq", REPLAY_BATCHES * files_per_batch)(
        load(spark, data_dir, table_name), log_dir
    )
    return log_dir.path, replace(CATCH_UP, max_files_per_trigger=files_per_batch)


def run_ordered_stream(
    start_job: Callable,
    spark: SparkSession,
    data_dir: str,
    log_table: str,
    *input_tables: str,
    **options
) -> LiveJob:
    """Like ``run_stream``, for a stateful job that reads its first table in ``seq`` order."""
    log_path, trigger = prepare_log_replay(spark, data_dir, log_table)
    job = start_job(
        spark,
        log_path,
        *get_table_paths(data_dir, *input_tables),
        create_scratch_folder(spark),
        pace=trigger,
        **options
    )
    job.finish()
    return job


def downcast_to_int(df: DataFrame, *columns: str) -> DataFrame:
    """Cast columns that jobs widen on read back to their original 32-bit integer type."""
    return df.withColumns({name: col(name).cast("int") for name in columns})
