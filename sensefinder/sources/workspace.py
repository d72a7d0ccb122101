"""Shared storage for checkpoints and intermediate results, so that jobs survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensefinder.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SCRATCH_DIR: ContextVar[str | None] = ContextVar("work_area", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's checkpoint folder, under the one that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_SETTING, None)
            or _get_local_checkpoint_dir(sc.master)
        )
    return sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="sensefinder-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which is worth the cost for large, frequently read DataFrames."""
    return _write_table(_SCRATCH_DIR.get(), frame)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path with the same lifetime as a table written by :func:`materialize_as_table`."""
    return _new_table_path(_SCRATCH_DIR.get(), spark)


def _new_table_path(area: str | None, spark: SparkSession) -> str:
    return f"{area or files.make_temporary_folder(spark, get_checkpoint_dir(spark))}/table-{uuid.uuid4().hex}"


def _write_table(area: str | None, frame: DataFrame) -> DataFrame:
    spark = frame.sparkSession
    path = _new_table_path(area, spark)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def work_area(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that deletes, on exit, the tables :func:`materialize_as_table` writes within it.

    Yields a function that materializes a DataFrame in the enclosing scope, for results that must outlive the block.
    """
    materialize_result = partial(_write_table, _SCRATCH_DIR.get())
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        token = _SCRATCH_DIR.set(scratch_dir)
        try:
            yield materialize_result
        finally:
            _SCRATCH_DIR.reset(token)
