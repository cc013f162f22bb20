"""Store intermediate results in scratch storage shared by all executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardtape.session import is_local
from cardtape.sources import files

_intermediate_paths: ContextVar[list[str]] = ContextVar("steps")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder that `spark.checkpoint.dir` names."""
    return f"{_get_checkpoint_dir(spark)}/cardtape-{purpose}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder that is deleted when the application exits."""
    path = new_scratch_path(spark, purpose)
    files.make_folder(spark, path)
    files.remove_at_exit(spark, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    The result survives executor loss and has no lineage. Its size is known, so the optimizer
    can decide whether to broadcast it in a join. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, mode="errorifexists")
    files.remove_at_exit(spark, path)
    _intermediate_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediates it materialized."""
    token = _intermediate_paths.set(paths := [])
    try:
        df = compute()
    finally:
        _intermediate_paths.reset(token)
    materialized_df = materialize(df)
    for path in paths:
        files.remove(df.sparkSession, path)
    return materialized_df


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so streams do not accumulate scratch files."""
    token = _intermediate_paths.set(paths := [])
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in paths:
            files.remove(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike `materialize`, this keeps row order and allows any schema."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across the block's actions. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardtape-"))
    return sc.getCheckpointDir()
