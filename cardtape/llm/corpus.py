"""Helpers for reading corpus tables and splitting text into words."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    split,
    transform,
)

from cardtape.session import estimate_size_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's minimum split size. A table with fewer bytes than this per core leaves cores idle.
_SMALLEST_SPLIT = 4 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores; return a large one unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _SMALLEST_SPLIT
        else df
    )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace. Null input returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s+"), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `func` references it inside a loop over an array."""
    return transform(array(value), lambda x: func(x))[0]
