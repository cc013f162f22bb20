"""Small synthetic corpora and DataFrame helpers for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go ku la me ni po ru sa te".split()


def prose(seed: int, words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


EDGE_CASE_DOCUMENTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ...",
    "É É é   İ 漢字 🙂 \x00 \x1c\x85",
    "same same same same same same same",
    "same same same same same same same",
    "a" * 30_000,
    prose(99, 30_000),
]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str, num_partitions: int = 2
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, plus one that needs quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "odd.name")))


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row[key] is None, row[key]))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
