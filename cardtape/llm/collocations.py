"""Collocation mining per language: find phrases whose parts rarely occur separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from cardtape.llm.frames import with_start_offsets
from cardtape.llm.phrase_counts import FILTER_BYTES, SHARDS, find_frequent_phrases
from cardtape.operators.skew import join_lookup
from cardtape.sources.scratch import materialize

SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class PhraseSpec:
    """Settings for mining the `top` phrases of each language.

    Phrases have 2 to `max_words` words and occur at least `min_count` times. A phrase is excluded
    if a longer one accounts for at least `absorbed_percent` of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    top: int = 2000
    shards: int = SHARDS
    filter_bytes: int = FILTER_BYTES


def mine_collocations(docs: DataFrame, spec: PhraseSpec = PhraseSpec()) -> DataFrame:
    """Return the top collocations per language from the `text` and `lang` columns.

    The output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`. `a` is the
    phrase count and `n` is the language's total word count. Each phrase is split at the point of
    lowest cohesion (the first on ties); `l` and `r` are the counts of the two parts, and `score` is
    their `cohesion_score`. Phrases are ranked by score and then `a`, both descending, and then by
    phrase in byte order.

    A null language becomes `und`. Null and empty texts have no words, and duplicate rows are
    counted each time. Other columns are ignored. An empty table, or a language without frequent
    phrases, produces no rows. Each text, however long, is processed by a single task using about
    twenty times its size in memory.
    """
    counts = find_frequent_phrases(
        docs, spec.max_words, spec.min_count, spec.shards, spec.filter_bytes
    )
    parts = materialize(_get_part_counts(counts))
    # A phrase contained in a much longer one is also contained in one that is just one word longer.
    is_absorbed = 100 * _to_decimal("a") >= spec.absorbed_percent * _to_decimal("count")
    absorbed = parts.where(col("part").contains(" ") & is_absorbed)
    absorbed = absorbed.select("lang", col("part").alias("phrase"))
    candidates = _find_weakest_splits(parts).join(
        absorbed, ["lang", "phrase"], "left_anti"
    )
    ranked = _rank_phrases(candidates, counts.where("length = 0")).where(
        col("rank") <= spec.top
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def cohesion_score(phrase_col: str, left_col: str, right_col: str) -> Column:
    """Return phrase count squared / (left count * right count), in millionths, rounded down.

    The result is exact for counts of up to sixteen digits.
    """
    numerator = _to_decimal(phrase_col) * _to_decimal(phrase_col) * SCORE_SCALE
    return call_function(
        "div", numerator, _to_decimal(left_col) * _to_decimal(right_col)
    )


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(16,0)")


def _get_part_counts(counts: DataFrame) -> DataFrame:
    """Return the left and right `part`, each with its `count`, for every phrase split (`cut`)."""
    phrases = counts.where(col("length") > 1).withColumnRenamed("count", "a")
    splits = phrases.withColumn("cut", explode(sequence(lit(1), col("length") - 1)))
    stack_expr = (
        "stack(2, true, substring_index(phrase, ' ', cut), "
        "false, substring_index(phrase, ' ', cut - length)) AS (is_left, part)"
    )
    parts = splits.selectExpr("lang", "phrase", "a", "cut", stack_expr)
    count_lookup = counts.select("lang", col("phrase").alias("part"), "count")
    return join_lookup(parts, count_lookup, ["lang", "part"])


def _find_weakest_splits(parts: DataFrame) -> DataFrame:
    partitioned = parts.repartition("lang", "phrase")
    splits = partitioned.groupBy("lang", "phrase", "a", "cut").agg(
        max_by("count", "is_left").alias("l"), min_by("count", "is_left").alias("r")
    )
    weakest_split = F.min(
        struct(cohesion_score("a", "l", "r").alias("score"), "cut", "l", "r")
    )
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split.alias("at"))
        .select("*", "at.*")
    )


def _rank_phrases(phrases: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Add `rank` and `n`. A range-partitioned sort avoids sending a whole language to one task."""
    sort_keys = {"minus_score": -col("score"), "minus_a": -col("a")}
    keyed = phrases.drop("at").withColumns({**sort_keys, "one": lit(1)})
    indexed = materialize(
        with_start_offsets(keyed, ["lang", *sort_keys, "phrase"], "one")
    )
    lang_offsets = indexed.groupBy("lang").agg(F.min("start").alias("first"))
    lang_stats = lang_offsets.join(
        word_counts.select("lang", col("count").alias("n")), "lang"
    )
    joined = join_lookup(indexed, materialize(lang_stats), ["lang"])
    return joined.withColumn("rank", col("start") - col("first") + 1)
