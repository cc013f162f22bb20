"""A spatial index for finding cards with similar stats without comparing all pairs in a group.

A group's stat vectors are sorted along a space-filling curve and split into blocks of bounded size,
so each block holds nearby vectors. Blocks are grouped into a hierarchy of bounding boxes. A
neighbour query descends the hierarchy through joins and reaches only the blocks that could hold
a match. Pruning never discards a possible match, so the search is exact.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from cardtape.market import STATS
from cardtape.operators.ordered import with_row_number
from cardtape.operators.skew import shuffle_partitions
from cardtape.sources.scratch import materialize

BLOCK_SIZE = 512

_FAN_OUT = 16

# Stats wider than this many bits are clamped on the curve, which affects speed but not results.
_CURVE_BITS = 7

# SQL expressions for the distance from a query point to a bounding box, one per stat.
GAPS_TO_BOX = [
    f"greatest(low_{stat} - {stat}, {stat} - high_{stat}, 0)" for stat in STATS
]


@dataclass(frozen=True)
class StatBlocks:
    """A block index. `packs` has one row per `group` and `block`, with its sorted `members`.

    `levels` holds the bounding boxes, from the coarsest down to single blocks. It is empty if
    every group fits in one block.
    """

    packs: DataFrame
    group: str
    levels: list[DataFrame]

    @classmethod
    def of(
        cls, points: DataFrame, group: str, size: int = BLOCK_SIZE, **summaries: Column
    ) -> "StatBlocks":
        """Index rows whose `stats` are unique within their group, preserving other columns.

        `summaries` are aggregates over members, computed for every bounding box.
        """
        with_curve = points.withColumn("curve", _curve_position())
        numbered = with_row_number(with_curve, [group], ["curve", "stats"], "place")
        block = floor((col("place") - 1) / size).alias("block")
        members = sort_array(collect_list(struct(*points.drop(group).columns)))
        blocks = materialize(
            numbered.groupBy(group, block).agg(members.alias("members"))
        )
        last_block = blocks.agg(F.max("block")).first()[0] or 0
        widths = takewhile(
            lambda width: width <= last_block, (_FAN_OUT**n for n in count())
        )
        return cls(
            blocks,
            group,
            [_bounding_boxes(blocks, group, width, summaries) for width in widths][
                ::-1
            ],
        )

    def visit(
        self, queries: DataFrame, prune: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join queries to candidate blocks besides their own, as rows of `visitors` and `members`.

        Queries have the group column, their own `block` and `stats`. At each level, `prune`
        receives them joined to candidate boxes, with each box's summaries and the columns used by
        `GAPS_TO_BOX`, and returns the rows to descend into. Joins to large boxes are salted by
        `lane`, so that a huge group is not processed by a single task.
        """
        columns = queries.columns
        queries = queries.withColumns(
            {"box": lit(0), "lanes": lit(shuffle_partitions(queries))}
        )
        for boxes in self.levels:
            salted = _with_stat_columns(queries).withColumn(
                "lane", col("block") % col("lanes")
            )
            candidates = prune(
                salted.drop("lanes").join(boxes, [self.group, "box", "lane"])
            )
            queries = candidates.select(
                *columns, col("inner_box").alias("box"), "lanes"
            )
        # Each batch holds queries from only a few adjacent blocks, which bounds the row size
        # regardless of how many queries hit the target block.
        query_struct = struct(
            *(name for name in columns if name not in (self.group, "block"))
        )
        query_batches = (
            queries.where(col("box") != col("block"))
            .groupBy(self.group, "box", floor(col("block") / _FAN_OUT))
            .agg(collect_list(query_struct).alias("visitors"))
            .select(self.group, col("box").alias("block"), "visitors")
        )
        return query_batches.join(self.packs, [self.group, "block"])


def as_matrix(flat_stats: np.ndarray) -> np.ndarray:
    """Reshape a block's flattened stats into a matrix with one row per card."""
    return flat_stats.reshape(-1, len(STATS))


def _bounding_boxes(
    blocks: DataFrame, group: str, width: int, summaries: dict[str, Column]
) -> DataFrame:
    """Compute bounds for each `inner_box` of `width` blocks, once per salt of its parent `box`.

    A box has one salt value (`lane`) per block, capped at the number of shuffle partitions.
    """
    points = _with_stat_columns(blocks.select(group, "block", inline("members")))
    max_salts = lit(shuffle_partitions(blocks))
    boxes = points.groupBy(group, floor(col("block") / width).alias("inner_box")).agg(
        *(F.min(stat).alias(f"low_{stat}") for stat in STATS),
        *(F.max(stat).alias(f"high_{stat}") for stat in STATS),
        *(summary.alias(name) for name, summary in summaries.items()),
        least(F.max("block") - F.min("block") + 1, max_salts).alias("lanes"),
    )
    parent_salts = least(
        F.sum("lanes").over(Window.partitionBy(group, "box")), max_salts
    )
    boxes = boxes.withColumn("box", floor(col("inner_box") / _FAN_OUT))
    boxes = boxes.withColumn("lane", sequence(lit(0), parent_salts - 1))
    return materialize(boxes.withColumn("lane", explode("lane")))


def _with_stat_columns(df: DataFrame) -> DataFrame:
    """Unpack `stats`. Predicates on array elements generate too much code for JVM optimization."""
    return df.selectExpr(
        "*", *(f"stats[{axis}] AS {stat}" for axis, stat in enumerate(STATS))
    )


def _curve_position() -> Column:
    """Interleave the bits of a vector's six stats and decode the result as a Gray code.

    The decoding avoids most of the long jumps of a plain Z-order curve.
    """
    clamped = f"bigint(least(greatest(stat, 0), {2**_CURVE_BITS - 1}))"
    bits = (
        f"shiftleft({clamped} & {2**bit}, {bit * (len(STATS) - 1)})"
        for bit in range(_CURVE_BITS)
    )
    interleaved = f"aggregate(stats, 0L, (code, stat) -> code * 2 + {' + '.join(bits)})"
    decode = "(code, step) -> code ^ shiftright(code, step)"
    return expr(f"aggregate(array(1, 2, 4, 8, 16, 32), {interleaved}, {decode})")
