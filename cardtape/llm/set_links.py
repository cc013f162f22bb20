"""Exact Jaccard similarity joins between sets, and the resulting connected components.

`sets` is a materialized table of `node`, `shingles` and `parity`. `components` maps each linked
`node` to its `component`. A component is identified by its smallest node, which has no row itself.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from cardtape.llm.frames import join_with_auto_broadcast, join_to_groups, salted_join
from cardtape.llm.shingles import PARITY_WORDS
from cardtape.operators.components import connected_components
from cardtape.sources.scratch import materialize

_LINKS_PER_TASK = 250_000
_TILE_SIDE = 512
_PARTNER_GROWTH = 16
_PARTNER_SALT_BUCKETS = 32


def verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter materialized (`node`, `other`) pairs to a Jaccard similarity of at least `percent`."""
    pair_counts = materialize(pairs.groupBy("other").agg(count("*").alias("size")))
    other_sets = sets.select(
        col("node").alias("other"), col("shingles").alias("theirs")
    )
    pairs_with_shingles = pairs.select("node", "other").join(
        sets.select("node", "shingles"), "node"
    )
    joined = salted_join(pairs_with_shingles, other_sets, pair_counts, "other", "node")
    overlap = F.size(array_intersect("shingles", "theirs"))
    is_match = _meets_jaccard_threshold(
        overlap, F.size("shingles"), F.size("theirs"), percent
    )
    return joined.where(is_match).select("node", "other")


def find_components(links: DataFrame) -> DataFrame:
    """Find connected components, first compressing paths within partitions of bounded size."""
    links = materialize(links)
    num_partitions = max(1, math.ceil(links.count() / _LINKS_PER_TASK))
    return connected_components(
        links.repartition(num_partitions).mapInArrow(_compress_paths, links.schema)
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_with_auto_broadcast(df, components, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def merge_linked_components(
    sets: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Merge components until no matching pair of the given sets spans two components.

    Each pass verifies only the top k candidates per set, since one match can make thousands of
    pairs redundant. k grows with each pass until all remaining candidates have been verified.
    """
    prefixes = _rare_prefixes(with_component(sets, components), percent)
    top_k = _PARTNER_GROWTH
    while not prefixes.isEmpty():
        candidates = _candidate_pairs(with_component(prefixes, components), percent)
        # Candidate counts per node can be heavily skewed, so take the top k per salt bucket first.
        salt = pmod(xxhash64("other"), lit(_PARTNER_SALT_BUCKETS))
        top_per_bucket = _top_candidates(
            candidates.withColumn("lane", salt), top_k, "lane"
        ).distinct()
        ranked = materialize(_top_candidates(top_per_bucket, top_k).drop("lane"))
        max_rank = ranked.select(F.max("rank")).first()[0]
        if max_rank is None:
            break
        components = find_components(
            verify_pairs(ranked, sets, percent).union(components)
        )
        if max_rank < top_k:
            break
        top_k *= _PARTNER_GROWTH
    return components


def _top_candidates(
    candidates: DataFrame, top_k: int, *partition_cols: str
) -> DataFrame:
    distance_window = Window.partitionBy("node", *partition_cols).orderBy(
        "distance", "other"
    )
    ranked = candidates.withColumn("rank", dense_rank().over(distance_window))
    return ranked.where(col("rank") <= top_k)


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether the intersection size `overlap` is at least `percent` of the union size."""
    return (100 + percent) * overlap.cast("bigint") >= percent * (
        size.cast("bigint") + other_size
    )


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's rarest shingles for prefix filtering. Matching sets share at least one.

    See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008. Shingles
    unique to one component rank as the rarest and are omitted, so a text with enough of them
    produces no rows. `left` is the number of shingles from the current position to the set's end.
    """
    size = F.size("shingles").cast("bigint").alias("n")
    exploded = sets.select(
        "node", "component", size, explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component") != F.max("component")).alias("crosses")
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg(count("*").alias("size"), spans_components)
        .where("crosses")
    )
    rarest_first = sort_array(collect_list(struct("size", "shingle")))["shingle"]
    ordered = (
        join_to_groups(exploded, materialize(shared_shingles), "shingle", "node")
        .groupBy("node", "n")
        .agg(rarest_first.alias("shared"))
        .withColumn(
            "length", F.size("shared") - expr(f"(n * {percent} + 99) div 100") + 1
        )
        .where(col("length") > 0)
    )
    prefix = F.slice("shared", 1, col("length").cast("int"))
    prefixes = ordered.join(sets.select("node", "parity"), "node")
    prefixes = prefixes.select("*", posexplode(prefix).alias("place", "shingle"))
    remaining = (F.size("shared") - col("place")).alias("left")
    return materialize(prefixes.select("node", "n", "parity", "shingle", remaining))


def _candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that pass the exact prefix, positional and bitmap filters.

    For each shingle, the largest component appears only on the right side of the self-join, so its
    already linked duplicates are never compared. The join is split into tiles of bounded size.
    """
    component_counts = prefixes.groupBy("shingle", "component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.sum("count").alias("size"),
        max_by("component", "count").alias("leader"),
        (F.sum("count") - F.max("count")).alias("askers"),
    )
    members = join_to_groups(
        prefixes, materialize(shingle_stats.where("askers > 0")), "shingle", "node"
    )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_counts = {
            axis: ceil(col(axis) / _TILE_SIDE)
            for axis in (hashed_axis, replicated_axis)
        }
        df = df.withColumn(
            f"{hashed_axis}_tile", pmod(xxhash64("node"), tile_counts[hashed_axis])
        )
        return df.withColumn(
            f"{replicated_axis}_tile",
            explode(sequence(lit(0), tile_counts[replicated_axis] - 1)),
        )

    left_side = assign_tiles(
        members.where(col("component") != col("leader")), "askers", "size"
    )
    joined = left_side.alias("a").join(
        assign_tiles(members, "size", "askers").alias("b"),
        ["shingle", "askers_tile", "size_tile"],
    )
    hamming_distance = sum(
        bit_count(col("a.parity")[word].bitwiseXOR(col("b.parity")[word]))
        for word in range(PARITY_WORDS)
    )
    sizes = (col("a.n"), col("b.n"))
    right_component = col("b.component")
    return joined.where(
        ((right_component == col("b.leader")) | (right_component < col("a.component")))
        & _meets_jaccard_threshold(least("a.left", "b.left"), *sizes, percent)
        & _meets_jaccard_threshold(
            shiftright(sum(sizes) - hamming_distance, 1), *sizes, percent
        )
    ).select("a.node", col("b.node").alias("other"), hamming_distance.alias("distance"))


def _compress_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition, linking each node to the smallest node connected to it."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for batch in batches:
        for src, dst in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted((find_root(src), find_root(dst)))
            parents[max_root] = min_root
    nodes = list(parents)
    columns = [
        pa.array(values, pa.int64()) for values in (nodes, map(find_root, nodes))
    ]
    yield pa.record_batch(columns, ["node", "other"])
