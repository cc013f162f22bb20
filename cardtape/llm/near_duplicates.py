"""Near-duplicate clustering using MinHash LSH with tensored banding.

Each text gets 28 half-keys of three minhashes, and each pair of half-keys indexes one hash table.
This yields 378 tables from 84 minhashes, where standard banding would need 2,268. See Andoni and
Indyk, "Efficient algorithms for substring near neighbor problem", 2006. The false negative rate
is about 1 in 200,000 at a Jaccard similarity of 0.75, and 1 in 20 million at 0.8.

1. Deduplicate identical shingle sets into one node, so a million copies cost the same as one.
2. Build bucket keys only from half-keys that are shared with another node.
3. Verify each node against one pivot, the most central node in any of its buckets.
4. Run an exact similarity search on the members of buckets that still span multiple clusters.

Buckets are never truncated or expanded into all pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from cardtape.llm import set_links
from cardtape.llm.batches import add_columns
from cardtape.llm.frames import join_with_auto_broadcast, join_to_groups, salted_join
from cardtape.llm.shingles import shingle_sets
from cardtape.operators.skew import shuffle_partitions
from cardtape.sources.scratch import materialize, materialize_with_cleanup

_ROW_KEY = ["id_hash", "text_hash"]


@dataclass(frozen=True)
class SimilaritySpec:
    """MinHash settings: `shingle_words` is the shingle size and `percent` the Jaccard threshold."""

    shingle_words: int = 5
    percent: int = 75
    collections: int = 28
    hashes_per_collection: int = 3


def cluster_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) row.

    `component_id` is the minimum ID in the connected component, and `kept` is true if it equals the
    row's ID. Text shorter than the shingle size forms a single shingle. Text that is null or has no
    words never matches. Matching uses text only: duplicate rows and IDs are preserved, and
    `component_id` is null only if every ID in the cluster is null. Empty input returns no rows.
    Each text is shingled in a single task, regardless of length.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return _assign_clusters(docs_df, similarity).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the minimum ID, preserving all columns."""
    representatives_df = materialize_with_cleanup(
        lambda: _select_representatives(_assign_clusters(docs_df, similarity))
    )
    keyed_df = docs_df.select(struct("*").alias("doc"), *_row_key())
    retained_df = join_with_auto_broadcast(keyed_df, representatives_df, _ROW_KEY)
    # Rows with the same ID and text as a representative also match the join, so deduplicate them.
    tiebreaker = to_json(col("doc").dropFields("text"))
    return _first_per_group(retained_df, _ROW_KEY, tiebreaker).select("doc.*")


def _row_key() -> list[Column]:
    values = (col("doc_id"), coalesce(col("text").cast("string"), lit("")))
    return [xxhash64(value).alias(name) for value, name in zip(values, _ROW_KEY)]


def _select_representatives(df: DataFrame) -> DataFrame:
    fallback_keys = [when(col("component").isNull(), col(key)) for key in _ROW_KEY]
    representatives_df = _first_per_group(
        df, ["component", *fallback_keys], asc_nulls_last("doc_id"), "text_hash"
    )
    return representatives_df.select(*_ROW_KEY)


def _first_per_group(
    df: DataFrame, group_cols: list, *order_cols: Column | str
) -> DataFrame:
    """Return each group's first row. Spark also limits before the shuffle, so large groups are cheap."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(col("place") == 1).drop("place")


def _assign_clusters(docs_df: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    texts_df = docs_df.select("doc_id", "text", *_row_key())
    signatures_df = materialize(_compute_signatures(texts_df, similarity))
    non_empty_df = signatures_df.where(col("n_shingles") > 0)
    nodes_df = materialize(
        non_empty_df.groupBy("fingerprint")
        .agg(
            count("*").alias("size"),
            F.min("doc_id").alias("least_id"),
            first(struct(*_ROW_KEY, "halves")).alias("example"),
        )
        .select("*", "example.*", monotonically_increasing_id().alias("node"))
        .drop("example")
    )
    assigned_df = set_links.with_component(
        nodes_df, _link_similar_nodes(nodes_df, texts_df, similarity)
    )
    labels_df = assigned_df.groupBy("component").agg(
        F.min("least_id").alias("component_id"), count("*").alias("size")
    )
    members_df = assigned_df.select("fingerprint", "node", "component")
    labeled_df = join_to_groups(
        members_df, materialize(labels_df), "component", "node"
    ).drop("size", "node")
    clustered_df = salted_join(
        non_empty_df.drop("halves"), labeled_df, nodes_df, "fingerprint", "row"
    )
    empty_docs_df = signatures_df.where(col("n_shingles") == 0).withColumn(
        "component_id", col("doc_id")
    )
    return clustered_df.unionByName(
        empty_docs_df.drop("halves"), allowMissingColumns=True
    )


def _compute_signatures(texts_df: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    def compute_batch_signatures(batch: pa.Array) -> tuple:
        sets = shingle_sets(batch, similarity.shingle_words)
        half_keys = sets.half_keys(
            similarity.collections, similarity.hashes_per_collection
        )
        return np.diff(sets.bounds), *sets.fingerprints(), half_keys

    schema = "n_shingles bigint, high bigint, low bigint, halves array<bigint>"
    signatures_df = add_columns(texts_df, schema, compute_batch_signatures).withColumn(
        "fingerprint", array("high", "low")
    )
    return signatures_df.drop("text", "high", "low").withColumn(
        "row", monotonically_increasing_id()
    )


def _link_similar_nodes(
    nodes_df: DataFrame, texts_df: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    candidates_df = _find_candidate_nodes(
        nodes_df.withColumn("component", col("node"))
    ).drop("component")
    sets_df = _load_shingle_sets(
        nodes_df.join(candidates_df, "node", "left_semi"), texts_df, similarity
    )
    members_df = _assign_lsh_buckets(candidates_df)
    buckets_df = members_df.groupBy("bucket").agg(
        count("*").alias("size"),
        max_by("node", "centrality").alias("other"),
        F.max("centrality").alias("pull"),
    )
    collisions_df = join_to_groups(
        members_df, materialize(buckets_df.where("size > 1")), "bucket", "node"
    )
    pivots = collisions_df.where(col("node") != col("other")).groupBy("node")
    pivots = materialize(pivots.agg(max_by("other", "pull").alias("other")))
    components_df = set_links.find_components(
        set_links.verify_pairs(pivots, sets_df, similarity.percent)
    )

    members_df = _assign_lsh_buckets(
        _find_candidate_nodes(set_links.with_component(candidates_df, components_df))
    )
    is_unresolved = (F.min("component") != F.max("component")).alias("is_open")
    buckets_df = (
        members_df.groupBy("bucket")
        .agg(count("*").alias("size"), is_unresolved)
        .where("is_open")
    )
    unresolved_df = join_to_groups(
        members_df, materialize(buckets_df), "bucket", "node"
    ).select("node")
    unresolved_sets_df = join_with_auto_broadcast(
        sets_df, materialize(unresolved_df.distinct()), ["node"]
    )
    return set_links.merge_linked_components(
        unresolved_sets_df, components_df, similarity.percent
    )


def _find_candidate_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return nodes that may share a bucket with another `component`, with their shared half-keys.

    A document from which many near-duplicates derive has the highest `centrality`.
    """
    half_keys_df = nodes_df.select("node", "component", explode("halves").alias("half"))
    spans_components = (F.min("component") != F.max("component")).alias("crosses")
    shared_keys_df = half_keys_df.groupBy("half").agg(
        count("*").alias("size"), spans_components
    )
    shared_keys_df = materialize(shared_keys_df.where("crosses").drop("crosses"))
    tiebreaker = pmod(xxhash64("node"), lit(2**20))
    matched_df = join_to_groups(half_keys_df, shared_keys_df, "half", "node")
    # Each node explodes into hundreds of bucket keys, so stop Spark from coalescing partitions.
    repartitioned_df = matched_df.repartition(shuffle_partitions(nodes_df), "node")
    candidates_df = repartitioned_df.groupBy("node", "component").agg(
        sort_array(collect_list("half")).alias("halves"),
        (F.sum("size") * 2**20 + tiebreaker).alias("centrality"),
    )
    return materialize(candidates_df.where(size("halves") > 1))


def _assign_lsh_buckets(candidates_df: DataFrame) -> DataFrame:
    """Return one row per node and candidate bucket, keyed by a pair of the node's half-keys."""
    half_keys_df = candidates_df.select(
        "*", posexplode("halves").alias("place", "half")
    )
    remaining_keys = F.slice("halves", col("place") + 2, size("halves"))
    key_pairs_df = half_keys_df.withColumn("second", explode(remaining_keys))
    bucket = xxhash64("half", "second").alias("bucket")
    return key_pairs_df.select(*candidates_df.drop("halves").columns, bucket)


def _load_shingle_sets(
    nodes_df: DataFrame, texts_df: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Recompute shingles from one text per node, which is cheaper than storing every document's set."""

    def compute_batch_shingles(batch: pa.Array) -> tuple:
        sets = shingle_sets(batch, similarity.shingle_words)
        return sets.as_lists(), sets.parities()

    node_texts_df = join_with_auto_broadcast(
        texts_df, materialize(nodes_df.select("node", *_ROW_KEY)), _ROW_KEY
    )
    deduplicated_df = node_texts_df.select("node", "text").dropDuplicates(["node"])
    sets_df = add_columns(
        deduplicated_df,
        "shingles array<bigint>, parity array<bigint>",
        compute_batch_shingles,
    )
    return materialize(sets_df.drop("text"))
