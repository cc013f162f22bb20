"""Mix sources according to target weights, using blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. Each output shard samples how many
of its slots to allocate to each source. A keyed permutation maps a source's n-th slot to a block,
so blocks are sampled without replacement within an epoch. Slots are then joined to blocks on the
block index, which avoids hot keys regardless of source size. Text is not shuffled until the end.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    forall,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardtape.llm.batches import expand_ranges, splitmix64
from cardtape.llm.corpus import evaluate_once, split_on_whitespace
from cardtape.llm.frames import with_start_offsets
from cardtape.operators.skew import shuffle_partitions
from cardtape.sources.scratch import materialize

MAX_SOURCES = 100_000
# The plan stores one count per (shard, source) pair. Plans above this limit are rejected.
_MAX_PLAN_CELLS = 4_000_000
_FEISTEL_ROUNDS = 6
_SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, length bigint"

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixSpec:
    """Settings for a mix of `share` times the corpus size, using each word at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A mix plan: materialized documents, source metadata and the word ranges assigned to each slot."""

    docs: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with `size`, `source_size`, `target` and `taken` (words sampled)."""
        sampled_words = F.sum(col("stop") - col("first")).alias("taken")
        usage_df = self.docs.join(
            self.pieces.groupBy("row").agg(sampled_words), "row", "left"
        )
        usage_df = _with_source(usage_df, self.sources).fillna(0, "taken")
        return _restore_carried_columns(
            usage_df, "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the mix as documents, with one row per contiguous document span per epoch.

        A document that is sampled in full keeps its original text.
        """
        bounds_df = self.pieces.groupBy("row", "epoch").agg(
            collect_list("first").alias("firsts"), collect_list("stop").alias("stops")
        )
        starts = sort_array(array_except("firsts", "stops")).alias("first")
        stops = sort_array(array_except("stops", "firsts")).alias("stop")
        spans_df = self._with_text(
            bounds_df.select("row", inline(arrays_zip(starts, stops)))
        )
        return _restore_carried_columns(
            spans_df.select(col("doc").withField("text", col("text")).alias("doc"))
        )

    def blocks(self) -> DataFrame:
        """Return the mix as blocks with `shard`, `slot`, `source`, `size`, `doc_ids` and `text`.

        Only a source's trailing block and its last sampled block can be partial.
        """
        sorted_spans = sort_array(collect_list(struct("offset", "doc.doc_id", "text")))
        size = F.sum(col("stop") - col("first")).alias("size")
        return (
            self._with_text(self.pieces)
            .groupBy("shard", "slot", "source")
            .agg(
                size,
                sorted_spans["doc_id"].alias("doc_ids"),
                array_join(sorted_spans["text"], "\n").alias("text"),
            )
        )

    def _with_text(self, spans_df: DataFrame) -> DataFrame:
        """Add the text of each span, shuffling and tokenizing each document only once."""
        span_struct = struct(*(name for name in spans_df.columns if name != "row"))
        doc_spans_df = spans_df.groupBy("row").agg(
            collect_list(span_struct).alias("wanted")
        )
        text = col("doc.text")

        def is_full_document(span: Column) -> Column:
            return span["stop"] - span["first"] == col("size")

        def add_span_text(span: Column, words: Column) -> Column:
            positions = sequence(
                span["first"].cast("int"), span["stop"].cast("int") - 1
            )
            span_text = array_join(
                transform(positions, lambda position: words[position]), ""
            )
            return span.withField(
                "text", when(is_full_document(span), text).otherwise(span_text)
            )

        words_with_whitespace = regexp_extract_all(text, lit(r"\S+\s*"), 0)
        spans_with_text = evaluate_once(
            when(~forall("wanted", is_full_document), words_with_whitespace),
            lambda words: transform("wanted", lambda span: add_span_text(span, words)),
        )
        joined_df = self.docs.join(doc_spans_df, "row").withColumn(
            "filled", spans_with_text
        )
        joined_df = joined_df.withColumn("doc", col("doc").withField("text", lit("")))
        return joined_df.select("doc", "source", inline_outer("filled"))


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    spec: MixSpec = MixSpec(),
    carry: Sequence[str] = ("*",),
) -> MixPlan:
    """Plan a mix of rows with `doc_id`, `text` and `source`, keeping the columns in `carry`.

    `weights` is a mapping from source to weight (default 0), or a callable that returns weights for
    the list of all sources, sorted by code point with nulls last. Each source's target is met to
    the nearest word. The result does not depend on input order or partitioning.

    Null is treated as a regular source. Null or empty text has size 0 and is never sampled.
    Duplicate rows are separate documents, and IDs may be null. Empty input produces an empty mix.
    Above four million (shard, source) pairs, raises ValueError with the minimum `shard_blocks`.
    """
    text = col("text").cast("string")
    materialized_df = materialize(
        docs_df.withColumn("text", text).select(
            struct(*carry).alias("doc"),
            col("source").cast("string").alias("source"),
            F.size(split_on_whitespace(text)).cast("bigint").alias("size"),
            xxhash64(lit(spec.seed), "doc_id", text).alias("draw"),
            monotonically_increasing_id().alias("row"),
        )
    )
    names, sizes = _collect_source_sizes(materialized_df)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_source_targets(
        sizes, source_weights, spec.share, spec.max_epochs
    )
    sources_df = docs_df.sparkSession.createDataFrame(
        pa.table(
            {
                "source": pa.array(names, pa.string()),
                "source_no": np.arange(len(names)),
                "source_size": pa.array(sizes, pa.int64()),
                "source_start": np.cumsum([0, *sizes])[:-1],
                "target": pa.array(targets, pa.float64()),
            }
        )
    )
    slots = _slots(docs_df.sparkSession, sizes, targets, spec)
    return MixPlan(
        materialized_df,
        sources_df,
        _assign_document_slices(
            _pack_blocks(materialized_df, sources_df, spec), slots, spec
        ),
    )


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: int
) -> list[float]:
    """Allocate word targets by weight, redistributing any excess over a source's cap by weight too."""
    if any(weight < 0 for weight in weights):
        raise ValueError("a source's weight cannot be negative")
    exact_weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [0.0] * len(sizes)
    active_sources = (source for source, weight in enumerate(exact_weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / exact_weights[source]
    ):
        target = min(
            remaining_words * exact_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_words -= target
        remaining_weight -= exact_weights[source]
    return targets


def sample_shard_counts(quotas: np.ndarray, shard_blocks: int, seed: int) -> np.ndarray:
    """Sample slot counts per shard and source from a multinomial weighted by remaining quota.

    Draws that exceed a source's quota are resampled, so the totals match the quotas exactly.
    """
    rng = np.random.default_rng(seed)
    remaining = quotas.copy()
    counts = np.zeros((math.ceil(quotas.sum() / shard_blocks), len(quotas)), np.int64)
    for shard_counts in counts:
        while free_slots := min(shard_blocks - shard_counts.sum(), remaining.sum()):
            sampled = np.minimum(
                rng.multinomial(free_slots, remaining / remaining.sum()), remaining
            )
            shard_counts += sampled
            remaining -= sampled
    return counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)` without materializing it.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    values = indexes.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key + np.uint64(1))
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)


def _collect_source_sizes(docs_df: DataFrame) -> tuple[list[Source], list[int]]:
    totals_df = docs_df.groupBy("source").agg(F.sum("size"))
    rows = totals_df.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    return [name for name, _ in rows], [size for _, size in rows]


def _with_source(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    lookup_df = broadcast(sources_df.withColumnRenamed("source", "name"))
    return df.join(lookup_df, col("source").eqNullSafe(col("name"))).drop("name")


def _pack_blocks(docs_df: DataFrame, sources_df: DataFrame, spec: MixSpec) -> DataFrame:
    """Return one row per document and source block that it overlaps."""
    non_empty_df = _with_source(docs_df.where(col("size") > 0), sources_df)
    projected_df = non_empty_df.select(
        "source_no", "source_start", "draw", "row", "size"
    )
    offsets_df = with_start_offsets(projected_df, ["source_no", "draw", "row"], "size")
    offsets_df = offsets_df.withColumn("start", col("start") - col("source_start"))
    first, last = (
        expr(f"({offset}) div {spec.block_words}")
        for offset in ("start", "start + size - 1")
    )
    block = explode(sequence(first, last)).alias("block")
    return offsets_df.select("source_no", "row", "start", "size", block)


def _slots(
    spark: SparkSession,
    source_sizes: Sequence[int],
    targets: Sequence[float],
    spec: MixSpec,
) -> DataFrame:
    """Return one row per shard slot, with its assigned block and the number of words to use."""
    block_words = spec.block_words
    sizes = np.maximum(np.array(source_sizes, np.int64), 1)
    target_words = np.rint(targets).astype(np.int64)
    block_counts = -(-sizes // block_words)
    quotas = target_words // sizes * block_counts - (
        -(target_words % sizes) // block_words
    )
    min_shard_blocks = math.ceil(int(quotas.sum()) * len(quotas) / _MAX_PLAN_CELLS)
    if spec.shard_blocks < min_shard_blocks:
        raise ValueError(
            f"a mix of this size needs shard_blocks of at least {min_shard_blocks}"
        )
    counts = sample_shard_counts(quotas, spec.shard_blocks, spec.seed)
    broadcast_plan = spark.sparkContext.broadcast(
        (counts, counts.cumsum(axis=0) - counts)
    )

    def build_shard_slots(shard: int) -> pa.RecordBatch:
        shard_counts, offsets = (table[shard] for table in broadcast_plan.value)
        source = np.repeat(np.arange(len(shard_counts)), shard_counts)
        epoch, position = np.divmod(
            expand_ranges(offsets, shard_counts), block_counts[source]
        )
        size = sizes[source]
        keys = splitmix64(
            splitmix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(spec.seed)
        )
        # Permute only full blocks, so a source's partial block stays last in each epoch.
        block = position.copy()
        is_full = position < size // block_words
        block[is_full] = permute(
            position[is_full], size[is_full] // block_words, keys[is_full]
        )
        length = np.minimum(
            np.minimum(size, target_words[source] - epoch * size)
            - position * block_words,
            block_words,
        )
        slot = np.random.default_rng([spec.seed, shard]).permutation(len(source))
        columns = [np.full(len(source), shard), slot, source, epoch, block, length]
        return pa.record_batch(
            columns, [column.split()[0] for column in _SLOT_SCHEMA.split(",")]
        )

    def generate_slot_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(build_shard_slots, batch["id"].to_pylist())

    num_partitions = max(1, min(len(counts), shuffle_partitions(spark.range(0))))
    return spark.range(0, len(counts), 1, num_partitions).mapInArrow(
        generate_slot_batches, _SLOT_SCHEMA
    )


def _assign_document_slices(
    packed_df: DataFrame, slots: DataFrame, spec: MixSpec
) -> DataFrame:
    """Return each document's word range [`first`, `stop`) per slot, with its `offset` in the block."""
    offset_in_doc = col("block") * spec.block_words - col("start")
    # Spark underestimates `slots` from its small shard ID input and would broadcast it without the hint.
    slices_df = packed_df.join(slots.hint("merge"), ["source_no", "block"]).select(
        "row",
        "shard",
        "slot",
        "epoch",
        greatest(-offset_in_doc, lit(0)).alias("offset"),
        greatest(offset_in_doc, lit(0)).alias("first"),
        least(offset_in_doc + col("length"), "size").alias("stop"),
    )
    return slices_df.where(col("stop") > col("first"))


def _restore_carried_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `doc` struct and append `extra_cols`, which replace any fields of the same name."""
    carried_cols = (
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in extra_cols
    )
    return df.select(
        *(col("doc")[name].alias(name) for name in carried_cols), *extra_cols
    )
