"""Detect and remove benchmark contamination in training text.

Benchmark items are indexed in a suffix automaton, and each document's words are scanned against it
in a single pass. The documents are not shuffled. Words are runs of digits, a-z and non-ASCII
characters after A-Z is lowercased, so matching ignores ASCII case and punctuation.
"""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    lit,
    regexp_count,
    sha2,
    struct,
)

from cardtape.llm.automaton import Automaton, Span, build_automaton
from cardtape.llm.batches import add_columns, build_fold_table
from cardtape.llm.frames import private_name, with_start_offsets
from cardtape.operators.skew import join_lookup
from cardtape.operators.text_batches import map_texts
from cardtape.sources.scratch import materialize

WINDOW = 10
# An automaton uses about 500 bytes of Python worker memory per benchmark word.
AUTOMATON_WORDS = 400_000

_FOLD_TABLE = build_fold_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_OVERLAP_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, "
    "spans array<struct<start: bigint, stop: bigint>>"
)

Cut = Callable[[Automaton, bytes, list[Span]], bytes]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Add columns describing how each row's `text` overlaps a benchmark of `item_id` and `text`.

    A match must be at least `window` words long or cover a whole item. The added columns are
    `n_words`, `n_hit` (number of matched words), `longest_match`, the sorted `item_ids`, and the
    merged `spans` as zero-based word positions.

    Null and empty texts have no words in either input, and empty input gives empty output. Runtime
    is linear in text length. Duplicate rows get the same result, and item ids are deduplicated.
    An item with a null id matches but is not listed. A benchmark larger than `automaton_words`
    words is sharded into automata of at most that size plus one item. Each shard costs one more
    scan, but sharding does not change the matches.
    """
    return _scan_documents(
        docs, list(_broadcast_automata(benchmark, window, automaton_words))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.5,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Remove benchmark passages from `text`, and drop rows whose overlap exceeds `max_coverage`.

    Removing a span can join the two halves of an interrupted passage, so removal repeats until no
    match remains. Clean rows are unchanged, including null, empty and duplicate ones, as are all
    other columns. `automaton_words` does not affect the output text.
    """
    automata = list(_broadcast_automata(benchmark, window, automaton_words))
    nested_df = docs.select(struct("*").alias("doc"), "text")
    is_single_shard = len(automata) == 1
    overlaps_df = _scan_documents(
        nested_df,
        automata,
        _remove_spans_until_clean if is_single_shard else _remove_spans_once,
    )
    retained_df = overlaps_df.where(col("n_hit") <= max_coverage * col("n_words"))
    if is_single_shard:
        retained_df = retained_df.select(
            "doc", coalesce("cut_text", "text").alias("text")
        )
    else:
        retained_df = _remove_overlaps_iteratively(retained_df, automata)
    return retained_df.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def _scan_documents(
    docs: DataFrame, automata: list[Broadcast], remove_spans: Cut | None = None
) -> DataFrame:
    """Scan against all automata. `remove_spans` adds `cut_text`, which is null if nothing matched."""
    *other_automata, last_automaton = automata
    if not other_automata:
        return _scan(docs, last_automaton, remove_spans)
    join_key = private_name("text")
    prior_col = private_name("earlier")
    text_hash = sha2(col("text").cast("string"), 256)
    scanned_df = reduce(
        DataFrame.union,
        (_scan(docs.select("text"), automaton, None) for automaton in other_automata),
    )
    overlap = struct("longest_match", "item_ids", "spans").alias("finding")
    overlaps_df = (
        scanned_df.where(col("n_hit") > 0)
        .select(text_hash.alias(join_key), overlap)
        .distinct()
    )
    lookup_df = materialize(
        overlaps_df.groupBy(join_key).agg(collect_list("finding").alias(prior_col))
    )
    joined_df = join_lookup(
        docs.withColumn(join_key, text_hash), lookup_df, [join_key], "left"
    )
    return _scan(joined_df, last_automaton, remove_spans, prior_col).drop(
        join_key, prior_col
    )


def _remove_overlaps_iteratively(
    found: DataFrame, automata: list[Broadcast]
) -> DataFrame:
    """Rescan modified texts against every shard until clean, since no task holds all the automata."""
    doc = col("doc").withField("text", lit("")).alias("doc")
    text = coalesce("cut_text", "text").alias("text")
    is_modified = isnotnull("cut_text")
    passes = []
    while not passes or not passes[-1].where("is_cut").isEmpty():
        if passes:
            found = _scan_documents(
                passes[-1].where("is_cut"), automata, _remove_spans_once
            )
        passes.append(materialize(found.select(doc, text, is_modified.alias("is_cut"))))
    return reduce(DataFrame.union, passes).where("NOT is_cut")


class _PickledValue(bytes):
    """A pickled broadcast payload that each worker deserializes once into the original value."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def _broadcast_automata(
    benchmark: DataFrame, window: int, max_words: int
) -> Iterator[Broadcast]:
    """Collect automata one at a time and broadcast them without unpickling. Yields at least one."""
    sc = benchmark.sparkSession.sparkContext
    automata_df = _store_automata(benchmark, window, max_words)
    shard_ids = sorted(
        shard_id for (shard_id,) in automata_df.select("shard").collect()
    )
    for shard_id in shard_ids:
        (row,) = automata_df.where(col("shard") == shard_id).collect()
        yield sc.broadcast(_PickledValue(row["automaton"]))
    if not shard_ids:
        yield sc.broadcast(tuple(build_automaton([], window)))


def _store_automata(benchmark: DataFrame, window: int, max_words: int) -> DataFrame:
    """Shard the items by cumulative word count, and build each shard's automaton in a task."""

    def build_automata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            items = [
                (row["item_id"], row["text"].translate(_FOLD_TABLE).split())
                for row in shard_rows
            ]
            pickled = pickle.dumps(tuple(build_automaton(items, window)))
            yield pa.RecordBatch.from_pydict({"shard": [shard], "automaton": [pickled]})

    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    word_counts_df = items_df.withColumn(
        "words", regexp_count("text", lit(_WORD_PATTERN))
    )
    offsets_df = with_start_offsets(
        word_counts_df.where(col("words") > 0), ["item_id", "text"], "words"
    )
    shard_id = floor(col("start") / max_words).alias("shard")
    sharded_df = offsets_df.select(
        shard_id, "item_id", col("text").cast("binary")
    ).repartition("shard")
    schema = "shard bigint, automaton binary"
    return materialize(
        map_texts(sharded_df.sortWithinPartitions("shard"), build_automata, schema)
    )


def _scan(
    docs: DataFrame, automaton_bc: Broadcast, remove_spans: Cut | None, *earlier: str
) -> DataFrame:
    def scan_batch(
        texts: pa.Array, prior_overlaps: pa.Array | None = None
    ) -> list[tuple]:
        automaton = Automaton(*automaton_bc.value)
        prior_by_row = (
            [None] * len(texts)
            if prior_overlaps is None
            else prior_overlaps.to_pylist()
        )
        rows = zip(texts.cast(pa.binary()).to_pylist(), prior_by_row)
        return list(
            zip(
                *(
                    _compute_overlap(automaton, text, prior or [], remove_spans)
                    for text, prior in rows
                )
            )
        )

    schema = f"{_OVERLAP_SCHEMA}, cut_text string" if remove_spans else _OVERLAP_SCHEMA
    return add_columns(docs, schema, scan_batch, ["text", *earlier])


def _compute_overlap(
    automaton: Automaton, text: bytes, earlier: list[dict], remove_spans: Cut | None
) -> tuple:
    words = text.translate(_FOLD_TABLE).split()
    matches, item_ids = automaton.scan(words)
    longest_match = max((stop - start for start, stop in matches), default=0)
    for overlap in earlier:
        matches += [(span["start"], span["stop"]) for span in overlap["spans"]]
        item_ids.update(overlap["item_ids"])
        longest_match = max(longest_match, overlap["longest_match"])
    spans = _merge_spans(matches)
    num_matched = sum(stop - start for start, stop in spans)
    result = (len(words), num_matched, longest_match, sorted(item_ids - {None}), spans)
    return (
        (*result, remove_spans(automaton, text, spans) if spans else None)
        if remove_spans
        else result
    )


def _remove_spans_until_clean(
    automaton: Automaton, text: bytes, spans: list[Span]
) -> bytes:
    """Remove matches until none remain, in linear time: new matches must cross a removal boundary."""
    words = text.translate(_FOLD_TABLE).split()
    num_words = len(words)
    context_size = automaton.window - 1
    # Circular doubly linked list of the remaining words, with a sentinel at index `num_words`.
    prev_pos = [num_words, *range(num_words)]
    next_pos = [*range(1, num_words + 1), 0]

    def collect_context(pos: int, links: list[int]) -> list[int]:
        positions = []
        while pos != num_words and len(positions) < context_size:
            positions.append(pos)
            pos = links[pos]
        return positions

    to_remove, removed_spans = {pos for span in spans for pos in range(*span)}, []
    while to_remove:
        for pos in sorted(to_remove):
            next_pos[prev_pos[pos]], prev_pos[next_pos[pos]] = (
                next_pos[pos],
                prev_pos[pos],
            )
            removed_spans.append((pos, pos + 1))
        boundaries, to_remove = {prev_pos[pos] for pos in to_remove}, set()
        for boundary in boundaries:
            context = collect_context(boundary, prev_pos)[::-1] + collect_context(
                next_pos[boundary], next_pos
            )
            for start, stop in automaton.scan([words[pos] for pos in context])[0]:
                to_remove.update(context[start:stop])
    return _remove_spans_once(automaton, text, _merge_spans(removed_spans))


def _merge_spans(matches: list[Span]) -> list[Span]:
    spans: list[Span] = []
    for start, stop in sorted(matches):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
    return spans


def _remove_spans_once(_: Automaton, text: bytes, spans: list[Span]) -> bytes:
    """Remove each span up to the next word, and join the remaining segments with newlines."""
    word_starts = [
        word.start() for word in re.finditer(rb"[^ ]+", text.translate(_FOLD_TABLE))
    ] + [len(text)]
    offsets = [0, *(word_starts[pos] for span in spans for pos in span), len(text)]
    segments = (
        text[start:stop].rstrip() for start, stop in zip(offsets[0::2], offsets[1::2])
    )
    return b"\n".join(segment for segment in segments if segment)
