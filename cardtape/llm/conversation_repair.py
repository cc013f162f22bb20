"""Repair conversations so that user and assistant turns alternate after at most one system turn.

Spark sorts each conversation, detects its faults and reduces it to a signature. Distinct signatures
are range-partitioned by suffix and solved in a graph that shares common suffixes. The edits are
then joined back to the turns.

Texts are stored in segments with a bounded number of turns, and a very large conversation is sorted
across many tasks. Only its signature and audit, about one character per turn, are single values.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, tee
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    ifnull,
    length,
    lit,
    posexplode,
    reverse,
    right,
    rpad,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cardtape.llm.batches import WHITESPACE
from cardtape.llm.repair_automaton import DOOMED, OTHER_ROLE, Solution, solve_signatures
from cardtape.operators.ordered import OrderedGroups, group_sum, lag, sum_before
from cardtape.operators.skew import join_lookup
from cardtape.operators.text_batches import map_texts
from cardtape.sources.scratch import materialize

SEGMENT_TURNS = 256
FAULT_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal")

# Allowed pairs of consecutive role initials, and the characters that end a complete text.
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SENTENCE_TERMINATORS = (".", "!", "?")
_TURN_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class RepairResult:
    """The fault report and repaired messages for each conversation.

    `report` has one row per `conv_id`: the `FAULT_COUNT_COLUMNS`, the minimum `cost` and the
    `audit` of the edits. `segments` holds the repaired `messages` in rows numbered by `segment`.
    Most conversations fit in a single row, flagged by `is_whole`.
    """

    report: DataFrame
    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return each repaired turn with its `edit`. `segment` and `place` define the order."""
        exploded = posexplode("messages").alias("place", "message")
        turns = self.segments.select("conv_id", "segment", exploded)
        return turns.select("*", "message.*").drop("message")

    def report_with_digests(self) -> DataFrame:
        """Return the report with `repaired_sha256`, the hash of the repaired `role:text` lines."""
        lines = transform(
            "messages", lambda msg: concat_ws(":", msg["role"], msg["text"])
        )
        serialized = self.segments.withColumn(
            "lines", array_join(lines, "\n").cast("binary")
        )
        digest = sha2("lines", 256).alias("repaired_sha256")
        single_segment = serialized.where("is_whole").select(
            col("conv_id").alias("owner"), digest
        )
        multi_segment = serialized.where("NOT is_whole").select(
            "conv_id", "segment", "lines"
        )
        sorted_segments = multi_segment.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )
        digest_fn = partial(
            _stream_digests, schema=to_arrow_schema(single_segment.schema)
        )
        digests = single_segment.union(
            map_texts(sorted_segments, digest_fn, single_segment.schema)
        )
        return self.report.join(digests, col("conv_id").eqNullSafe(col("owner"))).drop(
            "owner"
        )


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> RepairResult:
    """Repair rows of `conv_id`, `turn`, `role` and `text` at minimum edit cost.

    Only a turn's first matching fault is counted: `blank`, a `duplicate` of an earlier role and
    text, or `truncated` if it lacks a sentence terminator. `gaps` counts missing turn numbers (null
    on 64-bit overflow), and `illegal` counts invalid role transitions between adjacent turns. Roles
    are identified by their first letter.

    The edits are Keep, Rerole, Delete (required for blank and duplicate turns) and Insert (adds an
    empty turn). The audit is the string of their initials; cost ties are broken alphabetically.

    Null turn numbers sort first, and ties are ordered by role and text. A null role or text is
    treated as empty, and rows with a null id form one conversation. Repeated rows are duplicates.
    Texts are compared in full regardless of length. Other columns are dropped, and an empty table
    produces no rows. `segment_turns` does not affect the edits.
    """
    segments = materialize(_segment_conversations(turns, segment_turns))
    sorted_segments = sort_array(collect_list(struct("segment", "signature")))
    conversations = segments.groupBy("conv_id").agg(
        *(F.sum(name).try_cast("bigint").alias(name) for name in FAULT_COUNT_COLUMNS),
        array_join(sorted_segments["signature"], "").alias("signature"),
    )
    solutions = materialize(
        _solve_repairs(conversations.select("signature").distinct())
    )
    solved = join_lookup(conversations, solutions, ["signature"])

    single_segment = join_lookup(segments.where("is_whole"), solutions, ["signature"])
    long_conversations = solved.where(length("signature") > segment_turns)
    multi_segment = _with_segment_outputs(
        segments.where("NOT is_whole"), long_conversations, segment_turns
    )
    columns = ("conv_id", "segment", "is_whole", _edited_messages(segment_turns))
    repaired = single_segment.select(*columns).union(multi_segment.select(*columns))
    return RepairResult(
        solved.select("conv_id", *FAULT_COUNT_COLUMNS, "cost", "audit"), repaired
    )


def _segment_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split each conversation into rows of `segment_turns` turns.

    Identical input rows are shuffled only once, with their count in `copies`.
    """
    normalized = turns.select(
        "conv_id",
        col("turn").cast("bigint"),
        *(
            ifnull(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    return (
        OrderedGroups.of(
            normalized, ["conv_id"], ["role", "text", "turn"], copies=F.count("*")
        )
        .scan(said_before=lag(struct("role", "text")))
        .reordered(_with_faults, _TURN_ORDER)
        .scan(
            before=lag(struct("turn", "initial")),
            place=sum_before("copies"),
            total=group_sum("copies"),
        )
        .rows(partial(_pack_segments, segment_turns=segment_turns))
    )


def _with_faults(turns: DataFrame) -> DataFrame:
    last_char = right(rtrim("text", lit(WHITESPACE.decode())), lit(1))
    fault = (
        when(col("ending") == "", "blank")
        .when(struct("role", "text") == col("said_before"), "duplicate")
        .when(~col("ending").isin(*_SENTENCE_TERMINATORS), "truncated")
        .otherwise("none")
    )
    annotated = turns.withColumns(
        {"ending": last_char, "initial": substring("role", 1, 1)}
    )
    return annotated.withColumn("fault", fault).drop("ending", "said_before")


def _pack_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    fault = col("fault")
    initial = col("initial")
    extra_copies = col("copies") - 1
    blank, duplicate, truncated = (
        (fault == name).cast("int") for name in FAULT_COUNT_COLUMNS[1:4]
    )
    gap_size = col("turn").cast("decimal(20,0)") - col("before.turn") - 1
    is_illegal = ~concat("before.initial", initial).isin(*_VALID_ROLE_TRANSITIONS)
    fault_counts = (
        greatest(gap_size, lit(0)),
        blank * col("copies"),
        duplicate + (1 - blank) * extra_copies,
        truncated,
        zeroifnull(is_illegal.cast("int")) + extra_copies,
    )
    role = when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
    symbol = (
        when(fault == "none", role).when(truncated == 1, upper(role)).otherwise(DOOMED)
    )
    symbols = rpad(symbol, col("copies").cast("int"), DOOMED).alias("symbols")
    segment = expr(f"place div {segment_turns}").alias("segment")
    is_whole = (col("total") <= segment_turns).alias("is_whole")
    packed = turns.groupBy("conv_id", segment, is_whole).agg(
        *(
            F.sum(count).alias(name)
            for name, count in zip(FAULT_COUNT_COLUMNS, fault_counts)
        ),
        sort_array(collect_list(struct("place", "role", "text", symbols))).alias(
            "turns"
        ),
    )
    return packed.withColumn("signature", array_join("turns.symbols", ""))


def _solve_repairs(signatures: DataFrame) -> DataFrame:
    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, lookahead = tee(batch for batch in batches if len(batch))
        solutions = solve_signatures(
            sig for batch in lookahead for sig in batch[0].to_pylist()
        )
        for batch in batches:
            columns = map(pa.array, zip(*islice(solutions, len(batch))))
            yield pa.record_batch(
                [batch[0], *columns], ["signature", *Solution._fields]
            )

    suffix_key = reverse("signature")
    sorted_signatures = signatures.repartitionByRange(suffix_key).sortWithinPartitions(
        suffix_key
    )
    schema = "signature string, cost bigint, audit string, outputs array<string>"
    return map_texts(sorted_signatures, solve_partition, schema)


def _with_segment_outputs(
    segments: DataFrame, solved: DataFrame, segment_turns: int
) -> DataFrame:
    """Join each segment of a long conversation to its slice of the solution's `outputs`."""
    starts = sequence(lit(1), size("outputs"), lit(segment_turns))
    slices = transform(starts, lambda start: F.slice("outputs", start, segment_turns))
    join_key = col("conv_id").alias("owner")
    segment_outputs = solved.select(
        join_key, posexplode(slices).alias("stretch", "outputs")
    )
    return segments.join(
        segment_outputs, expr("conv_id <=> owner AND segment = stretch")
    )


def _edited_messages(segment_turns: int) -> Column:
    def apply_edits(turn: Column) -> Column:
        def build_message(output: Column) -> Column:
            edit = (
                when(output == "K", "K").when(output.isin("U", "A"), "R").otherwise("I")
            )
            role = when(output.isin("u", "U"), "user").when(
                output.isin("a", "A"), "assistant"
            )
            text = when(output.isin("u", "a"), "").otherwise(turn["text"])
            return struct(
                role.otherwise(turn["role"]).alias("role"),
                text.alias("text"),
                edit.alias("edit"),
            )

        outputs = get("outputs", (turn["place"] % segment_turns).cast("int"))
        return transform(array_remove(split(outputs, ""), ""), build_message)

    return flatten(transform("turns", apply_edits)).alias("messages")


def _stream_digests(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's segments sequentially, since partial digests cannot be merged."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        digest = hashlib.sha256()
        for i, lines in enumerate(filter(None, map(itemgetter("lines"), segments))):
            digest.update(b"\n" + lines if i else lines)
        yield pa.record_batch([[conv_id], [digest.hexdigest()]], schema=schema)
