from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardtape.cli import main
from cardtape.jobs import discover_jobs
from cardtape.llm import mixing, queries
from cardtape.llm.mixing import (
    MixSpec,
    sample_shard_counts,
    permute,
    plan_mix,
    allocate_source_targets,
)
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    make_df,
    with_conflicting_columns,
    words,
)
from tests.support import collect_rows

SCHEMA = "doc_id bigint, text string, source string"
SPEC = MixSpec(share=1.5, max_epochs=2, block_words=16, shard_blocks=25)
SOURCES = ["big", "big", "big", "Z", "é", None]
# Each word encodes its document ID and position, so sampled words can be traced to the input.
ROWS = [
    (
        doc_id,
        "\n".join(f"{doc_id}:{i}" for i in range(doc_id * 7 % 60)),
        SOURCES[doc_id % 6],
    )
    for doc_id in range(120)
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(make_df(spark, ROWS, SCHEMA), queries.rotating_weights, SPEC)


@pytest.fixture(scope="module")
def usage(mix):
    return collect_sorted_by_id(mix.usage())


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert allocate_source_targets([10, 1000, 290], [3, 1, 2], 1.5, 2) == [
        20,
        1350,
        580,
    ]
    assert allocate_source_targets([100, 100, 0], [1, 1, 5], 1.5, 2) == [150, 150, 0]
    assert allocate_source_targets([100, 100], [1, 0], 1.5, 2) == [200, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_is_bijective(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 16 or list(permuted) != sorted(permuted)


def test_shards_are_full_mixed_and_sum_to_quotas():
    counts = sample_shard_counts(np.array([6000, 3000, 1001, 0]), 1000, seed=1)
    assert list(counts.sum(axis=0)) == [6000, 3000, 1001, 0]
    assert list(counts.sum(axis=1)) == [1000] * 10 + [1]
    assert np.abs(counts[:10, 0] - 600).max() < 100 and len(set(counts[:10, 0])) > 1


def reference_allocation(sizes: list[int], weights: list[int]) -> list[float]:
    capped = set()
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes) - sum(
            2 * sizes[source] for source in capped
        )
        remaining_weight = sum(weights) - sum(weights[source] for source in capped)
        targets = [
            (
                2 * size
                if source in capped
                else remaining_budget * weights[source] / remaining_weight
            )
            for source, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        ):
            return list(map(float, targets))
        capped |= over_cap


@given(st.lists(st.integers(0, 1000), max_size=9))
def test_targets_match_iterative_redistribution(sizes):
    weights = queries.rotating_weights(sizes)
    assert allocate_source_targets(sizes, weights, 1.5, 2) == reference_allocation(
        sizes, weights
    )


def test_rejects_oversized_plan(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_MAX_PLAN_CELLS", 10)
    with pytest.raises(ValueError, match="shard_blocks of at least"):
        plan_mix(make_df(spark, ROWS, SCHEMA), queries.rotating_weights, SPEC)


def test_each_source_meets_its_target(usage):
    source_order = ["Z", "big", "é", None]
    sizes = [
        sum(len(words(text)) for _, text, source in ROWS if source == name)
        for name in source_order
    ]
    for name, size, target in zip(
        source_order, sizes, reference_allocation(sizes, [3, 1, 2, 3])
    ):
        rows = [row for row in usage if row["source"] == name]
        assert {(row["source_size"], row["target"]) for row in rows} == {(size, target)}
        assert sum(row["taken"] for row in rows) == round(target)
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in usage)


def test_block_and_document_word_counts_match_usage(mix, usage):
    blocks = collect_sorted_by_id(mix.blocks(), "shard")
    documents = collect_sorted_by_id(mix.documents())
    word_counts = Counter(word for block in blocks for word in words(block["text"]))
    assert word_counts == Counter(
        word for row in documents for word in words(row["text"])
    )
    assert max(word_counts.values()) == 2
    counts_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert counts_by_doc == Counter({row["doc_id"]: row["taken"] for row in usage})
    assert all(row["text"] in ROWS[row["doc_id"]][1] for row in documents)

    assert all(block["size"] == len(words(block["text"])) <= 16 for block in blocks)
    assert sum(block["size"] < 16 for block in blocks) <= 2 * 4
    slots_by_shard = defaultdict(list)
    for block in blocks:
        slots_by_shard[block["shard"]].append(block["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_usage_is_independent_of_row_order_and_partitioning(spark, usage):
    reordered_mix = plan_mix(
        make_df(spark, ROWS[::-1], SCHEMA, 3), queries.rotating_weights, SPEC
    )
    assert collect_sorted_by_id(reordered_mix.usage()) == usage


def test_full_epoch_keeps_edge_case_documents_intact(spark):
    rows = [
        (None if i % 2 else 1, text, "only")
        for i, text in enumerate([*EDGE_CASE_DOCUMENTS, "x", "x"])
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMA), "size", "row", "doc")
    mix = plan_mix(docs, {"only": 1}, MixSpec(block_words=1000))
    assert all(
        row["taken"] == row["size"] == len(words(row["text"]))
        for row in collect_sorted_by_id(mix.usage())
    )
    assert collect_rows(mix.documents()) == [
        row for row in collect_rows(docs) if words(row[1])
    ]


def test_empty_table(spark):
    mix = plan_mix(make_df(spark, [], SCHEMA), queries.rotating_weights)
    assert mix.usage().count() == mix.documents().count() == 0


def test_job_runs_from_cli(spark, sample_corpus, tmp_path):
    main(
        ["source_mix", sample_corpus, "--save", f"{tmp_path}/mix"],
        discover_jobs(queries),
    )
    rows = collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/mix"))
    assert list(rows[0]) == ["doc_id", "size", "source_size", "target", "taken"]
    expected_words = 1.5 * sum(row["size"] for row in rows)
    assert sum(row["taken"] for row in rows) == pytest.approx(expected_words, abs=10)
