import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from cardtape.llm import decontamination, definitions, queries
from cardtape.llm.automaton import build_automaton
from cardtape.llm.decontamination import decontaminate, find_overlaps
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    make_df,
    lower,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, query, collect_rows

ITEM = "one two three four five six seven eight nine ten eleven twelve"
OTHER_ITEM = "a b c d e f g h i j"
ITEMS = [
    (10, ITEM),
    (10, ITEM),
    (9, OTHER_ITEM),
    (2, "Nine, ten"),
    (3, None),
    (4, "?"),
    (None, "x"),
]


def make_benchmark_df(spark, items=ITEMS):
    return make_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(
    doc_words: list, items: list[tuple], window: int
) -> tuple[set[int], set]:
    hit_positions, matched_ids = set(), set()
    for item_id, item_words in items:
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(doc_words) - width + 1):
            if width and tuple(doc_words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return hit_positions, matched_ids


short_word_lists = st.lists(
    st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=12
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(short_word_lists, max_size=5),
    st.lists(st.sampled_from([b"a", b"b", b"c", b"d"])),
    st.integers(1, 6),
)
def test_automaton_matches_brute_force(item_words, doc_words, window):
    items = [(str(i), item) for i, item in enumerate(item_words)]
    spans, matched_ids = build_automaton(items, window).scan(doc_words)
    hit_positions = {i for start, stop in spans for i in range(start, stop)}
    assert (hit_positions, matched_ids) == brute_force_contamination(
        doc_words, items, window
    )


@pytest.mark.parametrize("automaton_words", [1000, 20])
def test_edge_cases_match_brute_force_with_single_or_sharded_automaton(
    spark, automaton_words
):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    texts = [
        *EDGE_CASE_DOCUMENTS,
        f"{prose(1, 20_000)} {ITEM.upper()}! {OTHER_ITEM}",
        ITEM,
        ITEM,
        ITEM[:44],
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_hit", "SPANS")
    rows = collect_sorted_by_id(
        find_overlaps(docs, make_benchmark_df(spark), automaton_words=automaton_words)
    )
    items = [(item_id and str(item_id), tokenize(text)) for item_id, text in ITEMS]
    for row, text in zip(rows, texts, strict=True):
        hit_positions, matched_ids = brute_force_contamination(
            tokenize(text), items, 10
        )
        assert (row["n_words"], row["n_hit"]) == (
            len(tokenize(text)),
            len(hit_positions),
        )
        assert (row["item_ids"], row["odd.name"]) == (
            sorted(matched_ids - {None}),
            "extra",
        )
    assert (rows[-4]["item_ids"], rows[-4]["longest_match"]) == (["10", "2", "9"], 12)


def test_automata_are_built_in_tasks_from_bounded_shards(spark, monkeypatch):
    def build_in_task(items, window):
        if TaskContext.get() is None or sum(len(words) for _, words in items) > 40:
            raise RuntimeError("built outside a task, or from too many words")
        return build_automaton(items, window)

    monkeypatch.setattr(decontamination, "build_automaton", build_in_task)
    texts = [prose(seed, 20) for seed in range(6)]
    overlaps_df = find_overlaps(
        documents(spark, texts),
        make_benchmark_df(spark, list(enumerate(texts))),
        automaton_words=40,
    )
    expected = [(20, [str(item_id)]) for item_id in range(6)]
    assert [
        (row["n_hit"], row["item_ids"]) for row in collect_sorted_by_id(overlaps_df)
    ] == expected


def test_removes_matched_spans_and_drops_high_coverage_documents(spark):
    before, after = prose(1, 30), prose(2, 30)
    nested = f"a b c d e {ITEM} f g h i j"
    texts = [
        f"{before}. {ITEM}, {after}",
        f"so {ITEM}",
        f" {before} ",
        None,
        f"{before} {nested}",
    ]
    rows = collect_sorted_by_id(
        decontaminate(
            with_conflicting_columns(documents(spark, texts), "doc", "n_hit"),
            make_benchmark_df(spark),
        )
    )
    expected = [(0, f"{before}.\n{after}"), (2, f" {before} "), (3, None), (4, before)]
    assert [(row["doc_id"], row["text"]) for row in rows] == expected
    assert {(row["doc"], row["n_hit"]) for row in rows} == {("extra", "extra")}


@settings(max_examples=400, deadline=None)
@given(
    st.lists(short_word_lists, max_size=3),
    st.lists(st.sampled_from([b"a ", b"b, ", b"C\n", b"d.", b"- "]), max_size=40),
    st.integers(1, 5),
)
def test_rescanning_span_boundaries_matches_full_rescan(item_words, words, window):
    automaton = build_automaton(list(enumerate(item_words)), window)
    text = b"".join(words)

    def remove_spans(current_text: bytes, remove_fn) -> bytes | None:
        return decontamination._compute_overlap(automaton, current_text, [], remove_fn)[
            -1
        ]

    versions = [None, remove_spans(text, decontamination._remove_spans_once)]
    while versions[-1] is not None:
        versions.append(remove_spans(versions[-1], decontamination._remove_spans_once))
    assert remove_spans(text, decontamination._remove_spans_until_clean) == versions[-2]


@pytest.mark.parametrize(
    ("automaton_words", "depth"), [(1000, 50_000), (1000, 1), (20, 1)]
)
def test_removes_nested_spans_with_single_or_sharded_automaton(
    spark, automaton_words, depth
):
    nested = f"start {'a b c d e ' * depth}{ITEM}{' f g h i j' * depth} end"
    reverse_nested = f"start {ITEM.replace('six', f'six {OTHER_ITEM}')} end"
    docs = documents(spark, [nested, reverse_nested, None])
    benchmark_df = make_benchmark_df(spark, ITEMS[:3])
    clean_df = decontaminate(
        docs, benchmark_df, max_coverage=1, automaton_words=automaton_words
    )
    assert [row["text"] for row in collect_sorted_by_id(clean_df)] == [
        "start\nend",
        "start\nend",
        None,
    ]


def test_empty_tables(spark):
    assert find_overlaps(documents(spark, []), make_benchmark_df(spark)).count() == 0
    assert (
        collect_sorted_by_id(
            find_overlaps(documents(spark, [ITEM]), make_benchmark_df(spark, []))
        )[0]["n_hit"]
        == 0
    )


def test_job_matches_reference_sql(spark, sample_corpus):
    actual = queries.benchmark_overlap(spark, sample_corpus).toArrow()
    expected = query(sample_corpus, definitions.BENCHMARK_OVERLAP)
    assert actual.column_names == expected.column_names and any(
        actual["contaminated"].to_pylist()
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))
