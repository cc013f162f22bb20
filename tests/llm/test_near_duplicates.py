import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from cardtape.llm import definitions, frames, queries, set_links
from cardtape.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from cardtape.llm.shingles import shingle_sets
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    make_df,
    lower,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, query, collect_rows


def make_numbered_text(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    tokens = words(text)
    for i in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}"
    return " ".join(tokens)


def brute_force_components(texts: list[str | None]) -> list[tuple[int, int]]:
    doc_shingles = []
    for tokens in (words(lower(text)) for text in texts):
        doc_shingles.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, doc_shingles), component_ids))


def collect_components(docs) -> list[tuple[int, int]]:
    return [
        (row["n_shingles"], row["component_id"])
        for row in collect_sorted_by_id(cluster_near_duplicates(docs))
    ]


def test_half_key_collision_rate_at_threshold_matches_theory():
    texts = [
        make_numbered_text(0, stop, f"{pair}:")
        for pair in range(1000)
        for stop in (34, 44)
    ]
    keys = np.array(shingle_sets(pa.array(texts), 5).half_keys(28, 3).to_pylist())
    collisions = (keys[0::2] == keys[1::2]).sum(axis=1)
    assert collisions.min() >= 2 and abs(collisions.mean() - 28 * 0.75**3) < 0.3


def test_edge_cases_threshold_boundaries_and_transitive_matches(spark):
    at_threshold = [make_numbered_text(0, 34), make_numbered_text(0, 44).upper()]
    below_threshold = [make_numbered_text(0, 34, "v"), make_numbered_text(0, 45, "v")]
    chain = [
        make_numbered_text(10 * step, 10 * step + 104, "c")
        for step in (3, 0, 5, 1, 4, 2, 7, 6)
    ]
    short_texts = ["a b", "A\nB", "a b c", "a b a b a b", "b a b a b a b"]
    texts = [
        *EDGE_CASE_DOCUMENTS,
        *at_threshold,
        *below_threshold,
        *chain,
        *short_texts,
        apply_random_edits(EDGE_CASE_DOCUMENTS[-1], 300, 1),
    ]
    assert collect_components(
        with_conflicting_columns(documents(spark, texts), "node", "kept")
    ) == brute_force_components(texts)


def test_skewed_buckets_match_brute_force_without_broadcast_joins(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(set_links, "_TILE_SIDE", 16)
    monkeypatch.setattr(set_links, "_PARTNER_GROWTH", 4)
    monkeypatch.setattr(set_links, "_LINKS_PER_TASK", 80)
    near_threshold = [
        apply_random_edits(prose(1, 120), 2 + seed % 3, seed) for seed in range(120)
    ]
    shared_prefix_texts = [
        f"{prose(2, 60)} {prose(100 + seed, 6 + seed % 40)}" for seed in range(80)
    ]
    texts = [*near_threshold, *shared_prefix_texts, *[prose(3, 50)] * 100]
    expected = brute_force_components(texts)
    assert 20 < len({component_id for _, component_id in expected}) < 180
    assert collect_components(documents(spark, texts)) == expected


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a = prose(1, 100)
    text_b = prose(2, 100)
    text_c = prose(3, 100)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, apply_random_edits(text_a, 1, 1)),
        (None, text_a),
        (5, text_b),
        (None, text_c),
    ]
    rows += [(8, None), (9, None), (10, "")]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "place", "doc", "id_hash"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, None),
        (10, ""),
    ]
    assert_same_rows([row[:2] for row in collect_rows(deduplicated_df)], expected)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_corpus):
    actual = queries.duplicate_classes(spark, sample_corpus).toArrow()
    expected = query(sample_corpus, definitions.DUPLICATE_CLASSES)
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_distinguishes_long_words_that_collide_under_polynomial_hash():
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    doc_shingles = shingle_sets(
        pa.array([word, word.translate(str.maketrans("ab", "ba"))]), 5
    )
    assert len(set(doc_shingles.shingles)) == 2
