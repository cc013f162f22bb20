import re
from collections import Counter, defaultdict
from random import Random

import pytest

from cardtape.llm import definitions, phrase_counts, queries
from cardtape.llm.collocations import PhraseSpec, cohesion_score, mine_collocations
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    lower,
    prose,
    with_conflicting_columns,
)
from tests.support import LOW_SKEW_THRESHOLD_SETTINGS, query, collect_rows

SCHEMA = "text string, lang string"


def reference_collocations(rows: list[tuple], spec: PhraseSpec) -> list[tuple]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, spec.max_words + 1):
                phrases = zip(*(words[offset:] for offset in range(size)))
                counts["und" if lang is None else lang].update(phrases)
    result = []
    for lang, freq in counts.items():
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        frequent = [
            phrase
            for phrase in freq
            if len(phrase) > 1 and freq[phrase] >= spec.min_count
        ]
        absorbed = {
            longer[i : i + size]
            for longer in frequent
            for size in range(2, len(longer))
            for i in range(len(longer) - size + 1)
            if 100 * freq[longer] >= spec.absorbed_percent * freq[longer[i : i + size]]
        }
        scored = []
        for phrase in set(frequent) - absorbed:
            count = freq[phrase]
            splits = [
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, *split_counts = min(
                (10**6 * count * count // (split[1] * split[2]), *split)
                for split in splits
            )
            scored.append((-score, -count, " ".join(phrase), split_counts))
        for rank, (score, count, phrase, split_counts) in enumerate(
            sorted(scored)[: spec.top], 1
        ):
            result.append(
                (lang, rank, phrase, -count, *split_counts, total_words, -score)
            )
    return sorted(result)


def make_synthetic_rows() -> list[tuple]:
    rng = Random(5)
    phrases = [
        "New York",
        "new york city",
        "ad hoc",
        "É é",
        "ｚ 😀",
        "😀 ｚ",
        "a a a",
        "x y z",
    ]
    phrases += ["of the"] * 4 + [f"the {word}" for word in prose(1, 60).split()]
    separators = [" "] * 8 + ["\t", "  ", ". ", ",", "\r\n", "\v", "?!"]
    rows = [
        (
            "".join(rng.choice(phrases) + rng.choice(separators) for _ in range(40)),
            rng.choice(["en", "en", "de", "", "und", None]),
        )
        for _ in range(200)
    ]
    return (
        rows
        + rows[:1] * 12
        + [(text, "odd") for text in EDGE_CASE_DOCUMENTS]
        + [("too few", "rare")]
    )


@pytest.mark.parametrize(
    "spec",
    [
        PhraseSpec(),
        PhraseSpec(max_words=5, min_count=4, absorbed_percent=80, top=25, shards=2),
        PhraseSpec(shards=1, filter_bytes=8),
        PhraseSpec(max_words=2, shards=40),
    ],
)
def test_edge_cases_match_brute_force_counts(spark, spec):
    rows = make_synthetic_rows()
    docs = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "shard", "count", "phrase", "rank"
    )
    expected = reference_collocations(rows, spec)
    assert (
        expected
        and collect_rows(mine_collocations(docs.repartition(5), spec)) == expected
    )


def test_handles_skewed_word_without_broadcast_join(spark, configure):
    configure(
        LOW_SKEW_THRESHOLD_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rows = make_synthetic_rows()
    spec = PhraseSpec(min_count=3, top=40)
    result_df = mine_collocations(make_df(spark, rows, SCHEMA), spec)
    assert collect_rows(result_df) == reference_collocations(rows, spec)


def test_threshold_boundaries_and_tie_breaking(spark):
    texts = [f"just enough. {i}" for i in range(10)] + [
        f"one short, {i}" for i in range(9)
    ]
    texts += (
        ["half in it"] * 10 + ["half in"] * 10 + ["in it"] * 11 + ["equal score"] * 10
    )
    result_df = mine_collocations(
        make_df(spark, [(text, None) for text in texts], SCHEMA)
    )
    assert [row[1:] for row in collect_rows(result_df)] == [
        (1, "equal score", 10, 10, 10, 149, 1_000_000),
        (2, "just enough", 10, 10, 10, 149, 1_000_000),
        (3, "in it", 21, 31, 21, 149, 677_419),
        (4, "half in it", 10, 20, 21, 149, 238_095),
    ]


def test_shards_prune_infrequent_candidates(spark, monkeypatch):
    build_filter = phrase_counts._bloom_filter
    candidate_counts = []

    def count_and_build(keys, size: int):
        candidate_counts.append(keys.count())
        return build_filter(keys, size)

    monkeypatch.setattr(phrase_counts, "_bloom_filter", count_and_build)
    rows = [
        (f"rare{i} pair{i % 300} word{i % 300}. common pair", "en") for i in range(900)
    ]
    mine_collocations(make_df(spark, rows, SCHEMA))
    assert candidate_counts == [1, 0]


def test_scores_are_exact_beyond_64_bits(spark):
    max_count = 10**16 - 1
    rows = [
        (max_count, max_count, max_count),
        (max_count - 1, max_count, max_count),
        (3 * 10**9, 9 * 10**9 + 1, 10**15),
    ]
    scores_df = make_df(spark, rows, "a long, l long, r long").select(
        cohesion_score("a", "l", "r")
    )
    assert collect_rows(scores_df) == sorted(
        (10**6 * count * count // (left * right),) for count, left, right in rows
    )


@pytest.mark.parametrize("rows", [[], [(None, None), (" . ", "en")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(make_df(spark, rows, SCHEMA)).count() == 0


def test_job_matches_reference_sql(spark, sample_corpus):
    actual = queries.collocations(spark, sample_corpus).toArrow()
    expected = query(sample_corpus, definitions.COLLOCATIONS)
    assert actual.schema.types == expected.schema.types
    assert actual.column_names == expected.column_names
    assert collect_rows(actual) == collect_rows(expected) != []
