from unittest.mock import patch

import pytest

import corpus_pipeline
from cardtape.llm.corpus import DOCUMENT_COLUMNS
from cardtape.llm.token_store import read_token_files
from cardtape.sources import files
from tests.llm.test_toxicity import insulting
from tests.llm.texts import (
    collect_sorted_by_id,
    make_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import SimulatedCrash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = prose(-1, 25)


def write_input_tables(spark, data_dir, rows, labels):
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, rows, SCHEMA), "score", "kept", "size"
        ),
        "labels": make_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def run_with_interruptions(spark, data_dir: str, out_dir: str):
    """Crash the pipeline in every stage, before or after the stage commits, and rerun it each time."""
    crash_points = {f"stages/{name}" for name, _ in corpus_pipeline.STAGES}
    crash_points |= {"_finished/decontamination", "_finished/token_files", "tokens"}
    original_move = files.move

    def move_or_crash(session, source: str, target: str) -> None:
        if (relative_path := target.removeprefix(f"{out_dir}/")) in crash_points:
            crash_points.remove(relative_path)
            raise SimulatedCrash(relative_path)
        original_move(session, source, target)

    while crash_points:
        with patch.object(files, "move", move_or_crash), pytest.raises(SimulatedCrash):
            corpus_pipeline.run(spark, data_dir, out_dir)
    return corpus_pipeline.run(spark, data_dir, out_dir)


@pytest.fixture
def few_tasks(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path, few_tasks):
    texts = {
        doc_id: (prose if doc_id % 5 else insulting)(doc_id + 10, 100)
        for doc_id in range(200)
    }
    texts |= {
        200: texts[1],
        201: f"{texts[2]} more",
        202: f"{prose(900, 80)} {BENCHMARK_ITEM}",
        203: BENCHMARK_ITEM,
    }
    texts |= {204: None, 205: "", 206: prose(901, 30_000), None: prose(902, 50)}
    rows = [
        (doc_id, text, None, [None, "a", "b"][i % 3], None)
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    write_input_tables(
        spark,
        tmp_path,
        rows + rows[3:5],
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)],
    )

    index_rows = collect_sorted_by_id(
        run_with_interruptions(spark, str(tmp_path), f"{tmp_path}/out"), "start"
    )
    # Only the two stages that crashed before committing were recomputed.
    abandoned_attempts = sorted(
        attempt.name[:-9] for attempt in (tmp_path / "out/attempts").iterdir()
    )
    assert abandoned_attempts == ["decontamination", "token_files"]
    non_toxic, deduplicated, decontaminated, mixed = (
        collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/out/stages/{name}"))
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert {
        tuple(stage[0]) for stage in (non_toxic, deduplicated, decontaminated, mixed)
    } == {DOCUMENT_COLUMNS}
    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in range(0, 200, 5)
    }
    assert {row["doc_id"] for row in non_toxic} == expected.keys()
    assert len(non_toxic) == len(expected) + 2
    del expected[200], expected[201]
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == list(
        expected.items()
    )
    del expected[203]
    expected[202] = prose(900, 80)
    assert [(row["doc_id"], row["text"]) for row in decontaminated] == list(
        expected.items()
    )

    total_words = sum(len(words(text)) for text in expected.values())
    assert sum(len(words(row["text"])) for row in mixed) == pytest.approx(
        1.5 * total_words, abs=2
    )
    assert all(row["text"] in expected[row["doc_id"]] for row in mixed)
    assert [row["doc_id"] for row in index_rows] == [row["doc_id"] for row in mixed]
    assert min(row["n_tokens"] for row in index_rows) > 1
    assert read_token_files(spark, f"{tmp_path}/out").count() == len(mixed)


def test_empty_table(spark, tmp_path, few_tasks):
    write_input_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rejects_resume_with_different_input(spark, sample_corpus, tmp_path):
    (tmp_path / "_input_other").touch()
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run(spark, sample_corpus, str(tmp_path))
