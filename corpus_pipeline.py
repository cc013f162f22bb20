"""From raw documents to token files for training.

Each stage consumes the previous stage's output, and all but the last return the `documents`
schema. Extra columns are dropped, and every stage accepts empty input. Texts of any length are
processed without truncation. To run the pipeline or resume an interrupted run:

    python corpus_pipeline.py DATA OUT
"""

import argparse
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from cardtape.llm import queries
from cardtape.llm.corpus import DOCUMENT_COLUMNS, read_corpus, repartition_if_small
from cardtape.llm.decontamination import decontaminate
from cardtape.llm.mixing import plan_mix
from cardtape.llm.near_duplicates import drop_near_duplicates
from cardtape.llm.toxicity import score_toxicity
from cardtape.session import build_session, estimate_size_bytes
from cardtape.sources import files
from cardtape.sources.scratch import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in `sf_dir`.

    Null and empty texts are kept. Duplicate rows get the same prediction, and a score equal to
    the threshold counts as toxic.
    """
    scored_docs = score_toxicity(
        _prepare_documents(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_docs.where(col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates.

    Null texts and texts without words never match other documents. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(_prepare_documents(docs))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching the benchmark in `sf_dir`, and drop mostly contaminated documents.

    Null, empty and exactly 50% contaminated texts are kept. Duplicate rows are cleaned identically.
    """
    docs_with_size = _prepare_documents(docs).withColumn(
        "bytes_before", octet_length("text")
    )
    cleaned_docs = decontaminate(
        docs_with_size, read_corpus(spark, sf_dir, "benchmark")
    )
    text_changed = octet_length("text") != col("bytes_before")
    n_chars = when(text_changed, length("text")).otherwise(col("n_chars"))
    return cleaned_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, excluding texts without words.

    Each document keeps its id and produces one row per contiguous sampled span.
    Duplicate rows count as separate documents, and a null source is treated as its own source.
    """
    mixed_docs = plan_mix(
        _prepare_documents(docs), queries.rotating_weights, queries.TRAINING_MIX
    ).documents()
    return mixed_docs.withColumn("n_chars", length("text").cast("bigint"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row as token ids and return its stored `start`, `n_tokens` and `ids_crc32`.

    Null text is treated as empty. Duplicates are all written; rows sharing an id are ordered by text hash.
    """
    return queries.export_tokens(docs, out_dir, tokenizer_dir=None)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the token files' document index.

    Each stage writes its output to `<out_dir>/stages/<name>`, where the next stage reads it.
    A stage is committed only once complete, and reruns on the same input skip committed stages.
    Without `out_dir`, output goes to a scratch directory that lasts for the application's lifetime.
    """
    output_root = out_dir or create_scratch_folder(spark, "corpus")
    _bind_output_to_input(spark, sf_dir, output_root)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        commit_dir = f"{output_root}/_finished/{name}"
        stage_dir = f"{output_root}/stages/{name}"
        if not files.exists(spark, commit_dir):
            attempt_dir = f"{output_root}/attempts/{name}_{uuid4().hex[:8]}"
            options = {"out_dir": attempt_dir} if stage is write_tokens else {}
            stage(spark, docs, sf_dir, **options).write.parquet(f"{attempt_dir}/rows")
            files.move(spark, attempt_dir, commit_dir)
        for entry in files.list_names(spark, commit_dir):
            destination = stage_dir if entry == "rows" else f"{output_root}/{entry}"
            files.move(spark, f"{commit_dir}/{entry}", destination)
        docs = spark.read.parquet(stage_dir)
    return docs


def _bind_output_to_input(spark: SparkSession, sf_dir: str, output_root: str) -> None:
    """Record or verify a fingerprint of input paths and sizes to prevent resuming on different data."""
    tables = (
        read_corpus(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    input_metadata = [
        (sorted(table.inputFiles()), estimate_size_bytes(table)) for table in tables
    ]
    marker = f"_input_{sha256(repr(input_metadata).encode()).hexdigest()}"
    existing_markers = [
        name
        for name in files.list_names(spark, output_root)
        if name.startswith("_input_")
    ]
    if not existing_markers:
        files.create_marker(spark, f"{output_root}/{marker}")
    elif existing_markers != [marker]:
        raise ValueError(f"{output_root} holds the stages of another input")


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="the folder for the stages' results and the token files"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir).show()
