"""Jobs that run the corpus operators on the tables in a data directory with production settings."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, posexplode, sha2, size

from cardtape.llm.byte_pairs import BytePairCodec
from cardtape.llm.collocations import mine_collocations
from cardtape.llm.conversation_repair import repair_conversations
from cardtape.llm.corpus import (
    in_fold,
    read_corpus,
    repartition_if_small,
    get_tokenizer_path,
)
from cardtape.llm.decontamination import find_overlaps
from cardtape.llm.language_id import identify_languages, train_language_id
from cardtape.llm.language_model import train_corpus_model
from cardtape.llm.merge_replay import load_merges
from cardtape.llm.mixing import MixSpec, Source, plan_mix
from cardtape.llm.near_duplicates import cluster_near_duplicates
from cardtape.llm.page_templates import infer_templates, extract_articles
from cardtape.llm.quality import fit_log_ratios, assess_quality
from cardtape.llm.token_counts import attribute_tokens, line_lengths, load_encoding
from cardtape.llm.token_store import read_token_files, write_token_files
from cardtape.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from cardtape.sources.scratch import create_scratch_folder

TRAINING_MIX = MixSpec(share=1.5, max_epochs=2)
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2

# The fold of IDs held out from training to evaluate each model, as (fold, number of folds).
TOXICITY_FOLD = (1, 3)
LANGUAGE_ID_FOLD = (2, 4)
LANGUAGE_MODEL_FOLD = (1, 5)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    overlaps = find_overlaps(
        _read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a training mix 1.5 times the corpus size."""
    docs = _read_documents(spark, data_dir, "source")
    return plan_mix(docs, rotating_weights, TRAINING_MIX, carry=["doc_id"]).usage()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that resemble those labelled as high quality."""
    docs = _read_documents(spark, data_dir)
    trusted = read_corpus(spark, data_dir, "labels").where(col("quality") == 1)
    scored_docs = assess_quality(docs, fit_log_ratios(docs, trusted))
    return scored_docs.select(
        *scored_docs.drop("text", "log_ratio").columns, "log_ratio"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a word-count model and a context-mixing model."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", in_fold(*LANGUAGE_MODEL_FOLD)
    )
    return train_corpus_model(docs, ~col("held_out")).scores()


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    pages = repartition_if_small(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "html"
    )
    articles = extract_articles(pages, infer_templates(pages))
    return articles.drop("html").withColumn("n_chars", length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", in_fold(*TOXICITY_FOLD)
    )
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).drop("text")


def count_line_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document as a whole and count the tokens attributed to each line."""
    encoding = load_encoding(get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir))
    token_counts = attribute_tokens(
        _read_documents(spark, data_dir), line_lengths(col("text")), encoding
    )
    lines = token_counts.select("*", posexplode("sections").alias("line_no", "line"))
    return lines.select("doc_id", "line_no", "line.*", "doc_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", in_fold(*LANGUAGE_ID_FOLD)
    )
    model = train_language_id(docs.where(~col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as binary token files and return an index of their contents."""
    return export_tokens(
        read_corpus(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and checksums of its IDs and decoded text."""
    docs = _read_documents(spark, data_dir)
    merges = load_merges(get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir))
    codec = BytePairCodec.of(spark, merges).for_corpus(docs)
    return codec.encode(docs).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make their roles alternate."""
    return repair_conversations(read_corpus(spark, data_dir, "conversations")).turns()


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest bigram and trigram collocations for each language."""
    return mine_collocations(_read_documents(spark, data_dir, "lang"))


def rotating_weights(sources: list[Source]) -> list[int]:
    return [weight for _, weight in zip(sources, cycle((3, 1, 2)))]


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_corpus(spark, data_dir, "labels").where(~in_fold(*TOXICITY_FOLD))
    return train_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def export_tokens(
    docs: DataFrame, out_dir: str | None, tokenizer_dir: str | None
) -> DataFrame:
    """Write token files, then read back each document's start offset, length and checksum.

    If `out_dir` is not set, the files are written to scratch space and kept until the application exits.
    """
    output_path = out_dir or create_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        output_path,
        get_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir),
        END_ID,
    )
    tokenized_docs = read_token_files(docs.sparkSession, output_path)
    return tokenized_docs.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "text", *more
    )
