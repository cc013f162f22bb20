"""Quality rules, and a likelihood ratio between trusted text and the raw corpus.

Words and pairs of words are hashed into a fixed number of buckets. One pass counts the buckets
over the whole corpus and over its trusted part. A second gives each document the mean log ratio
of its n-grams under those two multinomials. See Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023. Both passes are built-in expressions, and shuffle only counts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
)

from cardtape.llm.corpus import evaluate_once, split_on_whitespace
from cardtape.llm.frames import join_with_auto_broadcast
from cardtape.sources.scratch import materialize

BUCKETS = 2**16
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LOG_RATIO = -0.05

# Log ratios are whole thousandths of a nat, so that their sums do not depend on any order.
_UNITS_PER_NAT = 1000
# Added to both counts of a bucket, this keeps rare n-grams from deciding anything.
_PRIOR_COUNT = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS
) -> list[int]:
    """For each bucket, how much likelier it is in the documents whose `doc_id` is in `trusted`.

    Every row of `docs` is counted, repeated ones too; repeated trusted ids count once. Without
    trusted text all ratios are 0.
    """
    ids = materialize(trusted.select("doc_id", lit(1).alias("is_trusted")).distinct())
    marked = join_with_auto_broadcast(
        docs.select("doc_id", "text"), ids, ["doc_id"], "left"
    )
    grams = evaluate_once(_word_hashes(split_on_whitespace(col("text"))), _ngram_hashes)
    counts = materialize(
        marked.select("is_trusted", explode(grams).alias("gram"))
        .groupBy(pmod("gram", lit(buckets)).alias("bucket"))
        .agg(F.count("is_trusted").alias("target"), F.count("*").alias("raw"))
    )
    share = counts.select(try_divide(F.sum("target"), F.sum("raw"))).first()[0] or 0.0
    # An n-gram being scored is itself in the raw count, and must not count against its document.
    expected = (col("raw") - 1) * share
    ratio = log((col("target") + _PRIOR_COUNT) / (expected + _PRIOR_COUNT))
    found = dict(
        counts.select("bucket", F.round(ratio * _UNITS_PER_NAT).cast("int")).collect()
    )
    return [found.get(bucket, 0) for bucket in range(buckets)]


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add to each row the measures of its `text`, and the verdict.

    - `n_words` and `word_chars`, the code points in words
    - `n_symbols`, the characters among `#*$%&|<>`
    - `n_dup_lines`, the lines with a word that equal an earlier line
    - `n_repeat_words`, the words in three-word windows that occur more than once
    - `log_ratio`, in nats per n-gram; above 0 is more like the trusted text
    - `base_failed`: under 50 words, or more than half of them repeated
    - `kept`: not failed, and a log ratio of `min_log_ratio` or more

    A null or empty text measures 0 throughout and fails. Equal texts get equal verdicts, a text
    of any length is measured whole within its row, and an empty table stays empty.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def measures(words: Column, hashes: Column) -> Column:
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit("[#*$%&|<>]")),
            _count_duplicate_lines(text),
            _count_repeated_words(words, hashes),
        )
        named = (
            count.cast("bigint").alias(name)
            for name, count in zip(_COUNT_COLUMNS, counts)
        )
        return struct(*named, _mean_log_ratio(hashes, log_ratios).alias("log_ratio"))

    measured = evaluate_once(
        split_on_whitespace(text),
        lambda words: evaluate_once(
            _word_hashes(words), lambda ids: measures(words, ids)
        ),
    )
    rows = docs.drop(*_COUNT_COLUMNS, "log_ratio", "base_failed", "kept")
    rows = rows.select("*", inline(array(measured)))
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    failed = (col("n_words") < MIN_WORDS) | repetitive
    kept = ~failed & (col("log_ratio") >= min_log_ratio)
    return rows.withColumns({"base_failed": failed, "kept": kept})


def _word_hashes(words: Column) -> Column:
    return transform(words, lambda word: F.hash(word))


def _window_starts(values: Column, width: int) -> Column:
    """The values at which a window of this width can start."""
    return F.slice(values, 1, greatest(size(values) - (width - 1), lit(0)))


def _ngram_hashes(hashes: Column) -> Column:
    pairs = transform(
        _window_starts(hashes, 2), lambda word, at: F.hash(word, hashes[at + 1])
    )
    return concat(hashes, pairs)


def _mean_log_ratio(hashes: Column, log_ratios: Sequence[int]) -> Column:
    # Folded into one array constant when the query is planned.
    table = split(lit(",".join(map(str, log_ratios))), ",").cast("array<bigint>")
    total = aggregate(
        _ngram_hashes(hashes),
        lit(0).cast("bigint"),
        lambda so_far, gram: so_far + table[pmod(gram, lit(len(log_ratios)))],
    )
    return total / _UNITS_PER_NAT / greatest(2 * size(hashes) - 1, lit(1))


def _count_duplicate_lines(text: Column) -> Column:
    worded = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return evaluate_once(
        worded, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Sort the windows by hash, which is cheap, and compare only the suspects as text."""

    def hash_and_place(word: Column, at: Column) -> Column:
        return (
            shiftleft(F.hash(word, hashes[at + 1], hashes[at + 2]).cast("bigint"), 32)
            + at
        )

    def text_and_place(suspect: Column) -> Column:
        at = suspect.bitwiseAND(2**32 - 1).cast("int")
        window = concat_ws(" ", words[at], words[at + 1], words[at + 2])
        return struct(window.alias("window"), at.alias("at"))

    hashed = transform(_window_starts(hashes, 3), hash_and_place)
    suspects = _find_key_collisions(hashed, lambda packed: shiftright(packed, 32))
    repeats = _find_key_collisions(
        transform(suspects, text_and_place), lambda found: found["window"]
    )
    covered = flatten(transform(repeats["at"], lambda at: array(at, at + 1, at + 2)))
    return size(array_distinct(covered))


def _find_key_collisions(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their key with another, given that sorting orders them by it."""

    def keep(ordered: Column) -> Column:
        def has_twin(value: Column, at: Column) -> Column:
            before = key(get(ordered, at - 1))
            after = key(get(ordered, at + 1))
            return (key(value) == before) | (key(value) == after)

        return F.filter(ordered, has_twin)

    return evaluate_once(sort_array(values), keep)
