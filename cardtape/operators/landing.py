"""Validate and parse landed CSV files, given as rows of `file_name` and `file_text`.

Loading is all-or-nothing per file. Each file is validated within its own row, so validation
needs no shuffle and no file can affect another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardtape.functions.cards import card_key
from cardtape.functions.csv_text import (
    is_well_formed,
    count_leading_valid_fields,
    split_fields,
    split_records,
)
from cardtape.functions.text import is_full_match, null_if_empty
from cardtape.operators.costly import compute_once
from cardtape.operators.skew import shuffle_partitions
from cardtape.sources.layouts import LAYOUTS, Layout

_INVALID_STATUSES = ("bad_header", "bad_record")


def validate_files(
    files: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS
) -> DataFrame:
    """Route each file to one of the layouts and validate it.

    Adds `dataset`, `status` and the counts `records` and `bad_records`, and replaces the text
    with its `header` and data `lines`, numbered from `first_record_no`. `status` is
    `ignored`, `empty`, `bad_header`, `bad_record` or `sound` (valid).
    """
    dataset = coalesce(
        *(when(layout.owns_file(), layout.dataset) for layout in layouts)
    )
    routed = files.withColumn("dataset", dataset)
    with_lines = routed.withColumn(
        "lines", when(isnotnull("dataset"), split_records("file_text"))
    )
    with_header = with_lines.drop("file_text").withColumns(
        {"header": get("lines", 0), "lines": F.slice("lines", 2, array_size("lines"))}
    )
    record_count = array_size("lines")
    bad_count = when(record_count > 0, coalesce(*map(_bad_record_count, layouts)))
    status = (
        when(isnull("dataset"), "ignored")
        .when(col("records") == 0, "empty")
        .when(isnull("bad_records"), "bad_header")
        .when(col("bad_records") > 0, "bad_record")
        .otherwise("sound")
    )
    counts = {
        "records": record_count.cast("bigint"),
        "bad_records": bad_count.cast("bigint"),
    }
    with_counts = compute_once(with_header, **counts)
    return with_counts.withColumns(
        {"status": status, "first_record_no": lit(1).cast("bigint")}
    )


def split_large_files(validated: DataFrame, max_records: int) -> DataFrame:
    """Split files with more than `max_records` records into chunks for parallel parsing."""

    def build_chunk(start: Column) -> Column:
        lines = F.slice("lines", start.cast("int"), max_records)
        return struct(start.alias("first_record_no"), lines.alias("lines"))

    is_large = col("records") > max_records
    chunk_starts = sequence("first_record_no", "records", lit(max_records))
    other_columns = validated.drop("first_record_no", "lines").columns
    chunks = validated.where(is_large).select(
        *other_columns, inline(transform(chunk_starts, build_chunk))
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(validated), "file_name", "first_record_no"
    )
    return validated.where(~is_large).unionByName(repartitioned)


def verdicts(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each file's validation result, without the file's content."""
    return validated.select(
        "file_name", "dataset", "status", "records", "bad_records", *extra_columns
    )


def parse_valid_records(validated: DataFrame, layout: Layout) -> DataFrame:
    """Parse valid files into typed records with `file_name`, `landed_at` and `record_no`.

    Card records also get the card key, `p_oid`.
    """
    lineage_columns = ("file_name", "landed_at", "record_no")
    raw_fields = _explode_records(validated.where(col("status") == "sound")).select(
        *lineage_columns,
        *(
            null_if_empty(get("fields", index)).alias(field.column)
            for index, field in enumerate(layout.fields)
        ),
    )
    values = {
        field.column: field.form.convert(col(field.column)) for field in layout.fields
    }
    typed = raw_fields.withColumns(values)
    return (
        typed.select(*lineage_columns, card_key(), *values)
        if "card_name" in values
        else typed
    )


def rejected_records(
    validated: DataFrame, layout: Layout, *extra_columns: str
) -> DataFrame:
    """Return every raw record of the invalid files with its rejection reason.

    `reason` is `bad_header`, `malformed`, `bad_field` (the first invalid field is reported) or
    `same_file`, for a valid record rejected along with the rest of its file.
    """
    records = _explode_records(validated.where(col("status").isin(*_INVALID_STATUSES)))
    record = col("raw_record")
    field_names = split_fields(col("header"))
    valid_field_count = count_leading_valid_fields(
        record, [field.pattern for field in layout.fields]
    )
    reason = (
        when(col("status") == "bad_header", "bad_header")
        .when(
            (size("fields") != size(field_names)) | ~is_well_formed(record), "malformed"
        )
        .when(col("good_fields") < size("fields"), "bad_field")
        .otherwise("same_file")
    )
    bad_field_index = when(col("reason") == "bad_field", col("good_fields"))
    with_reason = records.withColumn("good_fields", valid_field_count).withColumn(
        "reason", reason
    )
    return with_reason.select(
        "file_name",
        "record_no",
        "reason",
        get(field_names, bad_field_index).alias("field_name"),
        null_if_empty(get("fields", bad_field_index)).alias("field_value"),
        "header",
        "raw_record",
        *extra_columns,
    )


def rebuild_clean_files(rejected: DataFrame, *extra_keys: str) -> DataFrame:
    """Rebuild each file's `file_text` from the valid raw records in `rejected_records`.

    Files with an invalid header are omitted.
    """
    valid_record = when(col("reason") == "same_file", struct("record_no", "raw_record"))
    # Join with CRLF: with a bare LF, a record ending in CR would lose it when parsed again.
    text = concat_ws(
        "\r\n", "header", sort_array(collect_list(valid_record))["raw_record"]
    )
    files = rejected.where("reason != 'bad_header'").groupBy(
        "file_name", *extra_keys, "header"
    )
    return files.agg(text.alias("file_text")).drop("header")


def _bad_record_count(layout: Layout) -> Column:
    """Count invalid records; null if the file's dataset or header does not match the layout."""

    def count_mismatches(pattern: str) -> Column:
        return size(F.filter("lines", lambda line: ~is_full_match(line, pattern)))

    counts = [
        when(
            is_full_match(col("header"), header_pattern),
            count_mismatches(record_pattern),
        )
        for header_pattern, record_pattern in layout.line_patterns()
    ]
    return when(col("dataset") == layout.dataset, coalesce(*counts))


def _explode_records(validated: DataFrame) -> DataFrame:
    exploded = validated.select("*", posexplode("lines").alias("place", "raw_record"))
    return exploded.drop("lines").withColumns(
        {
            "record_no": col("first_record_no") + col("place"),
            "fields": split_fields(col("raw_record")),
        }
    )
