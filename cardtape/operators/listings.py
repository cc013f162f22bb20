"""Extract cards from captured listing pages.

Each field is extracted from the raw HTML by its own regex, and the lists are zipped by position.
That is only safe for lists of equal length, so the entire page is rejected if they differ.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    forall,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
)

from cardtape.functions.cards import card_key
from cardtape.functions.csv_text import TEXT
from cardtape.functions.text import is_full_match
from cardtape.market import STATS
from cardtape.sources.layouts import ATTRIBUTES, PRICES, TYPES, Field, Layout

# Regex for each field in the listing site's HTML; the first capture group is the value.
FIELD_PATTERNS = {
    "name": r'/25/player/\d+/([^">]+)">',
    "price": (
        r'<td class="table-price no-wrap platform-ps-only">\s*'
        r'<div class="price bold  centered small-row align-center">'
        r'(\d+(?:\.\d+)?[kKmM]?)<img alt="Coin"'
    ),
    "rating": r'<div class="player-rating-card-text font-standard bold">(\d+)</div>',
    **{
        stat: rf'<td class="table-{stat}">.*?<div class="table-key-stats[^>]+">(\d+)</div>'
        for stat in STATS
    },
    "player_type": r'<div class="table-player-revision">(.*?)</div>',
    "strong_foot": (
        r'<td class="table-foot"><img alt="Strong Foot" '
        r'src="/design2/img/static/filters/foot-(left|right).svg"'
    ),
    "weak_foot": r'<td class="table-weak-foot">(\d+)<i',
    "skills": r'<td class="table-skills">(\d+)<i',
    "position": r'<td class="table-pos">\s*<div class="bold">([^<]+)</div>',
}

_PAGE_COLUMNS = ("capture_id", "url", "fetched_at")


def extract_field_lists(
    pages: DataFrame, names: Sequence[str] = tuple(FIELD_PATTERNS)
) -> DataFrame:
    """Return one row per fetched page, with all values of each named field in document order."""
    field_lists = (_extract_values(name).alias(name) for name in names)
    return pages.where(_was_fetched()).select(*_PAGE_COLUMNS, *field_lists)


def required_field_names(*layouts: Layout) -> list[str]:
    """Return the distinct names of the fields to extract for the given layouts."""
    fields = (field for layout in layouts for field in _extractable_fields(layout))
    return list(dict.fromkeys(field.header for field in fields))


def validate_pages(
    pages: DataFrame, layout: Layout, check_values: bool = False
) -> DataFrame:
    return validate_field_lists(
        extract_field_lists(pages, required_field_names(layout)), layout, check_values
    )


def validate_field_lists(
    field_lists: DataFrame, layout: Layout, check_values: bool = False
) -> DataFrame:
    """Validate the output of `extract_field_lists` against the layout and add a `status` column.

    `status` is `accepted` or `misaligned`. With `check_values`, a page containing a value that a
    loader would reject is marked `bad_value`.
    """
    fields = _extractable_fields(layout)
    lengths = [size(field.header) for field in fields]
    status = when(least(*lengths) != greatest(*lengths), "misaligned")
    if check_values:
        checks = (_all_well_formed(field) for field in fields if field.form is not TEXT)
        status = status.when(~reduce(and_, checks), "bad_value")
    return field_lists.withColumn("status", status.otherwise("accepted"))


def extract_card_rows(
    validated: DataFrame, layout: Layout, *extra_columns: str
) -> DataFrame:
    """Explode accepted pages into one row per card, with raw values for the layout's fields."""
    cards = arrays_zip(*(field.header for field in _extractable_fields(layout)))
    return (
        validated.where(col("status") == "accepted")
        .select("capture_id", "fetched_at", posexplode(cards).alias("place", "card"))
        .select("*", "card.*", col("fetched_at").alias("dttm_price"))
        .withColumn("card_no", col("place") + 1)
        .select(
            "capture_id",
            "card_no",
            *(field.header for field in layout.fields),
            *extra_columns,
        )
    )


def page_ticks(validated: DataFrame) -> DataFrame:
    """Extract typed ticks with card keys from price pages validated with `check_values`."""
    values = {
        field.column: field.form.convert(col(field.header)) for field in PRICES.fields
    }
    typed = extract_card_rows(validated, PRICES).withColumns(values)
    return typed.select("capture_id", "card_no", card_key(), *values)


def rejected_pages(validated: DataFrame, layout: Layout) -> DataFrame:
    """Return the rejected pages with the length of each field list."""
    lengths = (
        size(field.header).alias(field.header) for field in _extractable_fields(layout)
    )
    rejected = validated.where(col("status") != "accepted")
    return rejected.select(
        *_PAGE_COLUMNS, "status", struct(*lengths).alias("list_lengths")
    )


def alignment_report(pages: DataFrame) -> DataFrame:
    """Report the min and max field list length and the resulting status per page and dataset."""
    counts = pages.select(
        "capture_id",
        *(
            when(_was_fetched(), size(_extract_values(name))).alias(name)
            for name in FIELD_PATTERNS
        ),
    )
    length_ranges = []
    for layout in (PRICES, TYPES, ATTRIBUTES):
        names = [field.header for field in _extractable_fields(layout)]
        length_ranges.append(
            struct(
                lit(layout.dataset).alias("dataset"),
                least(*names).alias("shortest"),
                greatest(*names).alias("longest"),
            )
        )
    status = (
        when(isnull("longest"), "failed")
        .when(col("shortest") == col("longest"), "accepted")
        .otherwise("misaligned")
    )
    report = counts.select("capture_id", inline(array(*length_ranges)))
    return report.select(
        "capture_id", "dataset", status.alias("status"), "shortest", "longest"
    )


def _was_fetched() -> Column:
    return col("html") != ""


def _extract_values(name: str) -> Column:
    return regexp_extract_all("html", lit(f"(?s){FIELD_PATTERNS[name]}"), 1)


def _extractable_fields(layout: Layout) -> list[Field]:
    return [field for field in layout.fields if field.header in FIELD_PATTERNS]


def _all_well_formed(field: Field) -> Column:
    return forall(field.header, lambda value: is_full_match(value, field.form.pattern))
