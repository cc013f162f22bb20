"""File naming conventions and field definitions for the five landing file types."""

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif

from cardtape.functions.csv_text import AMOUNT, INTEGER, STRING_LIST, TEXT, TIME, Form
from cardtape.functions.text import is_full_match, null_if_empty
from cardtape.market import NOT_AVAILABLE, STATS


@dataclass(frozen=True)
class Field:
    """A landing file field. It maps to the table column `stored_as`, or `header` by default."""

    header: str
    form: Form = TEXT
    required: bool = False
    stored_as: str | None = None

    @property
    def column(self) -> str:
        return self.stored_as or self.header

    @property
    def pattern(self) -> str:
        return self.form.field_pattern(self.required)

    def accepts_value(self) -> Column:
        """Check whether the `header` column would pass loader validation once written as CSV."""
        text = null_if_empty(col(self.header).cast("string"))
        if self.form.pattern in (TEXT.pattern, STRING_LIST.pattern):
            return isnotnull(text) | lit(not self.required)
        return coalesce(is_full_match(text, self.form.pattern), lit(not self.required))


@dataclass(frozen=True)
class Layout:
    """The declared schema of a dataset. Its files may omit up to `optional_tail` final fields."""

    dataset: str
    prefix: str
    fields: tuple[Field, ...]
    optional_tail: int = 0

    def owns_file(self) -> Column:
        """Match `file_name` to this dataset. The digit distinguishes `sbc_` from `sbc_detail_`."""
        return is_full_match(col("file_name"), rf"(?s){self.prefix}\d.*\.csv")

    def accepts_record(self) -> Column:
        return reduce(and_, (field.accepts_value() for field in self.fields))

    def line_patterns(self) -> list[tuple[str, str]]:
        """Return a (header regex, valid record regex) pair for each allowed header."""
        patterns = []
        for num_omitted in range(self.optional_tail + 1):
            fields = self.fields[: len(self.fields) - num_omitted]
            names = [re.escape(field.header) for field in fields]
            header_pattern = ",".join(f'(?:{name}|"{name}")' for name in names)
            patterns.append(
                (header_pattern, ",".join(field.pattern for field in fields))
            )
        return patterns


_NULLABLE_TEXT = Form(TEXT.pattern, lambda text: nullif(text, lit(NOT_AVAILABLE)))

_NAME = Field("name", required=True, stored_as="card_name")
_RATING = Field("rating", INTEGER, required=True)
_STATS = tuple(Field(stat, INTEGER, required=True) for stat in STATS)

PRICES = Layout(
    "prices",
    "card_prices_",
    (
        _NAME,
        _RATING,
        Field("price", AMOUNT, required=True),
        *_STATS,
        Field("dttm_price", TIME, required=True),
    ),
)

TYPES = Layout(
    "types",
    "card_types_",
    (_NAME, _RATING, *_STATS, Field("player_type", stored_as="card_type")),
)

ATTRIBUTES = Layout(
    "stats",
    "card_stats_",
    (
        _NAME,
        Field("strong_foot"),
        Field("weak_foot", INTEGER),
        Field("skills", INTEGER),
        Field("position", stored_as="card_position"),
        *_STATS,
        _RATING,
    ),
)

CHALLENGES = Layout(
    "challenges",
    "sbc_",
    (
        Field("Player Name", required=True, stored_as="sbc_name"),
        Field("Rating", stored_as="rating"),
        Field("Description", stored_as="description"),
        Field("Total Challenges", INTEGER, stored_as="total_challenges"),
        Field("Expires In", stored_as="expires_in"),
        Field("Price", _NULLABLE_TEXT, stored_as="price"),
        Field("SBC Link", _NULLABLE_TEXT, stored_as="sbc_link"),
        Field("dttm_scraped", TIME, required=True),
        Field("Type", stored_as="category"),
    ),
)

SEGMENTS = Layout(
    "segments",
    "sbc_detail_",
    (
        Field("sbc_link", required=True),
        Field("scrape_timestamp", TIME, required=True),
        Field("segment_name"),
        Field("reward"),
        Field("requirements", STRING_LIST, required=True),
        Field("segment_cost"),
    ),
    optional_tail=1,
)

LAYOUTS = (PRICES, TYPES, ATTRIBUTES, CHALLENGES, SEGMENTS)
