"""Strict RFC 4180 validation of CSV text stored in a column.

Spark's CSV reader repairs or drops malformed data. The loaders must instead reject the file with
a reason, and they need each record's position, so they parse the text with regular expressions.
All repetitions are possessive, which keeps matching linear and avoids stack overflows on long
fields.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from cardtape.functions.amounts import AMOUNT_PATTERN, parse_amount
from cardtape.functions.text import is_full_match

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"|[^",]*+)'

# Matches a field even with malformed quoting; an unclosed quote consumes the rest of the input.
_LENIENT_FIELD = rf'(?:"{_QUOTED_BODY}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'

# A line without quotes is a complete record. Other lines are matched field by field, allowing
# line breaks inside quotes. If the quoting is malformed, the record ends at its first line break,
# so a stray quote cannot consume the following records.
_LINE_END = r"(?=\r?\n|\z)"
_FIELD_IN_FILE = rf'(?:"{_QUOTED_BODY}"|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = (
    rf'[^"\r\n]++{_LINE_END}'
    rf"|(?!\r?\n|\z){_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+{_LINE_END}"
    r"|(?:[^\r\n]++|\r(?!\n))++"
)

# A valid calendar timestamp, with up to six fractional-second digits.
_DAY_IN_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_VALID_TIMESTAMP = (
    rf"(?!0000)(?:\d{{4}}-(?:{_DAY_IN_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"
    r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)

# A JSON array of strings inside a quoted CSV field, with its quotes escaped by doubling.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = rf'""(?:[^"\\\x00-\x1f]++|\\(?:""|[\\/bfnrt]|u[0-9a-fA-F]{{4}}))*+""{_JSON_WHITESPACE}'
_JSON_STRING_ARRAY = rf"{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}(?:{_JSON_STRING}(?:,{_JSON_WHITESPACE}{_JSON_STRING})*+)?+\]{_JSON_WHITESPACE}"


@dataclass(frozen=True)
class Form:
    """A CSV field format: a regex for the text between the quotes and a converter to a value."""

    pattern: str
    convert: Callable[[Column], Column]

    def field_pattern(self, required: bool) -> str:
        """Return a regex that matches the whole field, quoted or unquoted."""
        empty = r'(?:"")?+(?=,|\z)'
        if self.pattern == _QUOTED_BODY:
            value_pattern = _FIELD
        else:
            # An unquoted field must not contain quotes.
            no_quotes = r'(?![^",]*+")' if '"' in self.pattern else ""
            value_pattern = f'(?:{no_quotes}{self.pattern}|"{self.pattern}")'
        return (
            f"(?!{empty}){value_pattern}"
            if required
            else f"(?>{empty}|{value_pattern})"
        )


TEXT = Form(_QUOTED_BODY, lambda text: text)
INTEGER = Form(r"\d{1,9}", lambda text: text.try_cast("int"))
AMOUNT = Form(AMOUNT_PATTERN, parse_amount)
TIME = Form(_VALID_TIMESTAMP, lambda text: text.try_cast("timestamp"))
STRING_LIST = Form(_JSON_STRING_ARRAY, lambda text: from_json(text, "array<string>"))


def split_records(text: Column | str) -> Column:
    """Split a file's text into raw records, including the header and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    raw_fields = regexp_extract_all(
        _append_delimiter(record), lit(f"({_LENIENT_FIELD}),"), 1
    )
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def is_well_formed(record: Column) -> Column:
    """Check whether the record's quoting is valid."""
    return is_full_match(record, f"{_FIELD}(?:,{_FIELD})*+")


def count_leading_valid_fields(record: Column, field_patterns: Sequence[str]) -> Column:
    """Count the fields that match their patterns, stopping at the first mismatch."""
    prefix = "".join(f"(?:{pattern}," for pattern in field_patterns) + ")?" * len(
        field_patterns
    )
    valid_prefix = regexp_extract(_append_delimiter(record), rf"\A{prefix}", 0)
    return regexp_count(valid_prefix, lit(f"{_FIELD},"))


def _append_delimiter(record: Column) -> Column:
    return concat(record, lit(","))


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
