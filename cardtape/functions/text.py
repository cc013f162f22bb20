"""Column expressions for cleaning scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    substring_index,
    transform,
)

# Characters with the Unicode White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Captures the URL path per the RFC 3986 generic syntax. Also accepts unescaped URLs.
_URL_PATH = r"\A(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(_WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_safe_key(*columns: str) -> Column:
    """Build a non-null composite key that matches only when all columns are null-safe equal."""
    values = (col(column).cast("string") for column in columns)
    length_prefixed = (concat(octet_length(text), lit(":"), text) for text in values)
    return concat(*(coalesce(part, lit("-")) for part in length_prefixed))


def first_word(text: Column | str) -> Column:
    """Return the first whitespace-delimited word, or null if there is none."""
    return null_if_empty(regexp_extract(text, r"(?U)\S+", 0))


def strip_lines(lines: Column | str) -> Column:
    """Strip each line of an array and drop null and blank lines, preserving order."""
    return F.filter(transform(lines, strip), lambda line: line != "")


def last_path_segment(url: Column | str) -> Column:
    """Return the last segment of the URL path, or an empty string for a root path."""
    path = btrim(regexp_extract(url, _URL_PATH, 1), lit("/"))
    return substring_index(path, "/", -1)
