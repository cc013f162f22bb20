"""HTML element lookup for pages whose nested structure cannot be parsed with regexes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from cardtape.operators.text_batches import map_texts, slices

# The HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


@dataclass(slots=True)
class Element:
    """An HTML element, with the index ranges of its descendant elements and text nodes."""

    tag: str
    attributes: dict[str, str | None]
    place: int
    text_start: int
    end: int | None = None
    text_end: int | None = None


Selector = Callable[[Element], bool]


def selector(tag: str, classes: str = "") -> Selector:
    """Build a predicate that matches elements by tag and CSS class.

    A single class only has to be present. Multiple classes must match exactly and in order.
    """
    expected = classes.split()

    def is_match(element: Element) -> bool:
        if element.tag != tag:
            return False
        actual = (element.attributes.get("class") or "").split()
        return actual == expected if len(expected) > 1 else set(expected) <= set(actual)

    return is_match


class Page(HTMLParser):
    """A parsed page with elements in document order. Comments and script content are ignored."""

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("", {}, place=-1, text_start=0)
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._texts: list[str] = []
        self.feed(html)
        self.close()

    def find_all(
        self, predicate: Selector, parent: Element | None
    ) -> Iterator[Element]:
        """Return an iterator over the matching descendants, which is empty if `parent` is None."""
        return filter(
            predicate, self.elements[parent.place + 1 : parent.end] if parent else ()
        )

    def find(self, predicate: Selector, parent: Element | None) -> Element | None:
        return next(self.find_all(predicate, parent), None)

    def find_next(self, predicate: Selector, element: Element | None) -> Element | None:
        """Return the first match after the element's start tag, anywhere on the page."""
        indices = range(element.place + 1, len(self.elements)) if element else ()
        return next(
            filter(predicate, (self.elements[index] for index in indices)), None
        )

    def text(self, element: Element | None) -> str | None:
        """Return all text inside the element, with entities decoded and whitespace preserved."""
        return (
            "".join(self._texts[element.text_start : element.text_end])
            if element
            else None
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = Element(tag, dict(attrs), len(self.elements), len(self._texts))
        self.elements.append(element)
        self._open.append(element)
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        for depth in reversed(range(len(self._open))):
            if self._open[depth].tag == tag:
                for element in self._open[depth:]:
                    element.end, element.text_end = len(self.elements), len(self._texts)
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not self._open or self._open[-1].tag != "script":
            self._texts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as a browser does; the base class raises on all but a few keywords."""
        return self.parse_bogus_comment(i, report)


def parse_pages(
    pages: DataFrame,
    extract: Callable[[Page], object],
    output_column: str,
    result_type: str,
) -> DataFrame:
    """Replace `html` with `output_column`: the result of `extract`, or null for a failed fetch.

    To bound memory, each worker converts only a small slice of pages to Python objects at a time.
    """
    result_field = StructField(output_column, DataType.fromDDL(result_type))
    arrow_type = to_arrow_type(result_field.dataType)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            results = [
                extract(Page(html)) if html else None
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                output_column, pa.array(results, arrow_type)
            )

    return map_texts(
        pages, parse_batches, StructType([*pages.drop("html").schema, result_field])
    )
