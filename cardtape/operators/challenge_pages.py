"""Extract challenges from captured list and detail pages.

Python only locates the elements and returns their raw text. Cleaning, validation, deduplication
and page selection use Spark expressions and joins.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    date_trunc,
    desc,
    exists,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from cardtape.functions.csv_text import INTEGER
from cardtape.functions.text import (
    first_word,
    last_path_segment,
    is_full_match,
    strip,
    strip_lines,
)
from cardtape.market import NOT_AVAILABLE, SUMMARY_SEGMENT
from cardtape.operators.markup import Element, Page, parse_pages, selector

SITE_ORIGIN = "https://challenges.example"

# Tag and CSS class selectors for the challenge site.
_TILE = selector("div", "grid grid-cols-[1fr_2fr] items-center p-2 gap-2")
_TILE_NAME = selector("h2", "text-xl font-bold")
_DESCRIPTION = selector("p", "text-sm mb-3")
_BADGE = selector(
    "div", "bg-gray rounded font-bold text-sm px-2 py-1 flex items-center"
)
_REWARD_BOX = selector("div", "bg-darker-gray rounded px-2 py-1")
_REWARD = selector("p", "text-xs text-white")
_SUMMARY = selector(
    "div", "bg-dark-gray rounded grid grid-rows-[auto_1fr] items-center"
)
_SEGMENT = selector("div", "bg-dark-gray")
_SEGMENT_NAME = selector("h2")
_REQUIREMENT_BOX = selector("div", "mt-2")
_REQUIREMENT = selector("p", "text-sm")
_SPAN = selector("span")

_TILES_TYPE = (
    "array<struct<name: string, badge: string, badge_place: int, description: string, "
    "reward: string, count: string, expiry: string, href: string>>"
)
_BLOCKS_TYPE = (
    "array<struct<segment_no: int, name: string, reward: string, "
    "requirements: array<string>, cost: string>>"
)


def validate_list_pages(pages: DataFrame, require_names: bool = False) -> DataFrame:
    """Parse and validate list pages, adding the raw tiles (`found`), tile counts and `status`.

    Any malformed tile marks its page as `broken`. A tile without its own badge inherits the
    previous tile's price, which is counted but accepted. With `require_names`, a page containing
    a blank name, which a loader would reject, is marked `nameless`.
    """
    pages = parse_pages(
        pages, lambda page: list(_parse_tiles(page)), "found", _TILES_TYPE
    )
    badge_positions = array_compact("found.badge_place")
    counts = {
        "tiles": array_size("found"),
        "broken_tiles": array_size(F.filter("found", _is_malformed_tile)),
        "borrowed_prices": array_size(badge_positions)
        - array_size(array_distinct(badge_positions)),
    }
    status = (
        when(isnull("found"), "failed")
        .when(col("broken_tiles") > 0, "broken")
        .when(lit(require_names) & exists("found.name", _is_blank), "nameless")
        .otherwise("accepted")
    )
    return pages.withColumns(counts).withColumn("status", status)


def extract_challenges(
    validated_pages: DataFrame, origin: str = SITE_ORIGIN
) -> DataFrame:
    """Return one row per tile on the accepted pages, deduplicated within each page only.

    `fetched_at`, `capture_id` and `tile_no` give the order in which the tiles were first seen.
    """

    def clean_tile(tile: Column) -> Column:
        link = concat(lit(origin), tile["href"])
        return struct(
            strip(tile["name"]).alias("sbc_name"),
            first_word(tile["reward"]).alias("rating"),
            strip(tile["description"]).alias("description"),
            strip(tile["count"]).try_cast("int").alias("total_challenges"),
            strip(tile["expiry"]).alias("expires_in"),
            coalesce(strip(tile["badge"]), lit(NOT_AVAILABLE)).alias("price"),
            coalesce(link, lit(NOT_AVAILABLE)).alias("sbc_link"),
        )

    tiles = posexplode(array_distinct(transform("found", clean_tile))).alias(
        "tile_no", "tile"
    )
    accepted_pages = validated_pages.where(col("status") == "accepted")
    return accepted_pages.select("capture_id", "url", "fetched_at", tiles).select(
        "capture_id",
        "tile.*",
        date_trunc("second", "fetched_at").alias("dttm_scraped"),
        last_path_segment("url").alias("category"),
        "fetched_at",
        "tile_no",
    )


def get_latest_valid_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the latest non-empty capture without an HTTP error for each linked URL.

    Each task keeps only its latest capture per URL before the HTML is shuffled.
    """
    valid_pages = pages.where((col("html") != "") & (col("http_status") < 400))
    recency_window = Window.partitionBy("url").orderBy(
        desc("fetched_at"), desc("capture_id")
    )
    latest_pages = valid_pages.withColumn(
        "age", row_number().over(recency_window)
    ).where(col("age") == 1)
    return latest_pages.join(
        links.select(col("sbc_link").alias("url")).distinct(), "url", "left_semi"
    )


def extract_challenge_details(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the linked page's summary (segment 0) and squads for each row in `links`.

    `pages` must have one capture per URL. Each is parsed once, however often it is linked.
    """
    pages = pages.select(col("url").alias("sbc_link"), "fetched_at", "html")
    parsed_pages = parse_pages(
        pages, lambda page: list(_parse_blocks(page)), "found", _BLOCKS_TYPE
    )
    segments = parsed_pages.select("sbc_link", "fetched_at", inline("found")).select(
        "sbc_link",
        date_trunc("second", "fetched_at").alias("scrape_timestamp"),
        "segment_no",
        strip("name").alias("segment_name"),
        strip("reward").alias("reward"),
        strip_lines("requirements").alias("requirements"),
        strip("cost").alias("segment_cost"),
    )
    return links.where(col("sbc_link") != NOT_AVAILABLE).join(segments, "sbc_link")


def _is_blank(text: Column) -> Column:
    return strip(text) == ""


def _is_malformed_tile(tile: Column) -> Column:
    required_fields = (
        tile["name"],
        tile["description"],
        tile["expiry"],
        first_word(tile["reward"]),
    )
    has_valid_count = is_full_match(strip(tile["count"]), INTEGER.pattern).eqNullSafe(
        True
    )
    return exists(array(*required_fields), isnull) | ~has_valid_count


def _parse_tiles(page: Page) -> Iterator[dict]:
    name = badge = None
    for element in page.elements:
        if _TILE_NAME(element):
            name = element
        elif _BADGE(element):
            badge = element
        elif _TILE(element):
            link = page.find(
                lambda node: node.tag == "a" and "href" in node.attributes, element
            )
            yield {
                "name": page.text(name),
                "badge": page.text(badge),
                "badge_place": badge.place if badge else None,
                "description": page.text(page.find(_DESCRIPTION, element)),
                "reward": page.text(page.find(_REWARD, element)),
                "count": _find_labelled_value(page, element, "Challenges"),
                "expiry": _find_labelled_value(page, element, "Expires In"),
                "href": (link.attributes["href"] or "") if link else None,
            }


def _find_labelled_value(page: Page, tile: Element, label: str) -> str | None:
    label_span = page.find(lambda node: _SPAN(node) and page.text(node) == label, tile)
    return page.text(page.find_next(_SPAN, label_span))


def _parse_blocks(page: Page) -> Iterator[dict]:
    if summary := page.find(_SUMMARY, page.root):
        yield {
            "segment_no": 0,
            "name": SUMMARY_SEGMENT,
            "reward": _parse_reward(page, summary),
            "requirements": [],
            "cost": page.text(page.find(_BADGE, summary)),
        }
    squad_list = _find_squad_list(page, "section") or _find_squad_list(page, "div")
    for segment_no, segment in enumerate(page.find_all(_SEGMENT, squad_list), start=1):
        requirement_lines = page.find_all(
            _REQUIREMENT, page.find(_REQUIREMENT_BOX, segment)
        )
        yield {
            "segment_no": segment_no,
            "name": page.text(page.find(_SEGMENT_NAME, segment)),
            "reward": _parse_reward(page, segment),
            "requirements": [page.text(line) for line in requirement_lines],
        }


def _find_squad_list(page: Page, tag: str) -> Element | None:
    return page.find(
        lambda node: node.tag == tag and node.attributes.get("id") == "challenges",
        page.root,
    )


def _parse_reward(page: Page, block: Element) -> str | None:
    return page.text(page.find(_REWARD, page.find(_REWARD_BOX, block)))
