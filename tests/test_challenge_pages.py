"""Compare the sample market's parsed challenge pages with an ElementTree reference parser."""

import re
from urllib.parse import urlparse
from xml.etree import ElementTree

from cardtape.plans import capture
from tests.pages import BADGE_CLASSES
from tests.support import assert_same_rows, collect_rows, read_table_rows

REWARD_XPATH = ".//p[@class='text-xs text-white']"


def parse_html(html: str) -> ElementTree.Element:
    html = re.sub(r"(?s)<script.*?</script>", "", html).replace("&nbsp;", "&#160;")
    return ElementTree.fromstring(re.sub(r"<((?:img|br|meta)\b[^>]*)>", r"<\1/>", html))


def value(element) -> str | None:
    return None if element is None else "".join(element.itertext()).strip()


def find_by_class(parent, tag: str, class_name: str) -> list:
    descendants = [] if parent is None else parent.findall(f".//{tag}")
    return [
        element
        for element in descendants
        if class_name in element.get("class", "").split()
    ]


def reference_tiles(html: str):
    """Yield the price badge element and parsed fields for each tile."""
    elements = list(parse_html(html).iter())
    for index, tile in enumerate(elements):
        if tile.get("class") != "grid grid-cols-[1fr_2fr] items-center p-2 gap-2":
            continue
        preceding = {
            (element.tag, element.get("class")): element for element in elements[:index]
        }
        spans = list(tile.iter("span"))
        values_by_label = {
            label.text: value(span) for label, span in zip(spans, spans[1:])
        }
        badge = preceding.get(("div", BADGE_CLASSES))
        link = tile.find(".//a[@href]")
        count = values_by_label.get("Challenges", "")
        yield badge, (
            value(preceding.get(("h2", "text-xl font-bold"))),
            next(iter((value(tile.find(REWARD_XPATH)) or "").split()), None),
            value(tile.find(".//p[@class='text-sm mb-3']")),
            int(count) if re.fullmatch("[0-9]{1,9}", count) else None,
            values_by_label.get("Expires In"),
            "N/A" if badge is None else value(badge),
            "N/A" if link is None else "https://challenges.example" + link.get("href"),
        )


def reference_segments(html: str):
    def extract_reward(block) -> str | None:
        box = block.find(".//div[@class='bg-darker-gray rounded px-2 py-1']")
        return None if box is None else value(box.find(REWARD_XPATH))

    tree = parse_html(html)
    header = tree.find(
        ".//div[@class='bg-dark-gray rounded grid grid-rows-[auto_1fr] items-center']"
    )
    if header is not None:
        yield 0, "SBC Information", extract_reward(header), [], value(
            header.find(f".//div[@class='{BADGE_CLASSES}']")
        )
    sections = tree.findall(".//section[@id='challenges']") + tree.findall(
        ".//div[@id='challenges']"
    )
    for number, block in enumerate(
        find_by_class(next(iter(sections), None), "div", "bg-dark-gray"), 1
    ):
        lines = find_by_class(
            next(iter(find_by_class(block, "div", "mt-2")), None), "p", "text-sm"
        )
        requirements = list(filter(None, map(value, lines)))
        yield number, value(block.find(".//h2")), extract_reward(
            block
        ), requirements, None


def test_list_pages(spark, sample_market):
    expected_rows, expected_audit = set(), []
    for page in read_table_rows(sample_market, "challenge_list_pages"):
        if not page["html"]:
            expected_audit.append((page["capture_id"], "failed", None, None, None))
            continue
        tiles = list(reference_tiles(page["html"]))
        broken_count = sum(None in fields for _, fields in tiles)
        reused_badge_count = sum(
            a[0] is b[0] is not None for a, b in zip(tiles, tiles[1:])
        )
        status = "broken" if broken_count else "accepted"
        expected_audit.append(
            (page["capture_id"], status, len(tiles), broken_count, reused_badge_count)
        )
        category = urlparse(page["url"]).path.strip("/").split("/")[-1]
        scraped_at = page["fetched_at"].replace(microsecond=0)
        if not broken_count:
            expected_rows |= {
                (page["capture_id"], *fields, scraped_at, category)
                for _, fields in tiles
            }
    assert_same_rows(
        collect_rows(capture.challenge_page_audit(spark, sample_market)), expected_audit
    )
    assert_same_rows(
        collect_rows(capture.capture_challenge_list(spark, sample_market)),
        list(expected_rows),
    )


def test_detail_pages(spark, sample_market):
    pages = read_table_rows(sample_market, "challenge_detail_pages")
    pages.sort(key=lambda page: (page["fetched_at"], page["capture_id"]))
    fetched_pages = (
        page for page in pages if page["html"] and page["http_status"] is not None
    )
    latest_by_url = {
        page["url"]: page for page in fetched_pages if page["http_status"] < 400
    }
    expected = [
        (page["url"], page["fetched_at"].replace(microsecond=0), *segment)
        for link in read_table_rows(sample_market, "challenge_links")
        if (page := latest_by_url.get(link["sbc_link"]))
        for segment in reference_segments(page["html"])
    ]
    assert_same_rows(
        collect_rows(capture.capture_challenge_details(spark, sample_market)), expected
    )
