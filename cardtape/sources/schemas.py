"""Explicit schemas for the input tables. Schema inference is never used."""

from cardtape.market import STATS

_STATS = ", ".join(f"{stat} int" for stat in STATS)

_CHALLENGE_SCHEMA = (
    "sbc_name string, rating string, description string, total_challenges int, "
    "expires_in string, price string, sbc_link string, dttm_scraped timestamp, category string"
)

_PAGE_SCHEMA = "capture_id bigint, url string, html string, fetched_at timestamp"

TICK_SCHEMA = (
    f"p_oid string, card_name string, rating int, price decimal(18,2), {_STATS}, "
    "dttm_price timestamp"
)

SCHEMAS = {
    "price_ticks": f"{TICK_SCHEMA}, loaded_at timestamp",
    "card_types": f"p_oid string, card_name string, rating int, {_STATS}, card_type string",
    "card_stats": (
        "p_oid string, card_name string, strong_foot string, weak_foot int, skills int, "
        f"card_position string, {_STATS}, rating int"
    ),
    "challenges": f"{_CHALLENGE_SCHEMA}, dttm_created timestamp, dttm_updated timestamp",
    "challenge_scrapes": _CHALLENGE_SCHEMA,
    "challenge_links": _CHALLENGE_SCHEMA,
    "challenge_segments": (
        "sbc_link string, scrape_timestamp timestamp, segment_name string, reward string, "
        "requirements array<string>, segment_cost string"
    ),
    "landing_files": "file_name string, landed_at timestamp, file_text string",
    "listing_pages": _PAGE_SCHEMA,
    "challenge_list_pages": _PAGE_SCHEMA,
    "challenge_detail_pages": f"{_PAGE_SCHEMA}, http_status int",
}

CHALLENGE_KEY = ("sbc_name", "rating", "category")

# Key columns of the tables that hold one row per key.
PRIMARY_KEYS = {
    "card_types": ("p_oid",),
    "card_stats": ("p_oid",),
    "challenges": CHALLENGE_KEY,
}
