"""Squad challenge costs, requirements and deadlines."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    min_by,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    timestamp_add,
    to_date,
    transform,
    when,
)

from cardtape.functions.amounts import latest_price, parse_amount, safe_divide
from cardtape.functions.text import is_full_match, strip, strip_lines
from cardtape.functions.times import (
    DAY,
    QUARTER_HOUR,
    floor_time,
    timestamp_literal,
    price_date,
)
from cardtape.market import SQUAD_SIZE, SUMMARY_SEGMENT
from cardtape.operators.costly import compute_once
from cardtape.operators.fodder import forward_fill_buckets, daily_rating_prices
from cardtape.operators.index import bucket_prices
from cardtape.operators.skew import join_lookup
from cardtape.operators.upserts import LOAD_ORDER
from cardtape.sources.schemas import CHALLENGE_KEY
from cardtape.sources.scratch import materialize

# Maps each output column to the pattern of the requirement line whose trailing number it holds.
REQUIREMENT_PATTERNS = {
    "min_team_rating": r"(?i)Team rating: at least \d{1,3}",
    "min_chemistry": r"(?i)Chemistry: at least \d{1,3}",
    "num_players": r"(?i)Squad size: \d{1,3}",
}

# Minutes per expiry unit. A month counts as 30 days.
_EXPIRY_UNITS = {"minute": 1, "hour": 60, "day": 1_440, "week": 10_080, "month": 43_200}


def daily_costs(scrapes: DataFrame) -> DataFrame:
    """Return each challenge's daily close, low and high listed price, plus the previous close."""
    cleaned_scrapes = scrapes.withColumn("price", replace(strip("price"), lit(",")))
    priced_scrapes = compute_once(
        cleaned_scrapes, price=parse_amount(col("price"))
    ).where(col("price") != 0)
    daily_prices = priced_scrapes.groupBy(
        *CHALLENGE_KEY, price_date("dttm_scraped")
    ).agg(
        latest_price("dttm_scraped").alias("price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
    date_window = Window.partitionBy(*CHALLENGE_KEY).orderBy("price_date")
    return daily_prices.withColumn("previous_price", lag("price").over(date_window))


def parse_deadlines(challenges: DataFrame, as_of: datetime) -> DataFrame:
    """Derive each challenge's expiry and status from its scrape time and text such as `6 days`."""
    expiry_text = col("expires_in")
    amount = substring_index(expiry_text, " ", 1).try_cast("bigint")
    minutes = when(is_full_match(expiry_text, "(?i)expired"), 0)
    for unit, unit_minutes in _EXPIRY_UNITS.items():
        minutes = minutes.when(
            is_full_match(expiry_text, rf"(?i)\d{{1,4}} {unit}s?"),
            amount * unit_minutes,
        )
    status = (
        when(isnull("expires_at"), "no_deadline")
        .when(col("expires_at") > timestamp_literal(as_of), "open")
        .otherwise("ended")
    )
    return (
        challenges.withColumn("expires_in", strip(expiry_text))
        .withColumn("expires_at", timestamp_add("MINUTE", minutes, "dttm_scraped"))
        .select(*CHALLENGE_KEY, "expires_at", status.alias("status"))
    )


def current_requirements(segments: DataFrame) -> DataFrame:
    """Return the squads in each challenge's latest scrape, with requirements parsed into columns."""
    squads = _get_latest_scrapes(segments, ["sbc_link"]).where(
        ~col("segment_name").eqNullSafe(SUMMARY_SEGMENT)
    )
    unmatched_lines = F.filter(
        "requirements",
        lambda line: ~is_full_match(line, "|".join(REQUIREMENT_PATTERNS.values())),
    )
    return _with_parsed_requirements(squads).select(
        "sbc_link",
        "segment_name",
        "reward",
        *REQUIREMENT_PATTERNS,
        unmatched_lines.alias("specific_requirements"),
    )


def fodder_costs(segments: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each challenge's cost using fodder prices as of its latest scrape."""
    buckets = materialize(bucket_prices(ticks))
    latest_slot = buckets.select(F.max("rounded_date")).scalar()
    prices = forward_fill_buckets(
        buckets.withColumn("newest", latest_slot), col("newest")
    )
    # Scrapes after the end of the price history use the prices from its last slot.
    slot = least(floor_time("scrape_timestamp", QUARTER_HOUR), latest_slot)
    squads = _rated_squads(_get_latest_scrapes(segments, ["sbc_link"])).withColumn(
        "slot", slot
    )
    return (
        join_lookup(squads, materialize(prices), ["rating", "slot"], "left")
        .groupBy("sbc_link", "scrape_timestamp")
        .agg(
            count("*").alias("rated_squads"),
            count("avg_price").alias("priced_squads"),
            F.sum(col("cards") * col("avg_price")).alias("fodder_cost"),
        )
    )


def daily_demand(segments: DataFrame, ticks: DataFrame) -> DataFrame:
    """Aggregate challenge demand by day and rating, and join that day's fodder price."""
    dated_segments = segments.withColumn("demand_date", to_date("scrape_timestamp"))
    squads = _rated_squads(
        _get_latest_scrapes(dated_segments, ["sbc_link", "demand_date"])
    )
    demand = squads.groupBy("demand_date", "rating").agg(
        count_distinct("sbc_link").alias("links"),
        count("*").alias("squads"),
        F.sum("cards").alias("cards_needed"),
    )
    prices = daily_rating_prices(ticks).select(
        col("price_date").alias("demand_date"), "rating", "avg_price"
    )
    return demand.join(prices, ["demand_date", "rating"], "left")


def price_impact(
    segments: DataFrame, ticks: DataFrame, window_size: timedelta = DAY
) -> DataFrame:
    """Compare each required rating's price change at a challenge's launch with all other ratings.

    Bucket prices are averaged over `window_size`, in whole quarter hours, before the first scrape
    and from it onward. Buckets start on quarter hours, so challenges first seen in the same quarter
    hour share their prices.
    """
    first_scrapes = segments.groupBy("sbc_link").agg(
        F.min("scrape_timestamp").alias("scrape_timestamp")
    )
    squads = join_lookup(segments, materialize(first_scrapes), first_scrapes.columns)
    squads = _rated_squads(
        squads.where(~col("segment_name").eqNullSafe(SUMMARY_SEGMENT))
    )
    first_seen_at = col("scrape_timestamp")
    slot = floor_time(
        first_seen_at + (QUARTER_HOUR - timedelta.resolution), QUARTER_HOUR
    ).alias("slot")
    required_ratings = squads.groupBy(
        "sbc_link", first_seen_at.alias("first_seen_at"), slot
    )
    required_ratings = materialize(
        required_ratings.agg(collect_set("rating").alias("demanded"))
    )
    price_changes = _price_changes_around(
        required_ratings.select("slot").distinct(), bucket_prices(ticks), window_size
    )

    def is_control_rating(change: Column) -> Column:
        return (
            ~array_contains("demanded", change["rating"])
            & change["price_ratio"].isNotNull()
        )

    control_ratios = F.filter("moves", is_control_rating)["price_ratio"]
    control_mean = safe_divide(
        aggregate(control_ratios, lit(0.0), lambda acc, x: acc + x),
        size(control_ratios),
    )
    target_change = get(
        F.filter("moves", lambda change: change["rating"] == col("rating")), 0
    )
    return (
        join_lookup(required_ratings, materialize(price_changes), ["slot"], "left")
        .withColumn("other_ratio", control_mean)
        .withColumn("rating", explode("demanded"))
        .withColumn("own", target_change.dropFields("rating"))
        .select("sbc_link", "rating", "first_seen_at", "own.*", "other_ratio")
    )


def catalog(
    challenges: DataFrame, segments: DataFrame, links_with_summary: DataFrame
) -> DataFrame:
    """Enrich each challenge with its detail page fields, which are null if it has no detail page.

    `segments` holds the loaded records of one scrape per link. For a link in `links_with_summary`,
    the first record is the summary. All other records are squads.
    """
    first_segment = min_by(struct("reward", "segment_cost"), struct(*LOAD_ORDER)).alias(
        "first"
    )
    requirement_lines = array_distinct(flatten(collect_set("requirements")))
    pages = segments.groupBy("sbc_link").agg(
        F.max("scrape_timestamp").alias("detail_scraped_at"),
        first_segment,
        count("*").alias("records"),
        sort_array(requirement_lines).alias("requirements"),
    )
    has_summary = col("has_summary").isNotNull()
    flagged_pages = pages.join(
        links_with_summary.withColumn("has_summary", lit(True)), "sbc_link", "left"
    )
    details = flagged_pages.select(
        "sbc_link",
        "detail_scraped_at",
        when(has_summary, col("first.reward")).alias("reward"),
        when(has_summary, col("first.segment_cost")).alias("detail_cost"),
        (col("records") - has_summary.cast("int")).cast("int").alias("squads"),
        "requirements",
    )
    listing_cols = (
        *CHALLENGE_KEY,
        "total_challenges",
        "price",
        "sbc_link",
        "dttm_scraped",
    )
    enriched_challenges = join_lookup(
        challenges, materialize(details), ["sbc_link"], "left"
    )
    return enriched_challenges.select(*listing_cols, *details.columns[1:])


def _price_changes_around(
    slots: DataFrame, buckets: DataFrame, window_size: timedelta
) -> DataFrame:
    """Build `moves` per `slot`: a small array of before/after prices and their ratio per priced rating."""
    num_steps = window_size // QUARTER_HOUR
    exploded_buckets = buckets.withColumn(
        "step", explode(sequence(lit(1 - num_steps), lit(num_steps)))
    )
    slot = col("rounded_date") + col("step") * lit(QUARTER_HOUR)
    window_buckets = exploded_buckets.withColumn("slot", slot).join(
        slots, "slot", "left_semi"
    )
    is_before = col("step") > 0
    avg_prices = window_buckets.groupBy("slot", "rating").agg(
        avg(when(is_before, col("avg_price"))).alias("price_before"),
        avg(when(~is_before, col("avg_price"))).alias("price_after"),
    )
    price_ratio = safe_divide(col("price_after"), col("price_before")).alias(
        "price_ratio"
    )
    price_change = struct("rating", "price_before", "price_after", price_ratio)
    return avg_prices.groupBy("slot").agg(
        sort_array(collect_list(price_change)).alias("moves")
    )


def _get_latest_scrapes(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows of each key's latest scrape without shuffling its history to one task."""
    latest_timestamps = segments.groupBy(*keys).agg(
        F.max("scrape_timestamp").alias("scrape_timestamp")
    )
    return join_lookup(
        segments, materialize(latest_timestamps), latest_timestamps.columns
    ).distinct()


def _with_parsed_requirements(segments: DataFrame) -> DataFrame:
    """Strip requirement lines and parse them into numeric columns, taking the maximum if repeated."""

    def extract_max_value(pattern: str) -> Column:
        matching_lines = F.filter(
            "requirements", lambda line: is_full_match(line, pattern)
        )
        values = transform(
            matching_lines, lambda line: substring_index(line, " ", -1).cast("int")
        )
        return array_max(values)

    cleaned_segments = segments.withColumn("requirements", strip_lines("requirements"))
    return compute_once(
        cleaned_segments,
        **{
            name: extract_max_value(pattern)
            for name, pattern in REQUIREMENT_PATTERNS.items()
        },
    )


def _rated_squads(segments: DataFrame) -> DataFrame:
    """Return squads that require a team `rating`, with the number of `cards` each needs."""
    squads = _with_parsed_requirements(segments).withColumnRenamed(
        "min_team_rating", "rating"
    )
    num_cards = coalesce("num_players", lit(SQUAD_SIZE))
    return squads.where(isnotnull("rating")).withColumn("cards", num_cards)
