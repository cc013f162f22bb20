"""Reports on squad challenges."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardtape.market import DEFAULT_AS_OF
from cardtape.operators import challenges
from cardtape.sources.inputs import read_table, read_ticks


def challenge_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily listed cost of each challenge."""
    return challenges.daily_costs(read_table(spark, data_dir, "challenge_scrapes"))


def challenge_deadlines(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Parse each challenge's expiry text into a deadline and flag whether it is still open."""
    return challenges.parse_deadlines(read_table(spark, data_dir, "challenges"), as_of)


def challenge_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each challenge's current requirement lines into rating, chemistry and squad size."""
    return challenges.current_requirements(
        read_table(spark, data_dir, "challenge_segments")
    )


def challenge_fodder_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each challenge's cost from the fodder prices of its required ratings."""
    segments = read_table(spark, data_dir, "challenge_segments")
    return challenges.fodder_costs(segments, read_ticks(spark, data_dir))


def fodder_demand_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating's daily challenge demand with its fodder price."""
    segments = read_table(spark, data_dir, "challenge_segments")
    return challenges.daily_demand(segments, read_ticks(spark, data_dir))


def challenge_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fodder price changes when a challenge appears, for required and other ratings."""
    segments = read_table(spark, data_dir, "challenge_segments")
    return challenges.price_impact(segments, read_ticks(spark, data_dir))
