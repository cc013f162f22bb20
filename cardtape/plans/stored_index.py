"""A persisted regular index that is updated incrementally with new and late-arriving ticks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardtape.functions.times import is_on_days
from cardtape.operators.calendars import collect_distinct_dates
from cardtape.operators.index import (
    REGULAR,
    bucket_prices,
    eligible_ticks,
    index_rows,
    with_index,
)
from cardtape.sources.history import HistorySnapshot
from cardtape.sources.warehouse import Warehouse

_SCHEMA = (
    "rounded_date timestamp, rating int, price_sum decimal(28,2), ticks bigint, "
    "avg_price double, revision int, base_price double, index double"
)


class StoredIndex:
    """Stores each time bucket's index, sum and count, and the `revision` that last aggregated it.

    A late tick triggers reaggregation of its own day only, even if it changes the base price of a
    whole rating. The table's size depends only on the calendar, so each revision overwrites it in
    full. The `history` arguments must have a `price_date` column, used to prune the other days.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(name, _SCHEMA)

    def read(self) -> DataFrame:
        return index_rows(self.table.read(), REGULAR.series)

    def stale_days(self, parts: HistorySnapshot) -> list[date] | None:
        """Return the days with ticks not yet in the index, or None if a full rebuild is needed."""
        commits = self.table.commits()
        added = parts.added_since(self.table, commits[-1]) if commits else None
        return (
            None
            if added is None
            else collect_distinct_dates(
                eligible_ticks(parts.ticks(added)), "price_date"
            )
        )

    def revise(
        self,
        history: DataFrame,
        days: Sequence[date] | None,
        label: str = "",
        parts: HistorySnapshot | None = None,
    ) -> None:
        """Recompute the given days (all if None), recording `parts` as the snapshot covered."""
        self.table.replace(
            self._revised(history, days), label, parts and parts.attachment()
        )

    def preview(self, history: DataFrame, days: Sequence[date]) -> DataFrame:
        """Return the index that `revise` would produce, without writing it."""
        return index_rows(self._revised(history, days), REGULAR.series)

    def _revised(self, history: DataFrame, days: Sequence[date] | None) -> DataFrame:
        commits = self.table.commits()
        ticks = history if days is None else history.where(is_on_days(days))
        buckets = bucket_prices(ticks).withColumn("revision", lit(len(commits)))
        if commits and days is not None:
            existing = self.table.read(commits[-1:]).select(*buckets.columns)
            buckets = existing.where(~is_on_days(days, "to_date(rounded_date)")).union(
                buckets
            )
        return with_index(buckets, REGULAR.series, REGULAR.base_day)
