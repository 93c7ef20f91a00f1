"""Reconstruct point-in-time state from a changelog.

A key's state at time ``t`` is the row with the highest ``seq`` among its rows with ``ts <= t``,
even when ``ts`` is out of order relative to ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.operators.ordered import SlicedOrder, with_preceding
from chatsieve.operators.spans import TimeBuckets

# Keys with at least this many rows are processed in slices; smaller keys don't justify the cost.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000


class ChangelogHistory:
    """A changelog of ``seq``, ``ts``, ``key`` and ``value``, profiled once to detect hot keys.

    Use ``cells`` to range-join rows to any validity intervals derived from the changelog.
    """

    def __init__(self, changelog: DataFrame, key: str, value: str) -> None:
        self._key, self._value = key, value
        changes = changelog.filter(F.col(key).isNotNull()).select(
            key, "ts", "seq", value
        )
        self.cells = TimeBuckets(changes, key)
        hot_keys = self.cells.busiest(HOT_KEY_ROWS, MAX_HOT_KEYS)
        self._is_hot = F.xxhash64(key).isin(hot_keys)
        self._hot_rows = changes.filter(self._is_hot) if hot_keys else None
        # Deduplicate hot keys: slicing cannot split duplicate rows or same-timestamp updates.
        latest_per_timestamp = (
            changes.filter(self._is_hot)
            .groupBy(key, "ts")
            .agg(F.max(F.struct("seq", value)).alias("winner"))
            .select(key, "ts", "winner.*")
        )
        self._rows = changes.filter(~self._is_hot).unionByName(latest_per_timestamp)

    def versions(self) -> DataFrame:
        """Return every version of each key, with ``valid_from`` and an exclusive ``valid_until``.

        A row is valid from its own timestamp until the earliest timestamp of any later row in the
        log. The current version has a null ``valid_until``.
        """
        unsliced = SlicedOrder(("seq",), F.lit(0))
        order = (
            unsliced if self._hot_rows is None else SlicedOrder.by_seq(self._hot_rows)
        )
        intervals = self._until_next(self._rows, order)
        valid_until = F.col("valid_until")
        return intervals.filter(
            valid_until.isNull() | (F.col("valid_from") < valid_until)
        )

    def switches(self, condition: Column) -> DataFrame:
        """Return each key's state transitions: the timestamps ``ts`` where ``condition`` changes.

        ``turns_on`` holds the new state. Every key starts as false, so transitions alternate.
        """
        changes = self._rows.withColumns(
            {"turns_on": condition.eqNullSafe(True), "age": F.bitwise_not("seq")}
        )
        ts_asc_seq_desc = SlicedOrder.by_time("ts", "age")
        changes = self.with_preceding(
            changes, "before", F.max, F.struct("seq", "turns_on"), ts_asc_seq_desc
        )
        takes_effect = F.col("before").isNull() | (F.col("seq") > F.col("before.seq"))
        state_changed = F.col("turns_on") != F.col("before.turns_on").eqNullSafe(True)
        return changes.filter(takes_effect & state_changed).select(
            self._key, self._value, "ts", "turns_on"
        )

    def periods(self, condition: Column) -> DataFrame:
        """Return each key's maximal intervals where ``condition`` holds, with their first value."""
        return self._until_next(
            self.switches(condition), SlicedOrder.by_time("ts")
        ).filter(condition)

    def with_preceding(
        self,
        df: DataFrame,
        name: str,
        agg_func: Callable[[str], Column],
        value: Column,
        order: SlicedOrder,
    ) -> DataFrame:
        """Apply ``ordered.with_preceding`` by key to a DataFrame similar in size to the log."""
        return with_preceding(
            df, name, agg_func, value, [self._key], order, only=self._is_hot
        )

    def _until_next(self, df: DataFrame, order: SlicedOrder) -> DataFrame:
        intervals = self.with_preceding(
            df, "valid_until", F.min, F.col("ts"), order.reversed()
        )
        return intervals.select(
            self._key, self._value, F.col("ts").alias("valid_from"), "valid_until"
        )
