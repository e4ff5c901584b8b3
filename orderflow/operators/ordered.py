"""Skew-tolerant lag/lead, running sums, ranks and percentiles within groups.

A standard window sends an entire group to one task, which fails when a guest account or a topic
partition holds a third of the rows. This module range-partitions groups into consecutive slices that
are processed in parallel, exchanging only one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from orderflow.functions.columns import int_div, coalesce_zero
from orderflow.operators.joins import null_safe_join
from orderflow.sources.scratch import checkpoint, materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Create with ``OrderedGroups.of``, add columns with the ``with_`` methods and call ``rows`` for the result.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: DataFrame
    extended: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition the rows into slices of roughly equal size, one per shuffle partition.

        Spark samples the data to choose range boundaries, so the slices are checkpointed to keep
        them consistent across downstream steps.
        """
        partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
        sliced_df = checkpoint(partitioned_df)
        return cls(tuple(keys), tuple(order_by), sliced_df, sliced_df)

    def rows(self) -> DataFrame:
        return self.extended.drop(_SLICE)

    def with_previous(self, *columns: str) -> OrderedGroups:
        """Add a ``previous`` struct with ``columns`` from the preceding row, or null for a group's first row."""
        return self._with_neighbour("previous", columns, forward=True)

    def with_next(self, *columns: str) -> OrderedGroups:
        """Add a ``next`` struct with ``columns`` from the following row, or null for a group's last row."""
        return self._with_neighbour("next", columns, forward=False)

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of a non-null ``value`` within each group, including the current row."""
        subtotals_df = self.sliced.groupBy(_SLICE, *self.keys).agg(
            F.sum(value).alias("value")
        )
        carry_df = self._hand_over(
            subtotals_df, struct(self._group(), "value"), F.sum("value"), forward=True
        )
        within_slice = F.sum(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._extend(
            name, within_slice + coalesce_zero(self._carried()), carry_df
        )

    def _with_neighbour(
        self, name: str, columns: Sequence[str], forward: bool
    ) -> OrderedGroups:
        value = struct(*columns)
        sort_struct = struct(
            self._group(), struct(*self.order).alias("order"), value.alias("value")
        )
        carry_df = self._hand_over(
            self.sliced, sort_struct, F.last("value", ignorenulls=True), forward
        )
        within_slice = (lag(value) if forward else lead(value)).over(self._window())
        return self._extend(name, coalesce(within_slice, self._carried()), carry_df)

    def _hand_over(
        self, df: DataFrame, sort_struct: Column, agg_expr: Column, forward: bool
    ) -> DataFrame:
        """Return one row per slice with its first ``group`` and that group's carry-in ``value`` from earlier slices.

        ``sort_struct`` contains ``group`` and ``value`` and sorts in row order. Each slice contributes its
        last struct, and ``agg_expr`` aggregates their values. If ``forward`` is false, the direction is reversed.
        """
        first, last, direction = (
            (F.min, F.max, asc) if forward else (F.max, F.min, desc)
        )
        boundaries_df = df.groupBy(_SLICE).agg(
            first(self._group()).alias("taker"), last(sort_struct).alias("giver")
        )
        unpivot_expr = "stack(2, true, taker, NULL, false, giver.group, giver.value) AS (takes, group, value)"
        preceding = (
            Window.partitionBy("group")
            .orderBy(direction(_SLICE))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        carry_df = boundaries_df.selectExpr(_SLICE, unpivot_expr).withColumn(
            "value", agg_expr.over(preceding)
        )
        return carry_df.filter("takes").select(
            _SLICE, struct("group", "value").alias("_handed")
        )

    def _extend(self, name: str, column: Column, carry_df: DataFrame) -> OrderedGroups:
        joined_df = self.extended.join(broadcast(carry_df), _SLICE, "left")
        return replace(
            self, extended=joined_df.withColumn(name, column).drop("_handed")
        )

    def _group(self) -> Column:
        return struct(lit(0).alias("_all"), *self.keys).alias("group")

    def _carried(self) -> Column:
        return when(col("_handed.group") == self._group(), col("_handed.value"))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)


def cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact cumulative frequency distribution of ``value_col`` in each group.

    ``counts_df`` has one row per group and value, with its frequency in ``count``. Adds ``n_up_to``,
    the cumulative count including the current value, and ``n_total``, the group total.
    """
    groups = OrderedGroups.of(counts_df, keys, [value_col])
    totals_df = materialize(
        groups.rows().groupBy(*keys).agg(F.sum("count").alias("n_total")), "totals"
    )
    return null_safe_join(
        groups.with_running_sum("n_up_to", col("count")).rows(), totals_df, keys
    )


def exact_percentiles(value_col: str, percentiles: Mapping[str, int]) -> list[Column]:
    """Build named nearest-rank percentile aggregates over ``cumulative_counts``, at rank ceil(percent * n / 100)."""
    return [
        F.min(
            when(
                col("n_up_to") >= int_div(col("n_total") * percent + 99, 100),
                col(value_col),
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    group limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
