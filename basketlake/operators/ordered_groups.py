"""Skew-tolerant window functions over groups of any size.

A window sorts each group in one task, which fails when a single series, snapshot or URL holds a
large share of a table. These hot groups are therefore range-partitioned into slices. The window
is evaluated per slice, and a small per-slice summary propagates aggregates and trailing rows
across slice boundaries. All other groups use a regular window. Results are exact in both cases.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from basketlake.operators.hot_groups import GroupSizes
from basketlake.operators.joins import lookup_join
from basketlake.session import materialize, get_shuffle_partitions

_SLICE = "_slice"
_PLACE = "_place"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged into the result for the whole group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def row_count() -> MergeableAggregate:
    """Return a mergeable row count."""
    return sum_of(lit(1))


def min_of(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum of the non-null values."""
    return MergeableAggregate(value, F.min, least)


def max_of(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of the non-null values."""
    return MergeableAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, with methods that add window columns.

    Rows that tie in ``order`` must be interchangeable for the results to be deterministic.
    """

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    slice_count: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys`` and split any hot groups into slices.

        If given, ``sized_by`` is used to estimate group sizes. It should be cheaper to sample than
        ``df`` and have groups at least as large.
        """
        sizes = GroupSizes.of(df if sized_by is None else sized_by, keys)
        ordinary = sizes.ordinary_rows(df)
        if sizes.tasks > 1:
            ordinary = sizes.gather(ordinary)
        if sizes.hot is None:
            return cls(tuple(keys), tuple(order), ordinary)
        slice_count = max(sizes.tasks, get_shuffle_partitions(df.sparkSession))
        num_partitions_arg = [slice_count] if sizes.tasks > 1 else []
        # The input partition ID breaks ties between equal rows and is stable across task retries.
        range_partitioned = (
            sizes.hot_rows(df)
            .withColumn("_input", spark_partition_id())
            .repartitionByRange(*num_partitions_arg, *keys, *order, "_input")
            .drop("_input")
            .sortWithinPartitions(*keys, *order)
            .withColumns(
                {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
            )
        )
        # Range boundaries are sampled, so materialize to keep them the same for all later steps.
        return cls(
            tuple(keys),
            tuple(order),
            ordinary,
            materialize(range_partitioned, "slices"),
            slice_count,
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE, _PLACE))

    def running(self, **aggregates: MergeableAggregate) -> "OrderedGroups":
        """Add cumulative aggregates from each group's first row to the current row."""
        cumulative_frame = Window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        group_aggs = _aggregate_over_window(
            aggregates, cumulative_frame.partitionBy(*self.keys).orderBy(*self.order)
        )
        ordinary = self.ordinary.withColumns(group_aggs)
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        slice_aggs = _aggregate_over_window(
            aggregates, cumulative_frame.partitionBy(_SLICE, *self.keys).orderBy(_PLACE)
        )
        with_preceding = self._carry(
            aggregates, self._slices().rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_aggs = {
            name: agg.combine(col(name), slice_aggs[name])
            for name, agg in aggregates.items()
        }
        sliced = self._one_task_each(with_preceding, _SLICE).withColumns(merged_aggs)
        return replace(
            self,
            ordinary=ordinary,
            sliced=_restore_column_types(sliced, ordinary, aggregates),
        )

    def totals(self, **aggregates: MergeableAggregate) -> "OrderedGroups":
        """Add aggregates computed over each entire group."""
        ordinary = self.ordinary.withColumns(
            _aggregate_over_window(aggregates, Window.partitionBy(*self.keys))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        sliced = self._carry(aggregates, Window.partitionBy(*self.keys))
        return replace(
            self,
            ordinary=ordinary,
            sliced=_restore_column_types(sliced, ordinary, aggregates),
        )

    def look_back(
        self, depth: int, columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> "OrderedGroups":
        """Add ``columns(window)``: window functions that read at most ``depth`` preceding rows."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary = self.ordinary.withColumns(dict(columns(window)))
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        slice_rows = self.sliced.withColumn("_reader", col(_SLICE))
        slice_window = Window.partitionBy("_reader", *self.keys).orderBy(_PLACE)
        overlap_rows = self._last_rows_for_later_slices(max(depth, 1))
        sliced = (
            self._one_task_each(slice_rows.union(overlap_rows), "_reader")
            .withColumns(dict(columns(slice_window)))
            .filter(col("_reader") == col(_SLICE))
            .drop("_reader")
        )
        return replace(self, ordinary=ordinary, sliced=sliced)

    def _one_task_each(self, sliced: DataFrame, slice_column: str) -> DataFrame:
        """Repartition to one slice per partition; hash partitioning would cause collisions."""
        return sliced.repartitionById(self.slice_count, slice_column)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _with_summary(
        self, slice_aggs: Sequence[Column], cross_slice_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Broadcast-join the sliced rows with a summary of one row per slice and hot group."""
        slice_keys = [*self.keys, _SLICE]
        summary = (
            self.sliced.groupBy(*slice_keys)
            .agg(*slice_aggs)
            .withColumns(dict(cross_slice_columns))
        )
        return lookup_join(self.sliced, broadcast(summary), slice_keys)

    def _carry(
        self, aggregates: Mapping[str, MergeableAggregate], window: WindowSpec
    ) -> DataFrame:
        """Add each aggregate to the sliced rows, computed over a window of their group's slices."""
        return self._with_summary(
            [agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()],
            {
                name: agg.aggregate(col(name)).over(window)
                for name, agg in aggregates.items()
            },
        )

    def _last_rows_for_later_slices(self, depth: int) -> DataFrame:
        """Replicate each slice's last ``depth`` rows to every later slice that may need them."""
        target_slices = collect_list(_SLICE).over(self._slices().rowsBetween(1, depth))
        return (
            self._with_summary(
                [F.max(_PLACE).alias("_last")], {"_readers": target_slices}
            )
            .filter(col(_PLACE) > col("_last") - depth)
            .select(*self.sliced.columns, explode("_readers").alias("_reader"))
        )


def _aggregate_over_window(
    aggregates: Mapping[str, MergeableAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggregates.items()
    }


def _restore_column_types(
    sliced: DataFrame, ordinary: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Cast to the types in ``ordinary``, undoing the decimal widening from summing partial sums."""
    types = {name: ordinary.schema[name].dataType.simpleString() for name in names}
    return sliced.withColumns(
        {name: col(name).cast(data_type) for name, data_type in types.items()}
    )
